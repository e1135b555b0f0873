"""Training-data preparation: the steps between crawled text and packed token sequences."""
