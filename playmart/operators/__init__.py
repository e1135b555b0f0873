"""DataFrame operators: lake extracts, dimension merges, matching, reports."""
