"""Structured Streaming jobs over daily event files as they land."""
