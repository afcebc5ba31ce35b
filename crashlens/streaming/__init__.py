"""Structured Streaming jobs over append-only Parquet feeds."""
