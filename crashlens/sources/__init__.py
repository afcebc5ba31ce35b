"""Reading the extract (Parquet, ORC, CSV) and writing results."""
