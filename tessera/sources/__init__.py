"""Reading and writing tables: Parquet tables by name, CSV files, tolerant CSV, models."""
