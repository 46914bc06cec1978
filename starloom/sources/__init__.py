"""I/O for Parquet tables, landing zone CSV files and normalized order databases."""
