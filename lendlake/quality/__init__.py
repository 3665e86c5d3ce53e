"""Data quality checks for integrity constraints that Parquet files cannot enforce."""
