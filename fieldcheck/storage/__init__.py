"""Job output storage: Parquet tables and commit logs. Files are never overwritten or deleted."""
