"""Writers: partitioned Parquet tables, dated CSV exports and summary text files."""
