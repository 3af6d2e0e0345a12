"""Readers: Parquet tables, text files as lines, JSON bodies, HTTP feeds."""
