"""Readers and writers: Parquet tables, CSV export lines, CSV files."""
