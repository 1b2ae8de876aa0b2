"""Readers and writers: declared schemas, Parquet and CSV files, lookup files."""
