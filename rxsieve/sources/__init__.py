"""Readers and writers for Parquet tables, CSV files and incremental batch tables."""
