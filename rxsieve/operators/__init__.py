"""Data quality checks and reports, implemented as DataFrame transformations.

Each operator has a ``run_`` entry point that takes a session and a directory of Parquet tables.
"""
