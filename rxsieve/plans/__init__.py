"""Idempotent batch jobs that compose operators and write their results.

Each job has a ``run_`` entry point that takes a SparkSession and a directory of Parquet tables and
writes its output to a new directory under ``spark.checkpoint.dir``.
"""
