"""Fault injection helper that simulates a crash partway through a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at(path_part: str, after_writing: bool = False):
    """Fail Parquet writes to paths containing ``path_part`` and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        if path_part not in path or after_writing:
            original_write(writer, path, *args, **kwargs)
        if path_part in path:
            raise RuntimeError("stopped for the test")

    with patch.object(DataFrameWriter, "parquet", write_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
