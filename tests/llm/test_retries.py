"""Test that results are unchanged when tasks fail after processing their input and are retried."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from rxsieve.llm import queries
from tests.compare import sorted_rows
from tests.llm import corpus


@contextmanager
def _fail_first_attempts(spark, record: Path):
    """Fail each ``mapInArrow`` task's first attempt after its last batch, and touch ``record``."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail(df, task, schema):
        def failing_task(batches):
            yield from task(batches)
            if TaskContext.get().attemptNumber() == 0:
                record.touch()
                raise RuntimeError("lost for the test")

        return map_in_arrow(df, failing_task, schema)

    with patch.object(dataframe_cls, "mapInArrow", map_and_fail):
        yield


@pytest.mark.parametrize(
    "query",
    [
        queries.run_repeated_passages,
        queries.run_lm_scores,
        queries.run_mixture_packing,
        queries.run_token_store,
    ],
)
def test_results_are_unchanged_after_task_retries(spark, tmp_path, query):
    data_dir = corpus.write_documents(tmp_path, corpus.make_edge_case_documents())
    baseline = sorted_rows(query(spark, data_dir))
    with _fail_first_attempts(spark, tmp_path / "lost"):
        retried = sorted_rows(query(spark, data_dir))
    assert (tmp_path / "lost").exists()
    assert retried == baseline
