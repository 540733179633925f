"""Grouping sets that avoid shuffling a copy of each row per set.

Spark's built-in grouping sets discard the input partitioning. Here rows are expanded within their
partition, so aggregating them needs no shuffle if the grouping keys include the partition columns.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPING_SET = "subset"
COPIES_PER_TASK_SETTING = "spark.rxsieve.copiesPerTask"
DEFAULT_COPIES_PER_TASK = 3_000_000


def grouping_set_masks(
    columns: Sequence[str], sizes: Iterable[int] | None = None
) -> list[int]:
    """Return a bit mask for each subset of ``columns``, optionally restricted to ``sizes``."""
    allowed_sizes = set(range(len(columns) + 1) if sizes is None else sizes)
    return [
        mask for mask in range(2 ** len(columns)) if mask.bit_count() in allowed_sizes
    ]


def in_grouping_set(columns: Sequence[str]) -> dict[str, Column]:
    """Map each of ``columns`` to a predicate for whether it is in the row's ``GROUPING_SET``."""
    return {
        name: F.getbit(GROUPING_SET, F.lit(index)) == 1
        for index, name in enumerate(columns)
    }


def repartition_for_expansion(
    df: DataFrame, key: str, max_expanded_rows: int
) -> DataFrame:
    """Repartition by ``key`` into enough partitions to aggregate ``max_expanded_rows`` in memory.

    Spark would otherwise size the partitions by shuffle bytes, measured before the expansion.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(COPIES_PER_TASK_SETTING, str(DEFAULT_COPIES_PER_TASK))
    )
    num_partitions = max(
        math.ceil(max_expanded_rows / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, key)


def expand_grouping_sets(
    df: DataFrame, columns: Sequence[str], masks: Sequence[int]
) -> DataFrame:
    """Replicate each row per ``GROUPING_SET``, setting the ``columns`` outside that set to null."""
    masked_cols = {
        name: F.when(in_set, F.col(name))
        for name, in_set in in_grouping_set(columns).items()
    }
    mask_array = F.lit(list(masks)).cast("array<int>")
    return df.withColumn(GROUPING_SET, F.explode(mask_array)).withColumns(masked_cols)
