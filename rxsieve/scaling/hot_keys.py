"""Detect hot keys: skewed keys with too many rows for a single task.

Detection is based on a sample, but it only affects how work is distributed. Query results are the
same whichever keys are detected.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

HOT_KEY_ROWS_SETTING = "spark.rxsieve.hotKeyRows"
MIN_HOT_KEY_ROWS = 50_000

HOT_KEY_ID = "_hot_no"
SPLIT_COUNT = "_shares"
_KEY = "_hot_key"

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SPLITS_PER_PARTITION = 4
# Lower than MIN_HOT_KEY_ROWS, since after split_hot_keys one task runs every step for its keys.
_MIN_SPLIT_ROWS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and the number of splits for each.

    ``table`` has at most one row per shuffle partition, regardless of data size, so it can always
    be broadcast. It is ``None`` if there are no hot keys.
    """

    columns: tuple[str, ...]
    table: DataFrame | None = None
    rows_per_share: float = 0.0

    def __bool__(self) -> bool:
        return self.table is not None

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add the ``HOT_KEY_ID`` and ``SPLIT_COUNT`` columns, which are null for non-hot keys."""
        if not self.columns:
            return rows.withColumns(
                {
                    HOT_KEY_ID: F.lit(0),
                    SPLIT_COUNT: self.table.select(SPLIT_COUNT).scalar(),
                }
            )
        join_condition = F.struct(*self.columns) == F.col(_KEY)
        return rows.join(F.broadcast(self.table), join_condition, "left").drop(_KEY)


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], most_rows: int | None = None
) -> HotKeys:
    """Detect hot keys by sampling the key ``columns``, treating null as a key value.

    A key is hot if its estimated row count exceeds both the average shuffle partition size and
    ``MIN_HOT_KEY_ROWS``. Setting ``spark.rxsieve.hotKeyRows`` replaces both thresholds with a fixed
    row count. ``most_rows`` is an optional upper bound on the rows per key; the scan is skipped if
    that bound rules out hot keys.
    """
    spark = rows.sparkSession
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    min_rows = int(configured or MIN_HOT_KEY_ROWS)
    if most_rows is not None and most_rows <= min_rows:
        return HotKeys(tuple(columns))

    num_partitions = _shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = rows.select(*columns).sample(fraction, seed=0)
    keys, counts, sample_size = _most_frequent_keys(sample, num_partitions)
    threshold = (
        min_rows
        if configured
        else max(min_rows, sample_size / fraction / num_partitions)
    )
    sizes = [count / fraction for count in counts if count / fraction > threshold]
    if not sizes:
        return HotKeys(tuple(columns))

    log.info(
        "Spreading %d hot keys of %s, with up to %d rows", len(sizes), columns, sizes[0]
    )
    rows_per_split = max(sum(sizes) / num_partitions, min_rows) / _SPLITS_PER_PARTITION
    split_counts = [math.ceil(size / rows_per_split) for size in sizes]
    table = pa.table(
        {
            _KEY: keys[: len(sizes)],
            HOT_KEY_ID: range(len(sizes)),
            SPLIT_COUNT: split_counts,
        }
    )
    return HotKeys(tuple(columns), spark.createDataFrame(table), rows_per_split)


def split_hot_keys(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-hot-key rows, repartitioned by ``columns``, and the hot-key rows, unshuffled.

    Per-key aggregations and windows on the first DataFrame need no further shuffle. Its partitions
    are half the usual size, and any key exceeding that size is hot, so a large key and its
    co-located keys together fit in a normal partition. ``rows`` is scanned once to sample the keys
    and once for each non-empty output.
    """
    spark = rows.sparkSession
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    min_rows = int(configured or _MIN_SPLIT_ROWS)
    max_partitions = 2 * _shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = rows.select(*columns).sample(fraction, seed=0)
    keys, counts, sample_size = _most_frequent_keys(sample, max_partitions)
    # Set the count explicitly: AQE would coalesce partitions by byte size, ignoring compute cost.
    num_partitions = min(max_partitions, int(sample_size / fraction / min_rows) + 1)
    threshold = (
        min_rows
        if configured
        else max(min_rows, sample_size / fraction / num_partitions)
    )
    hot_key_count = sum(count / fraction > threshold for count in counts)
    if not hot_key_count:
        return rows.repartition(num_partitions, *columns), rows.limit(0)

    log.info("Setting apart %d hot keys of %s", hot_key_count, columns)
    hot_keys = F.broadcast(
        spark.createDataFrame(pa.table({_KEY: keys[:hot_key_count]}))
    )
    join_condition = F.struct(*columns) == F.col(_KEY)
    non_hot_rows = rows.join(hot_keys, join_condition, "left_anti").repartition(
        num_partitions, *columns
    )
    return non_hot_rows, rows.join(hot_keys, join_condition, "left_semi")


def _most_frequent_keys(
    sample: DataFrame, limit: int
) -> tuple[pa.ChunkedArray, list[int], int]:
    """Return the ``limit`` most frequent keys as structs, their counts, and the sample size."""
    # The rollup's grand total row holds the sample size and has a null key, so it sorts first.
    keys = sample.select(F.struct(*sample.columns or [F.lit(True)]).alias(_KEY))
    key_counts = (
        keys.select(F.col(_KEY).cast(keys.schema[_KEY].dataType.toNullable()))
        .rollup(_KEY)
        .count()
        .orderBy(F.desc("count"), _KEY)
        .limit(limit + 1)
        .select(F.struct(f"{_KEY}.*").alias(_KEY), "count")
        .toArrow()
    )
    sample_size, *counts = key_counts["count"].to_pylist() or [0]
    return key_counts[_KEY][1:], counts, sample_size


def _shuffle_partitions(spark: SparkSession) -> int:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
