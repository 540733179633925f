"""Explode integer ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.scaling.hot_keys import HOT_KEY_ROWS_SETTING, MIN_HOT_KEY_ROWS


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    The integer is added as ``output_col``. Rows where ``last < first`` are dropped.

    Long ranges are split into chunks and repartitioned across tasks; other rows are not shuffled.
    ``df`` is read twice, so it should be materialized or checkpointed.
    """
    chunk_size = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(MIN_HOT_KEY_ROWS))
    )
    chunk_start = F.col("_start")
    short_df = df.filter((last - first).between(0, chunk_size - 1)).withColumn(
        "_start", first
    )
    long_df = df.filter(last - first >= chunk_size)
    long_df = long_df.withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(chunk_size)))
    )
    values = F.explode(
        F.sequence(chunk_start, F.least(last, chunk_start + chunk_size - 1))
    )
    return (
        short_df.union(long_df.repartition(*long_df.columns))
        .withColumn(output_col, values)
        .drop("_start")
    )
