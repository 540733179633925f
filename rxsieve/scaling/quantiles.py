"""Exact quantiles for groups of any size, computed from histograms with fixed bins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def step_quantiles(
    histogram_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's total ``count`` and one quantile column per entry of ``probabilities``.

    ``histogram_df`` has an integer bin ``step`` and its row ``count``. A quantile is the lowest
    ``step`` whose cumulative fraction reaches the probability. Counts are aggregated first, so the
    window size is bounded by the number of bins and the result is independent of partitioning.
    """
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("step")) / F.sum(
        "count"
    ).over(window)
    quantiles = [
        F.min(F.when(F.col("reached") >= probability, F.col("step"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        histogram_df.groupBy(*keys, "step")
        .agg(F.sum("count").alias("count"))
        .withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
