"""Exact-size sampling determined by a seed and row content, independent of partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsieve.functions.hashing import digest, seeded_hash
from rxsieve.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from rxsieve.scaling.joins import lookup_join
from rxsieve.workspace import checkpoint, scratch_scope, scratch_table

_BUCKET_BITS = 12
_MAX_SORT_ROWS = 500_000


def mark_sample(
    rows: DataFrame,
    strata: Sequence[str],
    identity: Sequence[str],
    size: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Flag exactly ``size(n)`` of each stratum's n rows, sampled uniformly without replacement.

    Adds ``selected``, ``stratum_rows`` and ``stratum_sample``. The ``identity`` columns must
    uniquely identify each row within its stratum.

    Every row gets a seeded 128-bit hash, and the rows with the lowest hashes are selected. The
    cutoff is computed from the hashes alone, which takes one column-pruned scan of ``rows``.
    """
    hashed_df = rows.withColumns(
        {
            "_stratum": F.struct(*strata) if strata else F.lit(0),
            "_number": seeded_hash(seed, "sample", digest(*strata, *identity)),
            "_tie": seeded_hash(seed, "tie", *identity),
        }
    )
    with scratch_scope(rows.sparkSession):
        sort_keys_df = scratch_table(hashed_df.select("_stratum", "_number", "_tie"))
        cutoffs_df = checkpoint(_find_sample_cutoffs(sort_keys_df, size))

    if strata:
        with_cutoff_df = lookup_join(hashed_df, cutoffs_df, ["_stratum"], "inner")
    else:
        cutoff = cutoffs_df.drop("_stratum").select(F.struct("*")).scalar()
        with_cutoff_df = hashed_df.withColumn("_figures", cutoff).select(
            *hashed_df.columns, "_figures.*"
        )
    is_selected = (F.col("stratum_sample") > 0) & (
        F.struct("_number", "_tie") <= F.col("_last")
    )
    return with_cutoff_df.select(
        *rows.columns, is_selected.alias("selected"), "stratum_rows", "stratum_sample"
    )


def _find_sample_cutoffs(
    candidates_df: DataFrame, size: Callable[[Column], Column]
) -> DataFrame:
    """Return the row count, sample size and highest selected hash for each stratum.

    Histograms over progressively longer hash prefixes narrow down the candidates until a single
    task can sort them, regardless of the stratum's size.
    """
    conf = candidates_df.sparkSession.conf
    max_sort_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(_MAX_SORT_ROWS)))
    # An empty sample still needs a cutoff row to hold the stratum's counts.
    target_ranks_df = (
        candidates_df.groupBy("_stratum")
        .agg(F.count("*").alias("stratum_rows"))
        .withColumn("stratum_sample", size(F.col("stratum_rows")).cast("long"))
        .withColumn("place", F.greatest("stratum_sample", F.lit(1)))
    )
    num_candidates = candidates_df.count()
    shift = 64 - _BUCKET_BITS
    while num_candidates > max_sort_rows and shift > 0:
        candidates_df = candidates_df.withColumn(
            "_bucket", F.shiftright("_number", shift)
        )
        count = F.col("count")
        preceding_rows = (
            F.sum(count).over(Window.partitionBy("_stratum").orderBy("_bucket")) - count
        )
        boundary_df = checkpoint(
            candidates_df.groupBy("_stratum", "_bucket")
            .count()
            .join(target_ranks_df, "_stratum")
            .withColumn("place", F.col("place") - preceding_rows)
            .filter(F.col("place").between(1, count))
        )
        candidates_df = scratch_table(
            lookup_join(candidates_df, boundary_df, ["_stratum", "_bucket"], "semi")
        )
        target_ranks_df = boundary_df.select(*target_ranks_df.columns)
        num_candidates = boundary_df.agg(F.max(count)).first()[0]
        shift = shift - _BUCKET_BITS

    rank = F.row_number().over(
        Window.partitionBy("_stratum").orderBy("_number", "_tie")
    )
    cutoff = F.struct("_number", "_tie").alias("_last")
    ranked_df = candidates_df.select("_stratum", cutoff, rank.alias("own_place")).join(
        target_ranks_df, "_stratum"
    )
    return ranked_df.filter(F.col("own_place") == F.col("place")).drop(
        "own_place", "place"
    )
