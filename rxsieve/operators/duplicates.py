"""Detect fills billed more than once and duplicate claim ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions.rules import all_not_null
from rxsieve.functions.text import concat_matching_names
from rxsieve.scaling import ordered
from rxsieve.scaling.graphs import connected_components
from rxsieve.scaling.joins import lookup_join, salted_join
from rxsieve.schema import CLAIM_COLUMNS, FILL_KEY
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

# Sort order that determines the original claim for a fill. All remaining columns act as
# tie-breakers, so only identical rows tie.
DEDUP_ORDER = tuple(
    name
    for name in dict.fromkeys(["claim_id", "paid_amount", *CLAIM_COLUMNS])
    if name not in FILL_KEY
)


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return all but the first claim for each fill, numbered in lexicographic claim id order.

    Status is ignored and null keys compare equal, so claims with a null member, drug and date
    form a single, potentially very large group.
    """
    projected = claims.select("claim_id", *FILL_KEY, "paid_amount")
    numbered = ordered.with_group_windows(
        projected,
        FILL_KEY,
        ["claim_id", "paid_amount"],
        {"occurrence_number": ordered.position()},
    )
    duplicates = numbered.filter(F.col("occurrence_number") > 1)
    return ordered.balanced_sort(duplicates, *FILL_KEY, "occurrence_number")


def mark_duplicates(claims: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, the fill's ``occurrences`` and the original's ``kept_claim_id``."""
    window_exprs = {
        "place": ordered.position(),
        "occurrences": ordered.group_sum(F.lit(1)),
        "kept_claim_id": ordered.first("claim_id"),
    }
    numbered = ordered.with_sparse_group_windows(
        claims, FILL_KEY, DEDUP_ORDER, window_exprs
    )
    return numbered.withColumn("is_duplicate", F.col("place") > 1).drop("place")


def repeated_claim_ids(claims: DataFrame) -> DataFrame:
    """Return the non-null claim ids that occur in more than one row."""
    id_counts = claims.filter(all_not_null("claim_id")).groupBy("claim_id").count()
    return checkpoint(id_counts.filter(F.col("count") > 1).select("claim_id"))


def claim_id_conflicts(claims: DataFrame) -> DataFrame:
    """Report the row count, distinct row count and differing columns per duplicate claim id.

    Duplicates are found using only the id column, so only their rows need a full comparison.
    """
    duplicate_rows = lookup_join(
        claims, repeated_claim_ids(claims), ["claim_id"], "left_semi"
    )
    mismatch_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in CLAIM_COLUMNS
        if name != "claim_id"
    }
    return (
        duplicate_rows.groupBy(*CLAIM_COLUMNS)
        .count()
        .groupBy("claim_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            concat_matching_names(mismatch_conditions).alias("differing_columns"),
        )
    )


def duplicate_clusters(
    claims: DataFrame,
    max_days_apart: int = 3,
    drug_columns: Sequence[str] = ("ndc_code", "drug_name"),
) -> DataFrame:
    """Cluster near-duplicate claims, allowing for shifted dates and corrupted drug codes.

    Two claim ids are linked if they have the same member, are within ``max_days_apart`` days, and
    match on any of ``drug_columns``. Returns each linked claim_id with its ``cluster_id`` (the
    lowest id in its connected component) and ``cluster_size``.
    """
    components = checkpoint(
        connected_components(
            _build_duplicate_edges(claims, max_days_apart, drug_columns)
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(components, clusters, ["component"], "inner").select(
        F.col("node").alias("claim_id"), "cluster_id", "cluster_size"
    )


def _build_duplicate_edges(
    claims: DataFrame, max_days_apart: int, drug_columns: Sequence[str]
) -> DataFrame:
    """Build at most one edge per row and drug column, with the same connectivity as all pairs.

    Claims are sessionized by date for each member and drug. Each claim links to the first claim
    of its session or, if the session spans slices of a large group, to the last before its slice.
    """
    drugs = F.posexplode(F.array(*drug_columns)).alias("matched_on", "drug")
    candidates = (
        claims.filter(all_not_null("claim_id", "member_id", "dispensing_date"))
        .select("claim_id", "member_id", "dispensing_date", drugs)
        .filter(all_not_null("drug"))
    )
    keys = ["member_id", "matched_on", "drug"]
    order = ["dispensing_date", "claim_id"]
    linked = ordered.with_group_windows(
        candidates, keys, order, {"before": ordered.previous(*order)}, keep_slices=True
    ).filter(F.datediff("dispensing_date", "before.dispensing_date") <= max_days_apart)

    # The next two windows process only the few claims that are linked to their predecessor.
    slice_window = ordered.slice_window(keys, order)
    continues_session = (
        F.lag(F.struct(*order)).over(slice_window).eqNullSafe(F.col("before"))
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return linked.withColumn(
        "entry", F.when(~continues_session, F.col("before.claim_id"))
    ).select(
        F.col("claim_id").alias("node"),
        F.last("entry", ignorenulls=True).over(running_window).alias("hub"),
    )


def run_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all but the first claim for each fill."""
    return duplicate_claims(read_claims(spark, data_dir))


def run_claim_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate claim ids and how their rows differ."""
    return claim_id_conflicts(read_claims(spark, data_dir))


def run_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster claims that are likely to be for the same fill."""
    return duplicate_clusters(read_claims(spark, data_dir))
