"""Approximate distinct member counts and paid amount quantiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.rules import all_not_null
from rxsieve.sources.tables import read_claims

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14

_QUANTILES = {"p50_paid": 0.5, "p90_paid": 0.9, "p99_paid": 0.99}


def member_sketches(claims: DataFrame) -> DataFrame:
    """Compute the claim count and a HyperLogLog sketch of ``members`` per plan and month."""
    # Add a prefix because the sketch ignores empty strings, which count as member ids.
    prefixed_id = F.concat(F.lit("#"), "member_id")
    return claims.groupBy("plan_type", dispensing_month()).agg(
        measures.total_claims(),
        F.hll_sketch_agg(prefixed_id, _SKETCH_BITS).alias("members"),
    )


def estimated_members() -> Column:
    """Return an aggregate expression that merges sketches to estimate distinct members."""
    merged = F.hll_union_agg("members")
    # The estimate of a sketch that was never merged depends on insertion order. Merging the
    # sketch with itself makes the estimate order-independent.
    return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("approx_members")


def member_count_levels(sketches: DataFrame) -> DataFrame:
    """Aggregate claim counts and member estimates by plan and month, plan, month and overall."""
    levels = F.array(*map(F.lit, ["plan_month", "plan", "month", "total"]))
    counts = sketches.cube("plan_type", "month_start").agg(
        levels[F.grouping_id().cast("int")].alias("grouped_by"),
        F.sum("total_claims").alias("total_claims"),
        estimated_members(),
    )
    return counts.select(
        "grouped_by", "plan_type", "month_start", "total_claims", "approx_members"
    )


def approx_paid_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 paid amount per tier and plan.

    Each quantile is an observed amount, with a relative rank error of at most 1 / ``accuracy``.
    """
    paid = F.col("paid_amount")
    quantiles = F.percentile_approx(paid, list(_QUANTILES.values()), accuracy)
    return (
        claims.filter(all_not_null("paid_amount"))
        .groupBy("drug_tier", "plan_type")
        .agg(
            F.count("*").alias("amount_count"),
            F.min(paid).alias("min_paid"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(paid).alias("max_paid"),
        )
    )


def run_approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 paid amount per tier and plan."""
    return approx_paid_quantiles(read_claims(spark, data_dir))
