"""Datasets and filters for the dashboard visuals.

Every visual accepts ``by``, extra grouping columns placed first, so that several selections can
be evaluated in a single pass. The charts also accept pre-aggregated data instead of raw claims.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.measures import TOOLTIP_MEASURES, aggregate_measures
from rxsieve.functions.numbers import error_band
from rxsieve.functions.rules import is_flagged
from rxsieve.functions.text import index_in_choices
from rxsieve.schema import DRUG_TIERS
from rxsieve.sources.tables import read_claims

PUBLIC_PLANS = ("Medicare Part D", "Medicaid")

TRIAGE_COLUMNS = (
    "claim_id",
    "member_id",
    "plan_type",
    "drug_name",
    "data_quality_flag",
    "dispensing_date",
    "paid_amount",
    "copay_amount",
)


def slice_by_plan(claims: DataFrame, plan_types: Sequence[str] = ()) -> DataFrame:
    """Filter claims by plan type. An empty selection keeps all claims, including null plans."""
    return claims.filter(F.col("plan_type").isin(*plan_types)) if plan_types else claims


def kpi_cards(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the KPIs: claim and member counts, both paid totals, error rate and colour band."""
    cards = claims.groupBy(*by).agg(
        measures.total_claims(),
        measures.total_members(),
        measures.total_plan_paid(),
        measures.total_paid(),
        measures.error_rate(),
    )
    return cards.withColumn("error_band", error_band(F.col("error_rate")))


def claims_by_status(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the claims per status."""
    return aggregate_measures(claims, [*by, "claim_status"], "claim_count")


def monthly_trend(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate claim count and total paid by month. Months without claims are omitted."""
    return aggregate_measures(
        claims, [*by, dispensing_month()], *TOOLTIP_MEASURES
    ).orderBy(*by, "month_start")


def flagged_records(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the triage list: every claim that is not labelled clean."""
    return claims.filter(is_flagged()).select(*by, *TRIAGE_COLUMNS)


def drill_through(
    claims: DataFrame, claim_status: str | None, plan_types: Sequence[str] = ()
) -> DataFrame:
    """Return the triage list for one claim status within the selected plans.

    A ``claim_status`` of ``None`` matches claims with a null status.
    """
    matches_status = F.col("claim_status").eqNullSafe(claim_status)
    return flagged_records(slice_by_plan(claims, plan_types).filter(matches_status))


def error_type_distribution(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate flagged claim count and total paid by label, most frequent first."""
    label_totals = aggregate_measures(
        claims.filter(is_flagged()), [*by, "data_quality_flag"], *TOOLTIP_MEASURES
    )
    return label_totals.orderBy(*by, F.desc("claim_count"), "data_quality_flag")


def error_rate_by_plan(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of flagged claims within each plan."""
    count_columns = ("flagged_claims_count", "total_claims")
    plan_totals = aggregate_measures(
        claims, [*by, "plan_type"], *count_columns, *TOOLTIP_MEASURES
    )
    return plan_totals.select(
        *by,
        "plan_type",
        measures.error_rate(*map(F.col, count_columns)),
        *TOOLTIP_MEASURES
    )


def volume_by_tier(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate claim count and total paid by tier, from Tier 1 to Specialty, unknown tiers last."""
    tier_order = (index_in_choices(F.col("drug_tier"), DRUG_TIERS) + 1).alias(
        "tier_order"
    )
    return (
        aggregate_measures(claims, [*by, "drug_tier"], *TOOLTIP_MEASURES)
        .select(*by, "drug_tier", tier_order, "claim_count", "total_paid")
        .orderBy(*by, "tier_order", "drug_tier")
    )


def top_drugs(
    claims: DataFrame, n: int = 10, with_ties: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` drugs by total paid.

    Ties at the cutoff are broken by drug name, or all kept if ``with_ties`` is set.
    """
    drug_totals = aggregate_measures(
        claims, [*by, "drug_name"], "total_paid", "claim_count"
    )
    order = [F.desc("total_paid"), F.asc("drug_name")]
    if not by and not with_ties:
        return drug_totals.orderBy(*order).limit(n)
    # Spark applies a rank limit in every task before the shuffle, so few rows reach the window.
    rank = F.rank().over(
        Window.partitionBy(*by).orderBy(*(order[:1] if with_ties else order))
    )
    top_ranked = drug_totals.withColumn("place", rank).filter(F.col("place") <= n)
    return top_ranked.drop("place").orderBy(*by, *order)


def formulary_breakdown(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate claims of every status by formulary status and prior authorization flag."""
    return aggregate_measures(
        claims, [*by, "formulary_status", "prior_auth_flag"], *TOOLTIP_MEASURES
    )


def run_slice_by_plan(
    spark: SparkSession, data_dir: str, plan_types: Sequence[str] = PUBLIC_PLANS
) -> DataFrame:
    """Filter claims by plan type, defaulting to the public plans."""
    return slice_by_plan(read_claims(spark, data_dir), plan_types)


def run_drill_through(
    spark: SparkSession,
    data_dir: str,
    claim_status: str = "Rejected",
    plan_types: Sequence[str] = PUBLIC_PLANS,
) -> DataFrame:
    """List flagged claims for one status, defaulting to rejections in the public plans."""
    return drill_through(read_claims(spark, data_dir), claim_status, plan_types)


def run_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs."""
    return kpi_cards(read_claims(spark, data_dir))


def run_claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims per status."""
    return claims_by_status(read_claims(spark, data_dir))


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim count and total paid by month."""
    return monthly_trend(read_claims(spark, data_dir))


def run_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims that are not labelled clean."""
    return flagged_records(read_claims(spark, data_dir))


def run_error_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged claims per label."""
    return error_type_distribution(read_claims(spark, data_dir))


def run_error_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of flagged claims within each plan."""
    return error_rate_by_plan(read_claims(spark, data_dir))


def run_volume_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims per drug tier, in business order."""
    return volume_by_tier(read_claims(spark, data_dir))


def run_top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten drugs with the highest total paid."""
    return top_drugs(read_claims(spark, data_dir))


def run_formulary_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims by formulary status and authorization flag."""
    return formulary_breakdown(read_claims(spark, data_dir))
