"""Breakdowns of total claims and spend by quality label and by high-cost versus other tiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxsieve.functions import measures
from rxsieve.functions.numbers import grade, percentage, sum_or_zero
from rxsieve.functions.rules import all_not_null, is_flagged, is_high_tier, has_label
from rxsieve.schema import DEFECTS
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

# Needs extra precision: negative amounts can push a share of spend far above 100 percent.
_SPEND_PERCENT = DecimalType(10, 2)


def _tier_group() -> Column:
    return (
        F.when(is_high_tier(), "HIGH_TIERS")
        .otherwise("OTHER_TIERS")
        .alias("tier_group")
    )


def _count_by_label(claims: DataFrame) -> DataFrame:
    return checkpoint(
        claims.groupBy("data_quality_flag").agg(F.count("*").alias("row_count"))
    )


def _summarize_labels(label_counts: DataFrame) -> DataFrame:
    total_count = F.zeroifnull(F.sum("row_count"))
    flagged_count = F.zeroifnull(F.sum(F.when(is_flagged(), F.col("row_count"))))
    return label_counts.agg(
        total_count.alias("records"),
        flagged_count.alias("flagged_records"),
        percentage(flagged_count, total_count, DecimalType(4, 1)).alias("flagged_pct"),
    )


def flag_summary(claims: DataFrame) -> DataFrame:
    """Return one row with the total count, flagged count and flagged percentage to one decimal."""
    return _summarize_labels(claims.withColumn("row_count", F.lit(1)))


def flag_counts(claims: DataFrame) -> DataFrame:
    """Count rows per label (including CLEAN), most frequent first, and add :func:`flag_summary`."""
    label_counts = _count_by_label(claims)
    return (
        label_counts.filter(all_not_null("data_quality_flag"))
        .withColumn(
            "summary", _summarize_labels(label_counts).select(F.struct("*")).scalar()
        )
        .select("data_quality_flag", "row_count", "summary.*")
        .orderBy(F.desc("row_count"), "data_quality_flag")
    )


def defect_findings(claims: DataFrame) -> DataFrame:
    """Compute each non-CLEAN label's percentage of all rows, most frequent first."""
    label_counts = _count_by_label(claims).withColumnRenamed("row_count", "claim_count")
    pct_of_claims = percentage(
        F.col("claim_count"), label_counts.agg(F.sum("claim_count")).scalar()
    )
    return (
        label_counts.withColumn("pct_of_claims", pct_of_claims)
        .filter(is_flagged())
        .orderBy(F.desc("claim_count"), "data_quality_flag")
    )


def spend_concentration(claims: DataFrame) -> DataFrame:
    """Compare high-cost and other tiers by share of claims and share of plan spend."""
    tier_groups = key_findings(claims).filter(
        F.col("finding").isin("HIGH_TIERS", "OTHER_TIERS")
    )
    return tier_groups.select(
        F.col("finding").alias("tier_group"),
        "claim_count",
        "total_plan_paid",
        "pct_of_claims",
        "pct_of_plan_paid",
    )


def key_findings(claims: DataFrame) -> DataFrame:
    """Return nine executive summary findings, each with its share of total claims and plan spend.

    They are ALL, FLAGGED (which includes the grade), the five defects, HIGH_TIERS and OTHER_TIERS.
    """
    conditions = {
        "ALL": F.lit(True),
        "FLAGGED": is_flagged(),
        **{defect: has_label(defect) for defect in DEFECTS},
        **{
            group: F.col("tier_group") == group
            for group in ("HIGH_TIERS", "OTHER_TIERS")
        },
    }
    finding_structs = [
        F.struct(
            F.lit(name).alias("finding"),
            F.zeroifnull(F.sum(F.when(condition, F.col("total_claims")))).alias(
                "claim_count"
            ),
            sum_or_zero(F.when(condition, F.col("total_plan_paid"))).alias(
                "total_plan_paid"
            ),
        )
        for name, condition in conditions.items()
    ]
    findings = (
        claims.groupBy("data_quality_flag", _tier_group())
        .agg(measures.total_claims(), measures.total_plan_paid())
        .agg(F.array(*finding_structs).alias("findings"))
        .select(F.col("findings")[0].alias("overall"), F.inline("findings"))
    )
    pct_of_claims = percentage(F.col("claim_count"), F.col("overall.claim_count"))
    pct_of_plan_paid = percentage(
        F.col("total_plan_paid"), F.col("overall.total_plan_paid"), _SPEND_PERCENT
    )
    return findings.select(
        "finding",
        "claim_count",
        pct_of_claims.alias("pct_of_claims"),
        "total_plan_paid",
        pct_of_plan_paid.alias("pct_of_plan_paid"),
        F.when(F.col("finding") == "FLAGGED", grade(pct_of_claims)).alias("grade"),
    )


def run_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged rows."""
    return flag_summary(read_claims(spark, data_dir))


def run_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per quality label."""
    return flag_counts(read_claims(spark, data_dir))


def run_defect_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defect label's share of all claims."""
    return defect_findings(read_claims(spark, data_dir))


def run_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high-cost tiers' share of claims with their share of spend."""
    return spend_concentration(read_claims(spark, data_dir))
