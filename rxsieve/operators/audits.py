"""Table-level audits: record counts, completeness, rejections, spend, volume and overall grade.

All except the record count audit accept either claims or the output of
:func:`compute_audit_aggregates`, and return the same result for both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.numbers import grade, percentage, divide_half_up
from rxsieve.functions.rules import is_rejected, missing_npi
from rxsieve.schema import AMOUNT_TYPE, CLEAN
from rxsieve.sources.tables import read_claims

_REJECTION_COLUMNS = ("claim_status", "rejection_code")


def _count_matching(condition: Column) -> Column:
    """Count rows matching ``condition``. Empty input gives null, so it is not read as a pass."""
    return F.sum(F.when(condition, 1).otherwise(0))


def record_count_audit(claims: DataFrame) -> DataFrame:
    """Return one row: the non-null claim ID count, exact member count and both date ranges."""
    return claims.agg(
        measures.claim_count().alias("total_records"),
        measures.total_members().alias("distinct_members"),
        F.min("dispensing_date").alias("earliest_dispensing_date"),
        F.max("dispensing_date").alias("latest_dispensing_date"),
        F.min("claim_submission_date").alias("earliest_submission_date"),
        F.max("claim_submission_date").alias("latest_submission_date"),
    )


def _missing_value_counts() -> dict[str, Column]:
    missing_conditions = {
        "null_claim_id": F.isnull("claim_id"),
        "null_member_id": F.isnull("member_id"),
        "null_member_dob": F.isnull("member_dob"),
        "null_plan_type": F.isnull("plan_type"),
        "null_ndc_code": F.isnull("ndc_code"),
        "null_drug_tier": F.isnull("drug_tier"),
        "missing_prescriber_npi": missing_npi(),
        "null_dispensing_date": F.isnull("dispensing_date"),
        "null_submission_date": F.isnull("claim_submission_date"),
        "null_paid_amount": F.isnull("paid_amount"),
        "null_copay_amount": F.isnull("copay_amount"),
        "null_plan_paid_amount": F.isnull("plan_paid_amount"),
    }
    return {
        name: _count_matching(is_missing)
        for name, is_missing in missing_conditions.items()
    }


def _count_labelled_errors() -> Column:
    return _count_matching(F.col("data_quality_flag") != CLEAN)


def compute_audit_aggregates(claims: DataFrame) -> DataFrame:
    """Pre-aggregate the audit measures by month, tier and rejection code in a single scan."""
    group_keys = [
        F.trunc("dispensing_date", "month").alias("dispensing_date"),
        "drug_tier",
        *(
            F.when(is_rejected(), F.col(name)).alias(name)
            for name in _REJECTION_COLUMNS
        ),
    ]
    counts = {
        "paid_amounts": F.count("paid_amount"),
        "total_errors": _count_labelled_errors(),
    }
    return measures.aggregate_measures(
        claims,
        group_keys,
        *measures.TOOLTIP_MEASURES,
        **counts,
        **_missing_value_counts()
    )


def completeness(claims: DataFrame) -> DataFrame:
    """Return one row of null counts per required field; blanks count only for the prescriber."""
    return measures.aggregate_measures(claims, [], **_missing_value_counts())


def rejection_distribution(claims: DataFrame) -> DataFrame:
    """Return the count and percentage of rejected claims per code, most frequent first."""
    code_counts = measures.aggregate_measures(
        claims.filter(is_rejected()), ["rejection_code"], "claim_count"
    )
    code_counts = code_counts.withColumnRenamed("claim_count", "rejection_count")
    share = percentage(
        F.col("rejection_count"), code_counts.agg(F.sum("rejection_count")).scalar()
    )
    return code_counts.withColumn("pct_of_rejections", share).orderBy(
        F.desc("rejection_count"), "rejection_code"
    )


def tier_spend(claims: DataFrame) -> DataFrame:
    """Return claim count, total paid and mean non-null amount per tier, highest total first."""
    avg_paid = divide_half_up(F.col("total_paid"), F.col("paid_amounts"), AMOUNT_TYPE)
    non_null_count = F.count("paid_amount")
    return (
        measures.aggregate_measures(
            claims,
            ["drug_tier"],
            *measures.TOOLTIP_MEASURES,
            paid_amounts=non_null_count
        )
        .select(
            "drug_tier",
            *measures.TOOLTIP_MEASURES,
            avg_paid.alias("avg_paid_per_claim")
        )
        .orderBy(F.desc("total_paid"), "drug_tier")
    )


def monthly_volume(claims: DataFrame) -> DataFrame:
    """Return claim count and total paid per dispensing year and month, with null dates first."""
    dispensing_date = F.col("dispensing_date")
    group_keys = [
        F.year(dispensing_date).alias("claim_year"),
        F.month(dispensing_date).alias("claim_month"),
    ]
    return measures.aggregate_measures(
        claims, group_keys, *measures.TOOLTIP_MEASURES
    ).orderBy("claim_year", "claim_month")


def executive_summary(claims: DataFrame) -> DataFrame:
    """Return one row: labelled defects as a percentage of claims with an ID, and the quality grade.

    Unlike the dashboard, this does not count unlabelled claims as errors.
    """
    return (
        measures.aggregate_measures(
            claims, [], "claim_count", total_errors=_count_labelled_errors()
        )
        .select(F.zeroifnull("claim_count").alias("total_records"), "total_errors")
        .withColumn(
            "error_rate_pct", percentage(F.col("total_errors"), F.col("total_records"))
        )
        .withColumn("data_quality_grade", grade(F.col("error_rate_pct")))
    )


def run_record_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and members, and report the dispensing and submission date ranges."""
    return record_count_audit(read_claims(spark, data_dir))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required field."""
    return completeness(read_claims(spark, data_dir))


def run_rejection_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rejection code's share of the rejected claims."""
    return rejection_distribution(read_claims(spark, data_dir))


def run_tier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average paid amount per drug tier."""
    return tier_spend(read_claims(spark, data_dir))


def run_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and sum the paid amount per year and month."""
    return monthly_volume(read_claims(spark, data_dir))


def run_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the table from A to D based on its labelled defect rate."""
    return executive_summary(read_claims(spark, data_dir))
