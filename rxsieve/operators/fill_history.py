"""Analyse claims in the context of the member's fill history for the same drug.

Each operator pre-aggregates claims by member, drug and day, then applies a window over the days.
This avoids a self-join and bounds each window partition by the date range, even for a placeholder
member with millions of claims.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions.numbers import decimal_literal, total, sum_or_zero
from rxsieve.functions.rules import all_not_null, is_paid, is_rejected, missing_npi
from rxsieve.scaling.hot_keys import split_hot_keys
from rxsieve.schema import FILL_KEY, THERAPY_KEY
from rxsieve.sources.tables import read_claims


def early_refills(claims: DataFrame, min_used: float = 0.75) -> DataFrame:
    """Return paid fills dispensed before the ``min_used`` fraction of the previous supply elapsed."""
    by_date = Window.partitionBy(*THERAPY_KEY).orderBy("dispensing_date")
    previous_date = F.lag("dispensing_date").over(by_date)
    return (
        claims.filter(is_paid() & all_not_null(*FILL_KEY))
        .groupBy(*FILL_KEY)
        .agg(
            F.max("days_supply").alias("supply"),
            total("plan_paid_amount").alias("plan_paid"),
        )
        .select(
            *FILL_KEY,
            previous_date.alias("previous_date"),
            F.lag("supply").over(by_date).alias("previous_supply"),
            F.datediff("dispensing_date", previous_date).alias("days_since"),
            "plan_paid",
        )
        .filter(
            F.col("days_since") < decimal_literal(min_used) * F.col("previous_supply")
        )
    )


def rejection_outcomes(claims: DataFrame, within_days: int = 14) -> DataFrame:
    """Report how often and how soon a paid claim for the same therapy follows each rejection code."""
    submission_date = F.col("claim_submission_date")
    rejections = F.col("rejections")
    has_key_and_date = all_not_null(*THERAPY_KEY, "claim_submission_date")
    rejection_code = F.when(is_rejected(), F.col("rejection_code")).alias(
        "rejection_code"
    )
    by_date_desc = Window.partitionBy(*THERAPY_KEY).orderBy(F.desc(submission_date))
    next_paid_date = F.min(F.when(F.col("payments") > 0, submission_date)).over(
        by_date_desc
    )
    resolved = F.when(F.col("wait") <= within_days, rejections).otherwise(0)
    return (
        claims.filter(is_rejected() | (is_paid() & has_key_and_date))
        .groupBy(*THERAPY_KEY, submission_date, rejection_code)
        .agg(
            F.count_if(is_rejected()).alias("rejections"),
            F.count_if(is_paid()).alias("payments"),
        )
        .withColumn("wait", F.datediff(next_paid_date, submission_date))
        .filter(rejections > 0)
        .groupBy("rejection_code")
        .agg(
            F.sum(rejections).alias("rejected_claims"),
            F.sum(resolved).alias("resolved_claims"),
            (F.sum(resolved) / F.sum(rejections)).alias("resolved_share"),
            F.try_divide(F.sum(resolved * F.col("wait")), F.sum(resolved)).alias(
                "mean_days"
            ),
        )
    )


def impute_prescribers(claims: DataFrame) -> DataFrame:
    """Return the ``count``, spend and imputed NPI of claims with a missing prescriber, per fill.

    ``borrowed_npi`` is forward-filled from the member's fills of the drug on or before that date,
    using the lowest NPI to break same-day ties. It is null if no NPI is available.
    """
    # There are nearly as many fills as claims, so pre-aggregation only helps for hot keys.
    missing_npi_spend = F.when(missing_npi(), F.col("plan_paid_amount")).alias(
        "unnamed_spend"
    )
    projected = claims.select(*FILL_KEY, "prescriber_npi", missing_npi_spend)
    regular_claims, hot_key_claims = split_hot_keys(projected, THERAPY_KEY)
    return _aggregate_fill_prescribers(regular_claims).union(
        _aggregate_fill_prescribers(hot_key_claims)
    )


def _aggregate_fill_prescribers(claims: DataFrame) -> DataFrame:
    by_date = Window.partitionBy(*THERAPY_KEY).orderBy("dispensing_date")
    has_key_and_npi = all_not_null(*FILL_KEY) & ~missing_npi()
    return (
        claims.groupBy(*FILL_KEY)
        .agg(
            F.min(F.when(has_key_and_npi, F.col("prescriber_npi"))).alias(
                "borrowed_npi"
            ),
            F.count_if(missing_npi()).alias("count"),
            total("unnamed_spend").alias("plan_paid_amount"),
        )
        .withColumn(
            "borrowed_npi", F.last("borrowed_npi", ignorenulls=True).over(by_date)
        )
        .filter(F.col("count") > 0)
    )


def prescriber_attribution(claims: DataFrame) -> DataFrame:
    """Aggregate claim count and plan spend per prescriber, with subtotals for imputed claims.

    A missing NPI is forward-filled from the member's fills of the drug on or before that date,
    using the lowest NPI to break same-day ties. Claims that cannot be imputed are grouped as null.
    """
    npi = F.col("prescriber_npi")
    count = F.col("count")
    spend = F.col("plan_paid_amount")
    imputed_npi = F.col("borrowed_npi")
    imputed_fills = impute_prescribers(claims).select(
        imputed_npi.alias("prescriber_npi"),
        count,
        spend,
        imputed_npi.isNotNull().alias("inferred"),
    )
    claims_with_npi = claims.filter(~missing_npi()).select(
        npi, F.lit(1), spend, F.lit(False)
    )
    is_imputed = F.col("inferred")
    return (
        imputed_fills.union(claims_with_npi)
        .groupBy(npi)
        .agg(
            F.sum(count).alias("total_claims"),
            F.sum(F.when(is_imputed, count).otherwise(0)).alias("inferred_claims"),
            sum_or_zero(spend).alias("total_plan_paid"),
            sum_or_zero(F.when(is_imputed, spend)).alias("inferred_plan_paid"),
        )
    )


def run_early_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List paid refills that were dispensed too early."""
    return early_refills(read_claims(spark, data_dir))


def run_rejection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resolution rate and mean days to a paid claim per rejection code."""
    return rejection_outcomes(read_claims(spark, data_dir))


def run_prescriber_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims per prescriber, imputing missing NPIs."""
    return prescriber_attribution(read_claims(spark, data_dir))
