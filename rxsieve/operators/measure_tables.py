"""Dashboard measures aggregated by a single grouping or across all grouping sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.numbers import total
from rxsieve.functions.rules import all_not_null
from rxsieve.functions.text import concat_matching_names
from rxsieve.scaling.subsets import (
    GROUPING_SET,
    expand_grouping_sets,
    in_grouping_set,
    repartition_for_expansion,
    grouping_set_masks,
)
from rxsieve.sources.tables import read_claims

DEFAULT_GROUPING = ("plan_type", "claim_status")
CUBE_CODES = ("plan_type", "claim_status", "drug_tier")
CUBE_DIMENSIONS = (*CUBE_CODES, "month_start")


def claim_measures(
    claims: DataFrame,
    by: Sequence[str] = DEFAULT_GROUPING,
    names: Sequence[str] = tuple(measures.MEASURES),
) -> DataFrame:
    """Compute the measures in ``names`` grouped by ``by``; an empty ``by`` returns a single row."""
    return claims.groupBy(*by).agg(*(measures.MEASURES[name]() for name in names))


def measure_cube(claims: DataFrame) -> DataFrame:
    """Compute the headline measures for every grouping set of plan, status, tier and month.

    ``grouped_by`` identifies the grouping set. Dimensions outside the set are null.
    """
    base_aggregates = claims.groupBy(*CUBE_CODES, dispensing_month()).agg(
        measures.total_claims(),
        measures.flagged_claims_count(),
        measures.total_paid(),
        measures.total_plan_paid(),
    )
    return (
        _expand_cube_groupings(base_aggregates, "month_start")
        .unionByName(_distinct_members_per_cell(claims), allowMissingColumns=True)
        .groupBy(GROUPING_SET, *CUBE_DIMENSIONS)
        .agg(
            F.sum("total_claims").alias("total_claims"),
            F.count("member_id").alias("total_members"),
            (F.sum("flagged_claims_count") / F.sum("total_claims")).alias("error_rate"),
            total("total_paid").alias("total_paid"),
            total("total_plan_paid").alias("total_plan_paid"),
        )
        .withColumn(GROUPING_SET, _grouping_set_name())
        .withColumnRenamed(GROUPING_SET, "grouped_by")
    )


def _grouping_set_name() -> Column:
    dimension_names = concat_matching_names(in_grouping_set(CUBE_DIMENSIONS))
    return F.when(F.col(GROUPING_SET) == 0, "total").otherwise(dimension_names)


def _expand_cube_groupings(df: DataFrame, time_column: str) -> DataFrame:
    dimensions = [*CUBE_CODES, time_column]
    return expand_grouping_sets(df, dimensions, grouping_set_masks(dimensions))


def _distinct_members_per_cell(claims: DataFrame) -> DataFrame:
    """Return one row per distinct member in each cube cell.

    A distinct count with ``cube`` would shuffle every claim sixteen times. Instead, rows are first
    partitioned by member, with each year's months packed into a bitmask. Grouping sets are then
    expanded, merged and unpacked within each task. The task count scales with the claim count.
    """
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("dispensing_date"))
    # Rows with a null year (date missing or not in the grouping set) get one placeholder month.
    months = F.when(F.isnull("year"), F.lit([0])).otherwise(F.lit(list(range(1, 13))))
    yearly = (
        claims.filter(all_not_null("member_id"))
        .groupBy("member_id", *CUBE_CODES, F.year("dispensing_date").alias("year"))
        .agg(F.bit_or(month_bit).alias("months"))
    )
    yearly = repartition_for_expansion(
        yearly, "member_id", claims.count() * 2 ** len(CUBE_DIMENSIONS)
    )
    return (
        _expand_cube_groupings(yearly, "year")
        .groupBy("member_id", GROUPING_SET, *CUBE_CODES, "year")
        .agg(F.bit_or("months").alias("months"))
        .withColumn("month", F.explode(months))
        .filter(F.isnull("year") | (F.getbit("months", "month") == 1))
        .withColumn("month_start", F.make_date("year", "month", F.lit(1)))
        .select("member_id", GROUPING_SET, *CUBE_DIMENSIONS)
    )


def run_total_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per plan and status."""
    return claim_measures(read_claims(spark, data_dir), names=["total_claims"])


def run_flagged_claims_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged rows per plan and status."""
    return claim_measures(read_claims(spark, data_dir), names=["flagged_claims_count"])


def run_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of flagged rows per plan and status."""
    return claim_measures(read_claims(spark, data_dir), names=["error_rate"])


def run_avg_paid_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the paid amount over all rows per plan and status."""
    return claim_measures(read_claims(spark, data_dir), names=["avg_paid_per_claim"])


def run_total_plan_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the plan-paid amount per plan and status."""
    return claim_measures(read_claims(spark, data_dir), names=["total_plan_paid"])


def run_total_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members per plan and status."""
    return claim_measures(read_claims(spark, data_dir), names=["total_members"])


def run_tooltip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tooltip metrics (claim count and total paid) per plan and status."""
    return claim_measures(
        read_claims(spark, data_dir), names=["claim_count", "total_paid"]
    )


def run_claim_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard measures per plan and status."""
    return claim_measures(read_claims(spark, data_dir))


def run_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline measures for every combination of filters."""
    return measure_cube(read_claims(spark, data_dir))
