"""Period-over-period analysis: spend drivers and distribution drift in categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.numbers import prorate, sum_or_zero
from rxsieve.functions.rules import all_not_null, is_paid
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import CODE_LISTS, TOTAL_TYPE
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

DRIFT_COLUMNS = ("member_state", *CODE_LISTS)


def spend_trend_drivers(claims: DataFrame) -> DataFrame:
    """Decompose each plan's year-over-year change in spend on paid claims into three effects.

    ``volume_effect`` is the change in claim count, valued at the prior year's average cost.
    ``price_effect`` is this year's spend minus the cost of the same claims at the prior year's
    average for each NDC. ``mix_effect`` is the residual: the shift towards more expensive, cheaper
    or new drugs. The three sum to ``spend_change`` to the cent. A year is excluded if the prior
    year has no claims.
    """
    count = F.col("total_claims")
    spend = F.col("total_plan_paid")
    prior_count = F.col("prior_claims")
    prior_spend = F.col("prior_plan_paid")
    spend_at_prior_prices = prorate(prior_spend, count, prior_count)
    drug_totals = (
        claims.filter(is_paid() & all_not_null("dispensing_date", "plan_paid_amount"))
        .groupBy("plan_type", F.year("dispensing_date").alias("year"), "ndc_code")
        .agg(measures.total_claims(), measures.total_plan_paid())
    )
    plan_totals = (
        _with_prior_year_totals(drug_totals, ["plan_type", "ndc_code"])
        .groupBy("plan_type", "year")
        .agg(
            F.sum(count).alias("total_claims"),
            sum_or_zero(spend).alias("total_plan_paid"),
            sum_or_zero(spend - spend_at_prior_prices).alias("price_effect"),
        )
    )
    effects = {
        "spend_change": spend - prior_spend,
        "volume_effect": spend_at_prior_prices - prior_spend,
        "price_effect": F.col("price_effect"),
        "mix_effect": spend - spend_at_prior_prices - F.col("price_effect"),
    }
    effect_columns = [
        effect.cast(TOTAL_TYPE).alias(name) for name, effect in effects.items()
    ]
    return (
        _with_prior_year_totals(plan_totals, ["plan_type"])
        .filter(prior_count.isNotNull())
        .select(
            "plan_type", "year", prior_count, count, prior_spend, spend, *effect_columns
        )
    )


def _with_prior_year_totals(yearly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    prior_year_window = Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    return yearly_totals.withColumns(
        {
            "prior_claims": F.max("total_claims").over(prior_year_window),
            "prior_plan_paid": F.max("total_plan_paid").over(prior_year_window),
        }
    )


def code_drift(claims: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Measure month-over-month distribution drift per text column and dispensing month.

    This detects feed changes that violate no rule, such as changed codes or a missing region.
    ``drift`` is the total variation distance, from 0 to 1: the share of claims whose value would
    have to change to restore the prior distribution. ``new_values`` counts the values, including
    null, absent from the prior month. A month is excluded if the prior month has no claims.
    """
    key_columns = ["month_start", "column_name", "value"]
    counts = checkpoint(
        claims.filter(all_not_null("dispensing_date"))
        .groupBy(dispensing_month(), *columns)
        .count()
        .unpivot(["month_start", "count"], list(columns), "column_name", "value")
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("claims"))
    )
    monthly_totals = (
        counts.filter(F.col("column_name") == columns[0])
        .groupBy("month_start")
        .agg(F.sum("claims").alias("total_claims"))
    )
    monthly_totals = checkpoint(
        monthly_totals.join(
            _lag_one_month(monthly_totals, "total_claims"), "month_start"
        )
    )
    counts_with_prior = counts.withColumn("cell", F.struct(*key_columns)).join(
        _lag_one_month(counts, "claims").select(
            F.struct(*key_columns).alias("cell"), "prior_claims"
        ),
        "cell",
        "left",
    )
    share = F.col("claims") / F.col("total_claims")
    prior_share = F.zeroifnull("prior_claims") / F.col("prior_total_claims")
    return (
        lookup_join(counts_with_prior, monthly_totals, ["month_start"], "inner")
        .groupBy("column_name", "month_start", "total_claims")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(F.isnull("prior_claims")).alias("new_values"),
            F.sum(F.greatest(share - prior_share, F.lit(0.0))).alias("drift"),
        )
    )


def _lag_one_month(monthly_totals: DataFrame, measure_name: str) -> DataFrame:
    shifted = monthly_totals.withColumn("month_start", F.add_months("month_start", 1))
    return shifted.withColumnRenamed(measure_name, f"prior_{measure_name}")


def run_spend_trend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each plan's yearly change in spend into volume, price and drug mix effects."""
    return spend_trend_drivers(read_claims(spark, data_dir))


def run_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in each categorical column."""
    return code_drift(read_claims(spark, data_dir))
