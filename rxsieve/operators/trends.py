"""Spend and defect rates over time.

Claims for a plan or a very large pharmacy are pre-aggregated by day or month before windowing,
so window partition size is bounded by the date range regardless of claim volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month, month_index_to_date, month_index
from rxsieve.functions.numbers import error_band, zero_if_null
from rxsieve.functions.rules import all_not_null, is_flagged, has_label
from rxsieve.scaling.hot_keys import split_hot_keys
from rxsieve.schema import DEFECTS, TOTAL_TYPE
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint


def time_intelligence(claims: DataFrame) -> DataFrame:
    """Compute gap-filled monthly spend per plan, with year-to-date and year-over-year metrics."""
    monthly = checkpoint(
        claims.filter(all_not_null("dispensing_date"))
        .groupBy("plan_type", month_index("dispensing_date").alias("month"))
        .agg(measures.total_claims(), measures.total_plan_paid())
    )
    month_spine = monthly.agg(F.sequence(F.min("month"), F.max("month"))).scalar()
    map_entry = F.struct("month", F.struct("total_claims", "total_plan_paid"))
    month_totals = F.col("by_month")[F.col("month")]
    gap_filled = (
        monthly.groupBy("plan_type")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_month"))
        .withColumn("calendar", month_spine)
        .withColumn("month", F.explode("calendar"))
        .select(
            "plan_type",
            month_index_to_date(F.col("month")).alias("month_start"),
            F.zeroifnull(month_totals["total_claims"]).alias("total_claims"),
            zero_if_null(month_totals["total_plan_paid"]).alias("total_plan_paid"),
        )
    )
    spend = F.col("total_plan_paid")
    ytd_window = Window.partitionBy("plan_type", F.year("month_start")).orderBy(
        "month_start"
    )
    prior_year_spend = F.lag(spend, 12).over(
        Window.partitionBy("plan_type").orderBy("month_start")
    )
    return gap_filled.withColumns(
        {
            "ytd_plan_paid": F.sum(spend).over(ytd_window).cast(TOTAL_TYPE),
            "prior_year_plan_paid": prior_year_spend,
            "yoy_change": F.try_divide(
                (spend - prior_year_spend).cast("double"), prior_year_spend
            ),
        }
    )


def rolling_error_rate(claims: DataFrame, days: int = 28) -> DataFrame:
    """Compute claims, members and error rate over the trailing ``days`` per pharmacy and day.

    Claims for a regular pharmacy are shuffled once and processed in a single task. Claims for a
    hot-key pharmacy are pre-aggregated in parallel, first by visit and then by dispensing day.
    """
    dated_claims = claims.filter(
        all_not_null("pharmacy_id", "dispensing_date")
    ).withColumns(
        {"day": F.unix_date("dispensing_date"), "flagged": is_flagged().cast("int")}
    )
    regular_claims, hot_key_claims = split_hot_keys(dated_claims, ["pharmacy_id"])
    per_claim = _with_session_boundaries(
        regular_claims.withColumn("claims", F.lit(1)), days
    )
    visits = hot_key_claims.groupBy("pharmacy_id", "member_id", "day").agg(
        F.count("*").alias("claims"), measures.flagged_claims_count().alias("flagged")
    )
    daily = (
        _with_session_boundaries(visits, days)
        .groupBy("pharmacy_id", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("claims", "flagged", "arrivals", "departures")
            )
        )
    )
    return _trailing_rates(per_claim, days).union(_trailing_rates(daily, days))


def _with_session_boundaries(visits: DataFrame, max_gap_days: int) -> DataFrame:
    """Flag each session's first visit in ``arrivals`` and its last in ``departures``.

    A session is a sequence of one member's visits to one pharmacy, with consecutive visits at most
    ``max_gap_days`` apart.
    """
    day = F.col("day")
    has_member = all_not_null("member_id").cast("int")
    by_day = Window.partitionBy("pharmacy_id", "member_id").orderBy(day)
    gaps = {
        "arrivals": day - F.lag(day).over(by_day),
        "departures": F.lead(day).over(by_day) - day,
    }
    return visits.withColumns(
        {
            name: F.when(gap <= max_gap_days, 0).otherwise(has_member)
            for name, gap in gaps.items()
        }
    )


def _trailing_rates(visits: DataFrame, days: int) -> DataFrame:
    """Compute one row of rolling metrics per pharmacy and day from partial daily counts.

    The exact distinct member count is derived without collecting IDs: it is the number of sessions
    started so far, minus those that ended before the trailing window.
    """
    day = F.col("day")
    by_day = Window.partitionBy("pharmacy_id").orderBy(day)
    expired_window = by_day.rangeBetween(Window.unboundedPreceding, -days)

    def rolling_count(added: str, removed: str) -> Column:
        return F.sum(added).over(by_day) - F.zeroifnull(
            F.sum(removed).over(expired_window)
        )

    counts = {
        f"claims_{days}d": rolling_count("claims", "claims"),
        f"flagged_{days}d": rolling_count("flagged", "flagged"),
        f"members_{days}d": rolling_count("arrivals", "departures"),
    }
    band = F.col("error_band")
    return (
        visits.withColumns({**counts, "previous_day": F.lag(day).over(by_day)})
        .filter(~day.eqNullSafe(F.col("previous_day")))
        .withColumn("error_rate", F.col(f"flagged_{days}d") / F.col(f"claims_{days}d"))
        .withColumn("error_band", error_band(F.col("error_rate")))
        .select(
            "pharmacy_id",
            F.date_from_unix_date(day).alias("dispensing_date"),
            *counts,
            "error_rate",
            band,
            (band != F.coalesce(F.lag(band).over(by_day), band)).alias("band_changed"),
        )
    )


def top_drugs_by_plan_month(claims: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` drugs by spend per plan and month, with ties and prior-month rank."""
    by_spend = Window.partitionBy("plan_type", "month_start").orderBy(
        F.desc("total_paid")
    )
    by_month = Window.partitionBy("plan_type", "drug_name").orderBy("month_start")
    has_prior_month = F.lag("month_start").over(by_month) == F.add_months(
        "month_start", -1
    )
    return (
        claims.filter(all_not_null("dispensing_date", "paid_amount"))
        .groupBy("plan_type", dispensing_month(), "drug_name")
        .agg(measures.total_paid())
        .withColumn("spend_rank", F.rank().over(by_spend))
        .withColumn(
            "previous_rank", F.when(has_prior_month, F.lag("spend_rank").over(by_month))
        )
        .filter(F.col("spend_rank") <= n)
    )


def defect_rate_spikes(
    claims: DataFrame, baseline_days: int = 28, sigmas: float = 3
) -> DataFrame:
    """Build a p-chart per defect label and flag days whose rate exceeds the upper control limit."""
    counts = [
        F.struct(
            F.lit(name).alias("defect"),
            F.count_if(has_label(name)).alias("defect_claims"),
        )
        for name in DEFECTS
    ]
    daily = (
        claims.filter(all_not_null("dispensing_date"))
        .groupBy("dispensing_date")
        .agg(measures.total_claims(), F.array(*counts).alias("counts"))
        .select("dispensing_date", "total_claims", F.inline("counts"))
        .select("dispensing_date", "defect", "total_claims", "defect_claims")
    )
    lookback = (
        Window.partitionBy("defect")
        .orderBy(F.unix_date("dispensing_date"))
        .rangeBetween(-baseline_days, -1)
    )
    defects = F.col("defect_claims")
    total = F.col("total_claims")
    baseline = F.col("baseline_rate")
    return (
        daily.withColumn(
            "baseline_rate", F.sum(defects).over(lookback) / F.sum(total).over(lookback)
        )
        .withColumn(
            "upper_limit", baseline + sigmas * F.sqrt(baseline * (1 - baseline) / total)
        )
        .withColumn(
            "is_spike", F.coalesce(defects / total > F.col("upper_limit"), F.lit(False))
        )
    )


def run_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's monthly spend, year-to-date total and year-over-year change."""
    return time_intelligence(read_claims(spark, data_dir))


def run_rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pharmacy's error rate over the trailing 28 days."""
    return rolling_error_rate(read_claims(spark, data_dir))


def run_top_drugs_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten drugs by spend per plan and month."""
    return top_drugs_by_plan_month(read_claims(spark, data_dir))


def run_defect_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a defect rate spikes above its trailing baseline."""
    return defect_rate_spikes(read_claims(spark, data_dir))
