"""Forecast daily claim volume per plan.

A Poisson regression fits weekly seasonality, trend and yearly seasonality to the total across plans.
Growth rates change and members switch plans, so recent weeks are then used to calibrate the overall
level and each plan's share.

Training uses every day since the first claim, with gaps filled with 0. Sample weights decay with
age, and outlier days, such as outages or bulk loads, are downweighted.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.schema import PLAN_TYPES
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

DEFAULT_FIRST_DAY = date(2025, 12, 4)

_DAYS_PER_YEAR = 365.25

# Sample weight half-lives in days: for the level and plan shares, and for the regression.
_HALF_LIFE = 42
_PATTERN_HALF_LIFE = 730

# A day's baseline uses this many non-zero observations of the same weekday on each side.
_NEIGHBOUR_WEEKS = 4

# A day that deviates from its baseline by this factor gets half weight, dropping steeply beyond it.
# The slack is a pseudocount, in claims, that keeps noise in small counts from looking like outliers.
_OUTLIER_FACTOR = 3
_SLACK = 2

# The trend feature saturates about this many years into the past.
_TREND_YEARS = 5

# Scaled-down features need large coefficients, which the ridge penalty allows only on strong
# evidence. This keeps the trend and yearly seasonality flat when the history is short.
_SLOW_TERM_SCALE = 0.1


def claim_volume_forecast(
    claims: DataFrame,
    start_date: date = DEFAULT_FIRST_DAY,
    num_days: int = 28,
    plan_types: Sequence[str] = PLAN_TYPES,
) -> DataFrame:
    """Return forecast and actual claim counts per plan for ``num_days`` days from ``start_date``.

    Only days before ``start_date`` are used for training.
    """
    day, count = F.col("day"), F.col("count")
    end_date = start_date + timedelta(num_days)
    daily_counts = checkpoint(
        claims.filter(
            F.col("plan_type").isin(*plan_types) & (F.col("dispensing_date") < end_date)
        )
        .groupBy(
            "plan_type", F.datediff("dispensing_date", F.lit(start_date)).alias("day")
        )
        .count()
    )
    train_counts = daily_counts.filter(day < 0)
    # The history has only one row per day. Sort it in a single partition for a deterministic fit.
    history = checkpoint(
        _daily_totals(train_counts).repartition(1).sortWithinPartitions("day")
    )
    by_plan = train_counts.join(history, "day").groupBy("plan_type")
    plan_weights = by_plan.agg(_decayed_sum(count).alias("weight"))
    share = F.zeroifnull(
        F.try_divide("weight", F.sum("weight").over(Window.partitionBy(day)))
    )
    return (
        _forecast_totals(history, num_days)
        .withColumn("plan_type", F.explode(F.lit(list(plan_types))))
        .join(plan_weights, "plan_type", "left")
        .join(daily_counts, ["plan_type", "day"], "left")
        .select(
            "plan_type",
            F.date_add(F.lit(start_date), day).alias("dispensing_date"),
            F.zeroifnull(count).alias("actual_claims"),
            F.round(F.col("prediction") * share, 3).alias("forecast_claims"),
        )
    )


def _forecast_totals(history: DataFrame, num_days: int) -> DataFrame:
    """Predict total claims across plans for each ``day`` from 0 to ``num_days - 1``."""
    horizon = history.sparkSession.range(num_days).select(
        F.col("id").cast("int").alias("day")
    )
    history = history.withColumn("weight", _decay_weight(_PATTERN_HALF_LIFE))
    label = F.col("label")
    prediction = F.col("prediction")
    weighted_total, recent_total = history.agg(
        F.sum(label * F.col("weight")), _decayed_sum(label)
    ).first()
    if round(recent_total or 0, 3) == 0:
        return horizon.withColumn("prediction", F.lit(0.0))
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1 / weighted_total, tol=1e-4
    )
    model = regression.fit(
        history.withColumn("features", _calendar_features(_SLOW_TERM_SCALE))
    )

    def predict(df: DataFrame, slow_scale: float) -> DataFrame:
        return model.transform(
            df.withColumn("features", _calendar_features(slow_scale))
        )

    def evaluate_recent_fit(slow_scale: float) -> tuple[float, float, float]:
        fit_score = _decayed_sum(label * prediction) ** 2 / _decayed_sum(
            prediction * prediction
        )
        level = _decayed_sum(label) / _decayed_sum(prediction)
        return *predict(history, slow_scale).agg(fit_score, level).first(), slow_scale

    # A level shift can mimic trend and yearly seasonality; keep them only if recent fit improves.
    _, level, slow_scale = max(map(evaluate_recent_fit, [_SLOW_TERM_SCALE, 0]))
    return predict(horizon, slow_scale).select(
        "day", (prediction * level).alias("prediction")
    )


def _decay_weight(half_life: int) -> Column:
    return F.col("trust") * F.pow(2, F.col("day") / half_life)


def _decayed_sum(value: Column) -> Column:
    return F.sum(value * _decay_weight(_HALF_LIFE))


def _daily_totals(train_counts: DataFrame) -> DataFrame:
    """Return zero-filled daily totals across plans (``label``) and outlier weights (``trust``)."""
    label = F.col("label")
    window = Window.partitionBy(F.pmod("day", F.lit(7))).orderBy("day")
    rolling_window = window.rowsBetween(-_NEIGHBOUR_WEEKS, _NEIGHBOUR_WEEKS)
    totals = train_counts.groupBy("day").agg(F.sum("count").alias("label"))
    totals = totals.withColumn(
        "usual", F.percentile_approx(label, 0.5).over(rolling_window)
    )
    calendar = train_counts.agg(F.sequence(F.min("day"), F.lit(-1)).alias("days"))
    # Zero-claim days use the nearest active weeks as baseline, but are outages only if claims resume.
    has_resumed = F.col("day") <= train_counts.agg(F.max("day")).scalar()
    fill_windows = (window, window.orderBy(F.desc("day")))
    baseline = F.greatest(
        F.lit(0), *(F.last("usual", ignorenulls=True).over(w) for w in fill_windows)
    )
    log_ratio = F.log(float(_OUTLIER_FACTOR), (label + _SLACK) / (baseline + _SLACK))
    outlier_weight = F.when(F.col("has_resumed"), 1 / (1 + log_ratio**12)).otherwise(1)
    return (
        calendar.select(F.explode("days").alias("day"))
        .withColumn("has_resumed", has_resumed)
        .join(totals, "day", "left")
        .withColumn("label", F.zeroifnull(label))
        .select("day", label, outlier_weight.alias("trust"))
    )


def _calendar_features(slow_scale: float) -> Column:
    """Build the feature vector for ``day``: one-hot weekday, trend and yearly Fourier terms."""
    weekdays = [
        (F.pmod("day", F.lit(7)) == weekday).cast("double") for weekday in range(7)
    ]
    years = F.col("day") / _DAYS_PER_YEAR
    trend = _TREND_YEARS * F.tanh(years / _TREND_YEARS)
    slow_terms = [trend, F.sin(math.tau * years), F.cos(math.tau * years)]
    return array_to_vector(
        F.array(*weekdays, *(term * slow_scale for term in slow_terms))
    )


def run_claim_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily claims per plan, alongside the actual counts."""
    return claim_volume_forecast(read_claims(spark, data_dir))
