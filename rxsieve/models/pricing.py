"""Expected price model for prescription fills.

The expected price is the midpoint of the drug's catalog cost band multiplied by several factors, so
the model generalizes to drugs not seen in training. Each factor is a median over all training
claims, which makes it robust to mispriced claims without any outlier filtering.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.rules import all_not_null
from rxsieve.models.classifiers import DEFAULT_CUTOFF
from rxsieve.scaling.joins import lookup_join
from rxsieve.scaling.quantiles import step_quantiles
from rxsieve.sources.tables import read_claims, read_table, write_table
from rxsieve.workspace import checkpoint, new_scratch_path

# Grouping columns for each factor. Each factor is fitted to the residuals of the previous ones.
FACTORS = {
    "level": (),
    "supply": ("supply_weeks",),
    "supply_in_band": ("supply_weeks", "band_span"),
    "recency": ("is_recent",),
    "pharmacy": ("pharmacy_id",),
    "drug": ("ndc_code",),
}

_RECENCY_WINDOW = timedelta(days=120)
_CENT = 0.01
_BINS_PER_LOG_UNIT = 500
_SPAN_BINS_PER_LOG_UNIT = 4

# Pseudo-count that shrinks each factor towards 1, as if this many extra claims showed no effect.
_PRIOR_CLAIMS = 3


def _with_price_features(
    claims: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Return the claims for catalog drugs, with ``list_price`` and a join key for each factor."""
    low, high = (F.greatest(bound, F.lit(_CENT)) for bound in ("low_cost", "high_cost"))
    cost_bands = catalog.select(
        "ndc_code",
        ((low + high) / 2).alias("list_price"),
        F.round(F.log(high / low) * _SPAN_BINS_PER_LOG_UNIT)
        .cast("int")
        .alias("band_span"),
    )
    features = {
        "supply_weeks": F.ceil(F.col("days_supply") / 7),
        "is_recent": F.col("dispensing_date") >= cutoff - _RECENCY_WINDOW,
    }
    factor_keys = {
        name: F.struct(*columns or [F.lit(True)]) for name, columns in FACTORS.items()
    }
    return (
        lookup_join(claims, cost_bands, ["ndc_code"], "inner")
        .withColumns(features)
        .withColumns(factor_keys)
    )


def _is_training_row(cutoff: date) -> Column:
    is_priced = all_not_null("paid_amount", "dispensing_date") & (
        F.col("paid_amount") > 0
    )
    return is_priced & (F.col("dispensing_date") < cutoff)


def train_price_model(
    claims: DataFrame, catalog: DataFrame, model_path: str, cutoff: date
) -> None:
    """Train on priced claims before ``cutoff``; write one table per factor under ``model_path``."""
    residual_bin = F.round(
        F.log(F.col("paid_amount") / F.col("list_price")) * _BINS_PER_LOG_UNIT
    ).cast("long")
    training = _with_price_features(
        claims.filter(_is_training_row(cutoff)), catalog, cutoff
    )
    histogram = training.select(
        *FACTORS, residual_bin.alias("step"), F.lit(1).alias("count")
    )
    count = F.col("count")
    effect = F.round(F.col("median") * count / (count + _PRIOR_CLAIMS)).cast("long")
    for index, factor in enumerate(FACTORS):
        remaining_factors = list(FACTORS)[index:]
        histogram = checkpoint(
            histogram.groupBy(*remaining_factors, "step").agg(
                F.sum(count).alias("count")
            )
        )
        medians = step_quantiles(histogram, [factor], {"median": 0.5})
        effects = write_table(
            medians.select(factor, effect.alias("effect")), f"{model_path}/{factor}"
        )
        histogram = lookup_join(histogram, effects, [factor])
        histogram = histogram.withColumn("step", F.col("step") - F.col("effect"))


def predict_prices(
    claims: DataFrame, catalog: DataFrame, model_path: str, cutoff: date
) -> DataFrame:
    """Predict ``expected_paid`` for claims for catalog drugs, using the model at ``model_path``."""
    features = _with_price_features(claims, catalog, cutoff)
    scored = features.withColumn("step", F.lit(0))
    for factor in FACTORS:
        effects = claims.sparkSession.read.parquet(f"{model_path}/{factor}")
        scored = lookup_join(scored, effects, [factor], sampled=features)
        scored = scored.withColumn("step", F.col("step") + F.zeroifnull("effect")).drop(
            "effect"
        )
    price = F.round(F.col("list_price") * F.exp(F.col("step") / _BINS_PER_LOG_UNIT), 4)
    return scored.select(
        *claims.columns, F.greatest(price, F.lit(_CENT)).alias("expected_paid")
    )


def expected_paid_model(
    claims: DataFrame,
    catalog: DataFrame,
    model_path: str,
    cutoff: date = DEFAULT_CUTOFF,
    overpriced_factor: float = 2,
) -> DataFrame:
    """Train on claims before ``cutoff``, then score the rest and flag the overpriced ones."""
    train_price_model(claims, catalog, model_path, cutoff)
    is_overpriced = F.col("paid_amount") > overpriced_factor * F.col("expected_paid")
    return predict_prices(
        claims.filter(~_is_training_row(cutoff)), catalog, model_path, cutoff
    ).select(
        "claim_id",
        "ndc_code",
        "dispensing_date",
        "paid_amount",
        "expected_paid",
        is_overpriced.eqNullSafe(True).alias("overpriced"),
    )


def run_expected_paid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model on older claims and flag overpriced claims among the rest."""
    catalog = read_table(spark, data_dir, "drug_catalog")
    return expected_paid_model(
        read_claims(spark, data_dir), catalog, new_scratch_path(spark, "prices")
    )
