"""Anomaly detection for claims that pass all validation rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.hashing import digest
from rxsieve.functions.rules import violates_any_rule
from rxsieve.scaling import ordered
from rxsieve.scaling.joins import lookup_join
from rxsieve.scaling.quantiles import step_quantiles
from rxsieve.session import execute_concurrently
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

# Feature name -> (context columns, value column). Values are scored by rarity within their context.
CATEGORICAL_FEATURES = {
    "drug": (("prescriber_npi",), "drug_tier"),
    "pharmacy": (("prescriber_npi",), "pharmacy_id"),
    "rare_drug": ((), "ndc_code"),
    "rare_prescriber": ((), "prescriber_npi"),
    "rare_pharmacy": ((), "pharmacy_id"),
}

# Peer groups used as baselines for daily quantity and price, from coarsest to finest.
PEER_GROUP_KEYS = ((), ("drug_tier",), ("drug_tier", "ndc_code", "supply_months"))
AMOUNTS = ("quantity", "price")

_BINS_PER_LOG_UNIT = 50
_NORMAL_IQR = 1.349
# Floor on the scale: assume at least 10% variation, even in near-constant peer groups.
_MIN_SCALE = 0.1
# Prior weight, in claims, for shrinking a peer group's statistics towards its parent group.
_PRIOR_CLAIMS = 5
_STUDENT_T_DOF = 4


def claim_anomaly_scores(claims: DataFrame) -> DataFrame:
    """Compute an anomaly score and its ``main_reason`` for each claim that violates no rule.

    ``anomaly_score`` sums five surprisal terms, in bits: 0 is typical and 10 is about 1000x rarer.

    - DRUG and PHARMACY: rarity of the tier and the pharmacy for the prescriber, in excess of that
      prescriber's entropy, so prescribers who use many pharmacies are not penalized for it.
    - QUANTITY and PRICE: deviation of the daily quantity and the price from the median for the drug
      and supply. Sparse drugs back off to their tier, and sparse tiers to all claims. A missing or
      non-positive amount is scored by how rare such amounts are in the table.
    - UNFAMILIAR: overall rarity of the drug, the prescriber and the pharmacy.
    """
    features_df = claims.filter(~violates_any_rule()).withColumns(
        {
            "quantity": F.log(F.try_divide("quantity_dispensed", "days_supply")),
            "price": F.log("paid_amount"),
            "supply_months": F.ceil(F.col("days_supply") / 30),
            **{f"{name}_cell": _cell(name) for name in CATEGORICAL_FEATURES},
        }
    )
    features_df = features_df.withColumn("peers", digest(*PEER_GROUP_KEYS[-1]))
    cells, peer_stats = execute_concurrently(
        claims.sparkSession,
        [
            lambda: _surprisal_per_cell(features_df),
            lambda: _compute_peer_stats(features_df),
        ],
    )
    scored = lookup_join(features_df, peer_stats, ["peers"], sampled=features_df)
    for index, name in enumerate(CATEGORICAL_FEATURES):
        lookup = cells.filter(F.col("choice_no") == index).drop("choice_no")
        key = f"{name}_cell"
        scored = lookup_join(
            scored, lookup.toDF(key, f"{name}_bits"), [key], sampled=features_df
        )

    rarities = [
        F.col(f"{name}_bits")
        for name, (context, _) in CATEGORICAL_FEATURES.items()
        if not context
    ]
    bits = {
        "drug": F.col("drug_bits"),
        **{
            name: _amount_surprisal(F.col(name), F.col(f"{name}_norm"))
            for name in AMOUNTS
        },
        "pharmacy": F.col("pharmacy_bits"),
        "unfamiliar": sum(rarities) / len(rarities),
    }
    scored = scored.withColumns(
        {f"{name}_surprise": F.round(bits[name], 3) for name in bits}
    )
    surprisals = {name: F.col(f"{name}_surprise") for name in bits}
    max_surprisal = F.greatest(*surprisals.values())
    reasons = [
        F.when(score == max_surprisal, name.upper())
        for name, score in surprisals.items()
    ]
    return scored.select(
        "claim_id",
        "ndc_code",
        "prescriber_npi",
        "pharmacy_id",
        "days_supply",
        "quantity_dispensed",
        "paid_amount",
        *surprisals.values(),
        sum(surprisals.values()).alias("anomaly_score"),
        F.when(max_surprisal > 0, F.coalesce(*reasons)).alias("main_reason"),
    )


def _cell(feature_name: str) -> Column:
    """Hash a categorical feature's context and value columns into a compact join key."""
    context, value = CATEGORICAL_FEATURES[feature_name]
    return digest(*context, value).alias("cell")


def _surprisal_per_cell(claims: DataFrame) -> DataFrame:
    """Compute each cell's surprisal above its context's entropy, for all features in one scan."""
    cell_structs = [
        F.struct(F.lit(index), digest(F.lit(index), *context), _cell(name))
        for index, (name, (context, _)) in enumerate(CATEGORICAL_FEATURES.items())
    ]
    exploded = claims.select(F.inline(F.array(*cell_structs))).toDF(
        "choice_no", "context", "cell"
    )
    count = F.col("count")
    cells = ordered.with_group_windows(
        checkpoint(exploded.groupBy("choice_no", "context", "cell").count()),
        keys=["choice_no", "context"],
        order=[],
        functions={
            "in_context": ordered.group_sum(count),
            "weighted_bits": ordered.group_sum(count * F.log2(count)),
        },
    )
    excess = F.round(F.col("weighted_bits") / F.col("in_context") - F.log2(count), 3)
    surprisal = F.greatest(excess, F.lit(0.0)).alias("surprise")
    return checkpoint(cells.select("choice_no", "cell", surprisal))


def _log_bin(log_value: Column) -> Column:
    return F.floor(log_value * _BINS_PER_LOG_UNIT + 0.5)


def _compute_peer_stats(claims: DataFrame) -> DataFrame:
    """Compute each amount's location and scale per finest peer group, plus its global null rate."""
    bins = F.array(*(_log_bin(F.col(name)) for name in AMOUNTS))
    exploded = claims.select(
        *PEER_GROUP_KEYS[-1], F.posexplode(bins).alias("amount_no", "step")
    )
    histogram = checkpoint(exploded.groupBy(*exploded.columns).count())
    quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    null_rate = F.sum(F.when(F.isnull("step"), F.col("count"))) / F.sum("count")

    stats = histogram.select(*PEER_GROUP_KEYS[-1], "amount_no").distinct()
    null_rates = histogram.groupBy("amount_no").agg(null_rate.alias("lacking"))
    stats = stats.join(F.broadcast(null_rates), "amount_no")
    stats = checkpoint(
        stats.withColumns(dict.fromkeys(["centre", "spread"], F.lit(None)))
    )
    for group_keys in PEER_GROUP_KEYS:
        key = digest("amount_no", *group_keys)
        level_stats = histogram.filter(F.isnotnull("step")).withColumn("key", key)
        level_stats = checkpoint(step_quantiles(level_stats, ["key"], quartiles))
        # Exclude the claim itself from the peer count, so single-claim groups get zero weight.
        weight = (F.col("count") - 1) / (F.col("count") - 1 + _PRIOR_CLAIMS)
        estimates = {
            "centre": F.col("median"),
            "spread": (F.col("upper") - F.col("lower")) / _NORMAL_IQR,
        }
        smoothed = {
            name: F.coalesce(
                weight * estimate + (1 - weight) * F.col(name), name, estimate
            )
            for name, estimate in estimates.items()
        }
        joined = lookup_join(stats.withColumn("key", key), level_stats, ["key"])
        stats = checkpoint(joined.withColumns(smoothed).select(*stats.columns))

    stats_struct = F.struct("centre", "spread", "lacking")
    pivot_cols = [
        F.max(F.when(F.col("amount_no") == index, stats_struct)).alias(f"{name}_norm")
        for index, name in enumerate(AMOUNTS)
    ]
    return checkpoint(
        stats.groupBy(digest(*PEER_GROUP_KEYS[-1]).alias("peers")).agg(*pivot_cols)
    )


def _amount_surprisal(log_amount: Column, peer_stats: Column) -> Column:
    """Return an amount's surprisal relative to the peer baseline, under a Student's t model."""
    scale = F.greatest(peer_stats["spread"], F.lit(_MIN_SCALE * _BINS_PER_LOG_UNIT))
    z_score = (_log_bin(log_amount) - peer_stats["centre"]) / scale
    bits = (_STUDENT_T_DOF + 1) / 2 * F.log2(1 + z_score * z_score / _STUDENT_T_DOF)
    return F.coalesce(bits, F.log2(1 / peer_stats["lacking"]))


def run_claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for claims that pass all validation rules."""
    return claim_anomaly_scores(read_claims(spark, data_dir))
