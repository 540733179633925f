"""Classifiers for a claim's data quality label and rejection risk."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import rules
from rxsieve.models.frequency_model import (
    FrequencyModel,
    binned_feature,
    categorical_feature,
    yes_no,
)
from rxsieve.scaling import ordered
from rxsieve.schema import CLAIM_STATUSES, DRUG_TIERS, LABELS, PLAN_TYPES, THERAPY_KEY
from rxsieve.sources.tables import read_claims, write_table
from rxsieve.workspace import checkpoint, new_scratch_path

# Models are trained on claims dispensed before this date and score all remaining claims.
DEFAULT_CUTOFF = date(2025, 7, 1)

_PLACEHOLDER_CODES = ("00000000000", "99999999999")

_SUBMISSION_ORDER = (
    "dispensing_date",
    "claim_submission_date",
    "claim_id",
    "days_supply",
)


def _is_training_row(target: str, classes: Sequence[str], cutoff: date) -> Column:
    is_eligible = rules.all_not_null(target, "dispensing_date") & F.col(target).isin(
        *classes
    )
    return is_eligible & (F.col("dispensing_date") < cutoff)


def label_model() -> FrequencyModel:
    """Build a model of the source's quality label from rule violations and signals rules miss."""
    features = [
        *map(yes_no, rules.broken_rules().values()),
        yes_no(F.col("ndc_code").isin(*_PLACEHOLDER_CODES)),
        yes_no(F.isnull("ndc_code")),
        yes_no(F.isnull("prescriber_npi")),
        yes_no(rules.amounts_unbalanced()),
        categorical_feature("plan_type", PLAN_TYPES),
        categorical_feature("drug_tier", DRUG_TIERS),
    ]
    return FrequencyModel(features, "data_quality_flag", LABELS, prior_claims=5)


def defect_label_classifier(
    claims: DataFrame, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled claims before ``cutoff`` and predict the label for the remaining claims.

    Writes the ``model``, ``predictions`` and per-label ``recall`` tables under ``output_dir``.
    """
    is_training = _is_training_row("data_quality_flag", LABELS, cutoff)
    model = label_model()
    model.train(claims.filter(is_training), f"{output_dir}/model")

    confidence = F.array_max("probabilities")
    argmax_position = F.array_position("probabilities", confidence).cast("int")
    predictions = model.score(
        claims.filter(~is_training), f"{output_dir}/model"
    ).select(
        "claim_id",
        "dispensing_date",
        "data_quality_flag",
        F.element_at(F.lit(list(LABELS)), argmax_position).alias("predicted_flag"),
        confidence.alias("confidence"),
    )
    predictions = write_table(predictions, f"{output_dir}/predictions")
    write_table(label_recall(predictions), f"{output_dir}/recall")
    return predictions


def label_recall(predictions: DataFrame) -> DataFrame:
    """Compute recall for each known label."""
    label = F.col("data_quality_flag")
    true_positives = F.count_if(F.col("predicted_flag") == label)
    return (
        predictions.filter(label.isin(*LABELS))
        .groupBy(label)
        .agg(
            F.count("*").alias("scored_claims"),
            (true_positives / F.count("*")).alias("recall"),
        )
    )


def with_refill_timing(claims: DataFrame) -> DataFrame:
    """Add ``supply_used``: the elapsed fraction of the member's previous supply of the drug.

    It is null for a member's first claim for the drug and for claims whose order is ambiguous.
    It does not depend on claim outcomes, so it is available before adjudication.
    """
    current = F.struct(*_SUBMISSION_ORDER)
    window_functions = {
        "before": ordered.previous(*_SUBMISSION_ORDER),
        "after": ordered.following(*_SUBMISSION_ORDER),
    }
    windowed = ordered.with_group_windows(
        claims, THERAPY_KEY, _SUBMISSION_ORDER, window_functions
    )
    is_tied = current.eqNullSafe(F.col("before")) | current.eqNullSafe(F.col("after"))
    prev_supply = F.col("before.days_supply")
    supply_used = F.when(
        rules.all_not_null(*THERAPY_KEY) & ~is_tied & (prev_supply > 0),
        F.datediff("dispensing_date", "before.dispensing_date") / prev_supply,
    )
    return windowed.select(*claims.columns, supply_used.alias("supply_used"))


def rejection_model() -> FrequencyModel:
    """Build a claim status model from common rejection causes. Needs :func:`with_refill_timing`."""
    features = [
        yes_no(F.col("prior_auth_flag") == "Y"),
        yes_no(rules.is_high_tier()),
        yes_no(rules.is_off_formulary()),
        binned_feature(F.try_divide("quantity_dispensed", "days_supply"), [3]),
        binned_feature(F.col("supply_used"), [0, 0.75]),
    ]
    return FrequencyModel(features, "claim_status", CLAIM_STATUSES)


def rejection_risk_model(
    claims: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on adjudicated claims before ``cutoff`` and predict ``rejection_risk`` for the rest."""
    inputs = claims.select(
        *THERAPY_KEY,
        *_SUBMISSION_ORDER,
        "quantity_dispensed",
        "drug_tier",
        "formulary_status",
        "prior_auth_flag",
        "claim_status",
    )
    features_df = checkpoint(with_refill_timing(inputs).drop(*THERAPY_KEY))
    is_training = _is_training_row("claim_status", CLAIM_STATUSES, cutoff)
    model = rejection_model()
    model.train(features_df.filter(is_training), path)

    risk = F.col("probabilities")[CLAIM_STATUSES.index("Rejected")]
    return model.score(features_df.filter(~is_training), path).select(
        "claim_id", "dispensing_date", "claim_status", risk.alias("rejection_risk")
    )


def run_defect_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older claims and predict the quality label for the rest."""
    return defect_label_classifier(
        read_claims(spark, data_dir), new_scratch_path(spark, "label-model")
    )


def run_rejection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older claims and predict the rejection probability for the rest."""
    return rejection_risk_model(
        read_claims(spark, data_dir), new_scratch_path(spark, "rejection-model")
    )
