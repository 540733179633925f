"""Inject labelled defects into clean claims to test whether data quality checks detect them.

Every random choice is a hash of the seed and the claim id, so the same seed corrupts the same
claims regardless of row order or partitioning. Claim ids must be non-null and unique, which
:func:`clean_claims` guarantees.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.hashing import seeded_randint
from rxsieve.functions.numbers import decimal_literal, from_cents
from rxsieve.functions.rules import all_not_null, broken_rules, has_label
from rxsieve.operators.duplicates import repeated_claim_ids
from rxsieve.scaling.joins import lookup_join
from rxsieve.scaling.sampling import mark_sample
from rxsieve.schema import AMOUNT_TYPE, CLEAN, DEFECTS
from rxsieve.sources.tables import read_claims

DEFAULT_RATE = 0.15
DEFAULT_SEED = 42

# Invalid NDC values to inject. The last is wrong but well formed, so no rule detects it.
BAD_NDC_CODES = ("INVALID", "00012-XYZ", "123", "ABCDE12345", "00000000000")

# Inclusive ranges for how far a submission precedes dispensing and a copay exceeds the paid amount.
DAYS_EARLY = (1, 9)
EXCESS_CENTS = (500, 5000)

_WEIGHT_RESOLUTION = 2**30


def clean_claims(claims: DataFrame) -> DataFrame:
    """Return claims labelled clean whose id is non-null and unique across the whole table."""
    clean = claims.filter(has_label(CLEAN) & all_not_null("claim_id"))
    return lookup_join(
        clean, repeated_claim_ids(claims), ["claim_id"], "left_anti", reused=True
    )


def mark_exact_sample(
    claims: DataFrame, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``selected``, true for exactly ``rate`` of the claims, rounded half to even."""
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must be from 0 to 1, not {rate}")
    marked = mark_sample(
        claims, [], ["claim_id"], lambda n: F.bround(n * decimal_literal(rate)), seed
    )
    return marked.select(*claims.columns, "selected")


def assign_defects(
    marked: DataFrame,
    weights: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``defect``, sampled using ``weights`` (uniform by default) for each ``selected`` claim."""
    if weights is None:
        weights = dict.fromkeys(DEFECTS, 1)
    weight_sum = sum(weights.values())
    if not set(weights) <= set(DEFECTS) or weight_sum <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"Weights must be for {DEFECTS}, not negative and not all 0: {weights}"
        )

    random_value = seeded_randint(_WEIGHT_RESOLUTION, seed, "defect", "claim_id")
    choices, cumulative_weight = [], 0.0
    for defect in DEFECTS:
        cumulative_weight += weights.get(defect, 0)
        choices.append(
            F.when(
                random_value
                < round(_WEIGHT_RESOLUTION * cumulative_weight / weight_sum),
                defect,
            )
        )
    return marked.withColumn("defect", F.when(F.col("selected"), F.coalesce(*choices)))


def _apply_defect(
    assigned: DataFrame, defect: str, **values: Column | str
) -> DataFrame:
    """Overwrite the given columns and the quality label for claims assigned ``defect``."""
    has_defect = F.col("defect") == defect
    updates = {**values, "data_quality_flag": defect}
    return assigned.withColumns(
        {
            name: F.when(has_defect, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _random_int_between(bounds: tuple[int, int], seed: int, salt: str) -> Column:
    low, high = bounds
    return low + seeded_randint(high - low + 1, seed, salt, "claim_id")


def inject_invalid_ndc(assigned: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace the NDC with a random invalid code for claims assigned INVALID_NDC."""
    code_index = seeded_randint(len(BAD_NDC_CODES), seed, "bad code", "claim_id")
    return _apply_defect(
        assigned,
        "INVALID_NDC",
        ndc_code=F.array(*map(F.lit, BAD_NDC_CODES))[code_index],
    )


def inject_missing_npi(assigned: DataFrame) -> DataFrame:
    """Set the prescriber NPI to an empty string for claims assigned MISSING_NPI."""
    return _apply_defect(assigned, "MISSING_NPI", prescriber_npi="")


def inject_date_mismatch(assigned: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Set the submission date before the dispensing date for claims assigned DATE_MISMATCH."""
    early_date = F.date_sub(
        "dispensing_date", _random_int_between(DAYS_EARLY, seed, "days early")
    )
    return _apply_defect(assigned, "DATE_MISMATCH", claim_submission_date=early_date)


def inject_copay_exceeds_paid(
    assigned: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set the copay above the paid amount for claims assigned COPAY_EXCEEDS_PAID."""
    copay = F.col("paid_amount") + from_cents(
        _random_int_between(EXCESS_CENTS, seed, "excess")
    )
    return _apply_defect(
        assigned, "COPAY_EXCEEDS_PAID", copay_amount=copay.try_cast(AMOUNT_TYPE)
    )


def inject_formulary_conflict(assigned: DataFrame) -> DataFrame:
    """Turn the claims assigned FORMULARY_CONFLICT into unauthorized off-formulary payments."""
    return _apply_defect(
        assigned,
        "FORMULARY_CONFLICT",
        formulary_status="Off-Formulary",
        prior_auth_flag="N",
        claim_status="Paid",
        rejection_code="",
    )


def inject_defects(assigned: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Corrupt and label every claim that was assigned a defect."""
    claims = inject_invalid_ndc(assigned, seed)
    claims = inject_missing_npi(claims)
    claims = inject_date_mismatch(claims, seed)
    claims = inject_copay_exceeds_paid(claims, seed)
    return inject_formulary_conflict(claims)


def generate_labelled_defects(
    clean: DataFrame,
    rate: float = DEFAULT_RATE,
    weights: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``rate`` of the claims and inject one labelled defect into each."""
    assigned = assign_defects(mark_exact_sample(clean, rate, seed), weights, seed)
    return inject_defects(assigned, seed).select(*clean.columns)


def is_defect_detected() -> Column:
    """Check whether a claim violates the rule corresponding to its defect label."""
    return F.greatest(
        *(has_label(defect) & violated for defect, violated in broken_rules().items())
    )


def run_mark_exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random sample of exactly 15 percent of the clean claims."""
    return mark_exact_sample(clean_claims(read_claims(spark, data_dir)))


def run_assign_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random defect to each sampled clean claim."""
    return assign_defects(run_mark_exact_sample(spark, data_dir))


def run_inject_invalid_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject only INVALID_NDC defects into the clean claims."""
    return inject_invalid_ndc(run_assign_defects(spark, data_dir))


def run_inject_missing_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject only MISSING_NPI defects into the clean claims."""
    return inject_missing_npi(run_assign_defects(spark, data_dir))


def run_inject_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject only DATE_MISMATCH defects into the clean claims."""
    return inject_date_mismatch(run_assign_defects(spark, data_dir))


def run_inject_copay_exceeds_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject only COPAY_EXCEEDS_PAID defects into the clean claims."""
    return inject_copay_exceeds_paid(run_assign_defects(spark, data_dir))


def run_inject_formulary_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject only FORMULARY_CONFLICT defects into the clean claims."""
    return inject_formulary_conflict(run_assign_defects(spark, data_dir))
