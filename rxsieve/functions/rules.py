"""Row-level claim predicates.

The five defect rules validate a claim's field values. ``data_quality_flag`` is the label assigned
by the source system; the two are independent and often disagree.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsieve.functions.text import is_blank, is_digits
from rxsieve.schema import CLEAN, HIGH_TIERS, NDC_DIGITS


def is_paid() -> Column:
    """Check whether the claim was paid, as opposed to rejected or reversed."""
    return F.col("claim_status") == "Paid"


def is_rejected() -> Column:
    """Check whether the claim was rejected."""
    return F.col("claim_status") == "Rejected"


def is_high_tier() -> Column:
    """Check whether the drug is in a high-cost tier."""
    return F.col("drug_tier").isin(*HIGH_TIERS)


def is_off_formulary() -> Column:
    """Check whether the drug is off the plan's formulary (its list of covered drugs)."""
    return F.col("formulary_status") == "Off-Formulary"


def has_label(label: str) -> Column:
    """Check whether the source quality flag equals ``label`` exactly. Never null."""
    return F.col("data_quality_flag").eqNullSafe(label)


def is_flagged() -> Column:
    """Check whether the source label is anything but clean; a null label counts as flagged."""
    return ~has_label(CLEAN)


def invalid_ndc() -> Column:
    """Check whether the National Drug Code (NDC) is null or not eleven digits."""
    code = F.col("ndc_code")
    return code.isNull() | ~is_digits(code, NDC_DIGITS)


def missing_npi() -> Column:
    """Check whether the prescriber NPI is null or blank."""
    npi = F.col("prescriber_npi")
    return npi.isNull() | is_blank(npi)


def date_mismatch() -> Column:
    """Check whether the claim was submitted before the drug was dispensed."""
    return F.col("claim_submission_date") < F.col("dispensing_date")


def copay_exceeds_paid() -> Column:
    """Check whether the copay exceeds the total paid amount."""
    return F.col("copay_amount") > F.col("paid_amount")


def formulary_conflict() -> Column:
    """An off-formulary drug was paid for without prior authorization."""
    return is_off_formulary() & (F.col("prior_auth_flag") == "N") & is_paid()


def amounts_unbalanced() -> Column:
    """Check whether the copay plus the plan-paid amount differs from the total paid."""
    return F.col("paid_amount") != F.col("copay_amount") + F.col("plan_paid_amount")


def broken_rules() -> dict[str, Column]:
    """Map each defect to its rule violation predicate. Null results are treated as false."""
    rules = {
        "INVALID_NDC": invalid_ndc(),
        "MISSING_NPI": missing_npi(),
        "DATE_MISMATCH": date_mismatch(),
        "COPAY_EXCEEDS_PAID": copay_exceeds_paid(),
        "FORMULARY_CONFLICT": formulary_conflict(),
    }
    return {defect: F.coalesce(rule, F.lit(False)) for defect, rule in rules.items()}


def violates_any_rule() -> Column:
    """Check whether the claim violates at least one of the five rules. Never null."""
    return reduce(operator.or_, broken_rules().values())


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
