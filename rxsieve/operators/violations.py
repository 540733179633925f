"""Rule violation checks. Rules evaluate a claim's field values, never its quality label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve import schema
from rxsieve.functions import rules
from rxsieve.functions.text import (
    is_digits,
    concat_matching_names,
    explode_matching_names,
)
from rxsieve.scaling.ordered import balanced_sort
from rxsieve.sources.tables import read_claims

_CATEGORIES = (
    "plan_type",
    "drug_tier",
    "formulary_status",
    "prior_auth_flag",
    "claim_status",
)


def ndc_status(claims: DataFrame) -> DataFrame:
    """Classify each NDC as VALID, MISSING, INVALID_LENGTH or NON_NUMERIC.

    Only the format is validated, so eleven zeros are valid. Trailing spaces are ignored in the
    length check but count as non-numeric characters.
    """
    code = F.col("ndc_code")
    status = (
        F.when(~rules.invalid_ndc(), "VALID")
        .when(F.length(F.rtrim(code)) == schema.NDC_DIGITS, "NON_NUMERIC")
        .when(code.isNotNull(), "INVALID_LENGTH")
        .otherwise("MISSING")
    )
    return claims.select("claim_id", code, status.alias("ndc_validation_status"))


def ndc_violations(claims: DataFrame) -> DataFrame:
    """Return claims whose NDC is not eleven digits, with the failure reason, sorted by claim id."""
    return balanced_sort(ndc_status(claims.filter(rules.invalid_ndc())), "claim_id")


def date_violations(claims: DataFrame) -> DataFrame:
    """Return claims submitted before dispensing (negative ``days_between``), sorted by claim id."""
    violations = claims.filter(rules.date_mismatch()).select(
        "claim_id",
        "member_id",
        "dispensing_date",
        "claim_submission_date",
        F.datediff("claim_submission_date", "dispensing_date").alias("days_between"),
    )
    return balanced_sort(violations, "claim_id")


def copay_violations(claims: DataFrame) -> DataFrame:
    """Return claims whose copay exceeds the total paid, largest overage first."""
    violations = claims.filter(rules.copay_exceeds_paid()).select(
        "claim_id",
        "member_id",
        "paid_amount",
        "copay_amount",
        "plan_paid_amount",
        (F.col("copay_amount") - F.col("paid_amount")).alias("overage_amount"),
    )
    return balanced_sort(violations, F.desc("overage_amount"), "claim_id")


def formulary_conflicts(claims: DataFrame) -> DataFrame:
    """The off-formulary claims paid without prior authorization, largest payment first."""
    conflicts = claims.filter(rules.formulary_conflict()).select(
        "claim_id",
        "member_id",
        "drug_name",
        "formulary_status",
        "prior_auth_flag",
        "claim_status",
        "paid_amount",
    )
    return balanced_sort(conflicts, F.desc("paid_amount"), "claim_id")


def with_broken_rules(claims: DataFrame) -> DataFrame:
    """Add ``broken_rules`` (the names of the violated defect rules) and ``broken_count``."""
    conditions = rules.broken_rules()
    return claims.withColumns(
        {
            "broken_rules": concat_matching_names(conditions),
            "broken_count": sum(
                condition.cast("int") for condition in conditions.values()
            ),
        }
    )


def label_by_rules(claims: DataFrame) -> DataFrame:
    """Fill null quality labels with the first violated rule, or CLEAN if there is none.

    The grade and the dashboard depend on the label, so this lets them run on unlabelled sources.
    The label column may be absent. Existing labels are preserved.
    """
    rule_labels = [
        F.when(condition, defect) for defect, condition in rules.broken_rules().items()
    ]
    existing_label_cols = (
        ["data_quality_flag"] if "data_quality_flag" in claims.columns else []
    )
    label = F.coalesce(*existing_label_cols, *rule_labels, F.lit(schema.CLEAN))
    return claims.withColumn("data_quality_flag", label)


def consistency_violations(claims: DataFrame) -> DataFrame:
    """Return one row per claim and consistency ``problem`` not covered by the five defect rules.

    Checks for amounts that do not reconcile, a rejection code inconsistent with the claim status, a
    malformed prescriber NPI, and a value outside its code list (reported under the column name).
    """
    has_rejection_code = F.coalesce(F.col("rejection_code") != "", F.lit(False))
    well_formed_npi = is_digits(F.col("prescriber_npi"), schema.NPI_DIGITS)
    conditions = {
        "AMOUNTS": rules.amounts_unbalanced(),
        "CODE_MISSING": rules.is_rejected() & ~has_rejection_code,
        "CODE_UNEXPECTED": F.col("claim_status").isin("Paid", "Reversed")
        & has_rejection_code,
        "NPI_FORMAT": ~rules.missing_npi() & ~well_formed_npi,
        **{
            name.upper(): ~F.col(name).isin(*schema.CODE_LISTS[name])
            for name in _CATEGORIES
        },
    }
    return claims.select(
        "claim_id", "member_id", explode_matching_names(conditions).alias("problem")
    )


def run_ndc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the format of each claim's NDC."""
    return ndc_status(read_claims(spark, data_dir))


def run_ndc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims whose NDC is not eleven digits."""
    return ndc_violations(read_claims(spark, data_dir))


def run_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims submitted before dispensing."""
    return date_violations(read_claims(spark, data_dir))


def run_copay_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims whose copay exceeds the total paid."""
    return copay_violations(read_claims(spark, data_dir))


def run_formulary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the off-formulary claims paid without authorization."""
    return formulary_conflicts(read_claims(spark, data_dir))


def run_label_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing quality labels using the five defect rules."""
    return label_by_rules(read_claims(spark, data_dir))


def run_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the consistency violations not covered by the five defect rules."""
    return consistency_violations(read_claims(spark, data_dir))
