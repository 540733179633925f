"""The validation suite: eleven independent checks on one claims table."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import rules
from rxsieve.functions.text import index_in_choices
from rxsieve.operators import audits, duplicates, violations
from rxsieve.plans.stored_results import store_results, summarize_results
from rxsieve.session import execute_concurrently
from rxsieve.sources.tables import register_claims_view, scan_claims, create_values_df
from rxsieve.workspace import new_scratch_path, scratch_scope, scratch_table

CHECKS = {
    "record_count_audit": audits.record_count_audit,
    "completeness": audits.completeness,
    "ndc_violations": violations.ndc_violations,
    "date_violations": violations.date_violations,
    "copay_violations": violations.copay_violations,
    "formulary_conflicts": violations.formulary_conflicts,
    "duplicate_claims": duplicates.duplicate_claims,
    "rejection_distribution": audits.rejection_distribution,
    "tier_spend": audits.tier_spend,
    "monthly_volume": audits.monthly_volume,
    "executive_summary": audits.executive_summary,
}
_VIOLATION_LISTS = (
    "ndc_violations",
    "date_violations",
    "copay_violations",
    "formulary_conflicts",
)
_SHUFFLING_CHECKS = ("record_count_audit", "duplicate_claims")


def store_checks(claims: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the result of every check under ``output``, using five concurrent scans of ``claims``.

    One scan filters the claims for all four violation lists, and one pre-aggregates them for five
    audits. Counting members takes another, and duplicate detection takes a sample and a full scan.
    """
    has_violation = (
        rules.invalid_ndc()
        | rules.date_mismatch()
        | rules.copay_exceeds_paid()
        | rules.formulary_conflict()
    )
    summary_checks = [
        name for name in CHECKS if name not in _VIOLATION_LISTS + _SHUFFLING_CHECKS
    ]

    def store(df: DataFrame, names: Sequence[str]) -> dict[str, DataFrame]:
        return store_results(df, {name: CHECKS[name] for name in names}, output)

    with scratch_scope(claims.sparkSession):
        results = execute_concurrently(
            claims.sparkSession,
            [
                lambda: store(claims, _SHUFFLING_CHECKS),
                lambda: store(
                    scratch_table(claims.filter(has_violation)), _VIOLATION_LISTS
                ),
                lambda: store(
                    scratch_table(audits.compute_audit_aggregates(claims)),
                    summary_checks,
                ),
            ],
        )
    return dict(ChainMap(*results))


def validation_suite(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Run every check on the named table, write each result under ``output``, and return a summary.

    Violations are reported as results and do not fail the job. A table is rejected, with a
    ``ValueError``, only if it is missing a claim column.
    """
    results = store_checks(scan_claims(spark, table), output)
    return (
        summarize_results(results, create_values_df(spark, "result", CHECKS))
        .select(
            (index_in_choices(F.col("result"), list(CHECKS)) + 1).alias("check_no"),
            F.col("result").alias("check_name"),
            "result_rows",
            "result_paid",
        )
        .orderBy("check_no")
    )


def run_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven checks and store their results."""
    return validation_suite(
        spark,
        register_claims_view(spark, data_dir),
        new_scratch_path(spark, "validation"),
    )
