"""Pass/fail data quality gate for a scheduler to check before publishing a claims table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import rules
from rxsieve.functions.numbers import (
    GRADE_THRESHOLDS,
    PERCENT_TYPE,
    decimal_literal,
    percentage,
)
from rxsieve.schema import DEFECTS, FILL_KEY
from rxsieve.sources.tables import read_claims

# Maximum percentage of failing rows per check. Requires grade C overall and grade A per defect.
DEFAULT_LIMITS = {
    "ANY_RULE": GRADE_THRESHOLDS["C"],
    **dict.fromkeys(DEFECTS, GRADE_THRESHOLDS["A"]),
    "MISSING_KEY": 2,
    "UNBALANCED_AMOUNTS": 5,
}


def _failures() -> dict[str, Column]:
    return {
        "ANY_RULE": rules.violates_any_rule(),
        **rules.broken_rules(),
        "MISSING_KEY": ~rules.all_not_null("claim_id", *FILL_KEY),
        "UNBALANCED_AMOUNTS": rules.amounts_unbalanced(),
    }


def quality_gate(
    claims: DataFrame, limits: Mapping[str, float] = DEFAULT_LIMITS
) -> DataFrame:
    """Count failing rows per check in ``limits`` and report whether each is within its threshold.

    All checks run in a single scan and compare the unrounded failure rate. An empty table fails
    every check, since it usually indicates a missing upstream delivery.
    """
    failure_conditions = _failures()
    if not limits or not set(limits) <= set(failure_conditions):
        raise ValueError(
            f"Limits must be for some of {list(failure_conditions)}, not for {list(limits)}"
        )
    check_results = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.count("*").alias("total_claims"),
            F.count_if(failure_conditions[check]).alias("failing_claims"),
            decimal_literal(limit).alias("allowed"),
        )
        for check, limit in limits.items()
    ]
    total_count = F.col("total_claims")
    failing_count = F.col("failing_claims")
    return (
        claims.agg(F.array(*check_results).alias("outcomes"))
        .select(F.inline("outcomes"))
        .select(
            "check_name",
            total_count,
            failing_count,
            percentage(failing_count, total_count).alias("failing_pct"),
            F.col("allowed").cast(PERCENT_TYPE).alias("limit_pct"),
            (
                (total_count > 0)
                & (failing_count * 100 <= F.col("allowed") * total_count)
            ).alias("passed"),
        )
    )


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the claims pass each data quality check required for publishing."""
    return quality_gate(read_claims(spark, data_dir))
