"""Dashboard measures: named aggregates that work under any filter and grouping.

Spend covers claims of every status. Filter first to see paid claims only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.functions.numbers import divide_half_up, total
from rxsieve.functions.rules import is_flagged
from rxsieve.schema import AMOUNT_TYPE, TOTAL_TYPE

TOOLTIP_MEASURES = ("claim_count", "total_paid")


def total_claims() -> Column:
    """Count all rows, including those with a null claim id."""
    return F.count("*").alias("total_claims")


def claim_count() -> Column:
    """Count rows with a non-null claim id."""
    return F.count("claim_id").alias("claim_count")


def flagged_claims_count() -> Column:
    """Count rows that are not labelled clean."""
    return F.count_if(is_flagged()).alias("flagged_claims_count")


def error_rate(flagged: Column | None = None, claims: Column | None = None) -> Column:
    """Return the unrounded fraction of rows that are flagged; 0 for empty input.

    Both counts are aggregated here unless precomputed counts are passed in.
    """
    counts = (
        (flagged_claims_count(), total_claims())
        if claims is None
        else (flagged, claims)
    )
    return F.coalesce(F.try_divide(*counts), F.lit(0.0)).alias("error_rate")


def total_paid() -> Column:
    """Sum the combined amount paid by the plan and members."""
    return total("paid_amount").alias("total_paid")


def total_plan_paid() -> Column:
    """Sum the amount paid by the plan."""
    return total("plan_paid_amount").alias("total_plan_paid")


def avg_paid_per_claim() -> Column:
    """Divide total paid by the row count, including rows with a null amount; 0 for empty input."""
    mean = divide_half_up(total_paid(), total_claims(), AMOUNT_TYPE)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.when(total_claims() > 0, mean).otherwise(zero).alias("avg_paid_per_claim")


def total_members() -> Column:
    """Return the exact distinct member count. Not additive across groups."""
    return F.count_distinct("member_id").alias("total_members")


def tooltip_measures() -> list[Column]:
    """Return the two measures shown in every chart tooltip."""
    return [claim_count(), total_paid()]


MEASURES = {
    "total_claims": total_claims,
    "claim_count": claim_count,
    "flagged_claims_count": flagged_claims_count,
    "error_rate": error_rate,
    "total_paid": total_paid,
    "total_plan_paid": total_plan_paid,
    "avg_paid_per_claim": avg_paid_per_claim,
    "total_members": total_members,
}


def aggregate_measures(
    rows: DataFrame, keys: Sequence[Column | str], *names: str, **counts: Column
) -> DataFrame:
    """Aggregate the named measures, which must be additive, and any extra ``counts`` by ``keys``.

    ``rows`` may be claims, or the same measures pre-aggregated at a finer grain, which are then
    rolled up. This lets several reports share one scan of the claims.
    """

    def build_agg(name: str) -> Column:
        if name not in rows.columns:
            return counts[name] if name in counts else MEASURES[name]()
        return total(name) if rows.schema[name].dataType == TOTAL_TYPE else F.sum(name)

    return rows.groupBy(*keys).agg(
        *(build_agg(name).alias(name) for name in (*names, *counts))
    )
