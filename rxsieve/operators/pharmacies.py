"""Quality metrics and risk scores for prioritizing pharmacy and prescriber audits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions import measures, rules
from rxsieve.functions.numbers import grade, percentage, total
from rxsieve.functions.text import is_digits
from rxsieve.scaling.joins import standing_join
from rxsieve.schema import CLEAN, NPI_DIGITS
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import materialize_result, scratch_table

_RiskPropagator = Callable[[DataFrame], DataFrame]


def pharmacy_scorecard(claims: DataFrame) -> DataFrame:
    """Report volume, rejections, formulary conflicts, quality grade and top defect per pharmacy."""
    count = F.col("total_claims")
    label = F.col("data_quality_flag")
    top_defect = F.min(F.when(label != CLEAN, F.struct(-count, label)))[
        "data_quality_flag"
    ]
    error_rate_pct = percentage(
        F.sum(F.when(rules.is_flagged(), count).otherwise(0)), F.sum(count)
    )
    scores = (
        claims.groupBy("pharmacy_id", label)
        .agg(
            measures.total_claims(),
            measures.total_paid(),
            F.count_if(rules.is_rejected()).alias("rejected_claims"),
            F.count_if(rules.formulary_conflict()).alias("conflict_claims"),
        )
        .groupBy("pharmacy_id")
        .agg(
            F.sum(count).alias("total_claims"),
            total("total_paid").alias("total_paid"),
            F.sum("rejected_claims").alias("rejected_claims"),
            F.sum("conflict_claims").alias("conflict_claims"),
            error_rate_pct.alias("error_rate_pct"),
            top_defect.alias("top_defect"),
        )
    )
    members = claims.groupBy(F.col("pharmacy_id").alias("served_at")).agg(
        measures.total_members()
    )
    return scores.join(
        members, F.col("pharmacy_id").eqNullSafe(F.col("served_at"))
    ).select(
        "pharmacy_id",
        "total_claims",
        "total_members",
        "total_paid",
        "rejected_claims",
        "conflict_claims",
        "error_rate_pct",
        grade(F.col("error_rate_pct")).alias("data_quality_grade"),
        "top_defect",
    )


def submission_lag(claims: DataFrame, allowed_days: int = 3) -> DataFrame:
    """Compute the exact median, p95 and maximum days from dispensing to submission per pharmacy.

    Negative lags are counted in ``impossible_claims`` and excluded from the other metrics.
    Percentiles are computed from a histogram of lags to avoid sorting each pharmacy's claims.
    """
    lag, count = F.col("lag"), F.col("count")
    valid_count = F.when(lag >= 0, count)
    by_pharmacy = Window.partitionBy("pharmacy_id")
    histogram = (
        claims.filter(rules.all_not_null("dispensing_date", "claim_submission_date"))
        .groupBy(
            "pharmacy_id",
            F.datediff("claim_submission_date", "dispensing_date").alias("lag"),
        )
        .count()
        .withColumn("reached", F.sum(valid_count).over(by_pharmacy.orderBy(lag)))
        .withColumn("timed", F.sum(valid_count).over(by_pharmacy))
    )
    percentiles = [
        F.min(F.when(100 * F.col("reached") >= percent * F.col("timed"), lag)).alias(
            name
        )
        for name, percent in (("median_days", 50), ("p95_days", 95))
    ]
    return histogram.groupBy("pharmacy_id").agg(
        F.sum(F.when(lag < 0, count).otherwise(0)).alias("impossible_claims"),
        F.sum(valid_count.otherwise(0)).alias("timed_claims"),
        F.sum(F.when(lag > allowed_days, count).otherwise(0)).alias("late_claims"),
        *percentiles,
        F.max(F.when(lag >= 0, lag)).alias("max_days"),
    )


def conflict_risk_propagation(claims: DataFrame, tolerance: float = 5e-5) -> DataFrame:
    """Score formulary conflict risk by propagating it over the pharmacy-prescriber graph.

    A node's ``risk`` is half its conflict rate (``own_rate``) plus half the claim-weighted mean
    risk of its neighbors. Pharmacies and prescribers are updated alternately until every score is
    within the relative ``tolerance`` of the fixed point.
    """
    edges = (
        claims.filter(rules.all_not_null("pharmacy_id"))
        .filter(is_digits(F.col("prescriber_npi"), NPI_DIGITS))
        .groupBy("pharmacy_id", "prescriber_npi")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(rules.formulary_conflict()).alias("hits"),
        )
    )

    def compute_risk_scores() -> DataFrame:
        edge_table = scratch_table(edges)
        with (
            _risk_propagator(
                edge_table, "pharmacy_id", "prescriber_npi"
            ) as to_prescribers,
            _risk_propagator(
                edge_table, "prescriber_npi", "pharmacy_id"
            ) as to_pharmacies,
        ):
            return _iterate_risk_scores(
                edge_table, to_prescribers, to_pharmacies, tolerance
            )

    return materialize_result(claims.sparkSession, compute_risk_scores)


def _iterate_risk_scores(
    ties: DataFrame,
    to_prescribers: _RiskPropagator,
    to_pharmacies: _RiskPropagator,
    tolerance: float,
) -> DataFrame:
    pharmacies = ties.groupBy("pharmacy_id").agg(
        (F.sum("hits") / F.sum("claims")).alias("risk")
    )
    while True:
        previous_scores = pharmacies.select(
            "pharmacy_id", F.col("risk").alias("risk_before")
        )
        updated_scores = to_pharmacies(to_prescribers(pharmacies))
        pharmacies = scratch_table(updated_scores.join(previous_scores, "pharmacy_id"))
        if _has_converged(pharmacies, tolerance):
            break

    def format_scores(scores: DataFrame, party_type: str, id_column: str) -> DataFrame:
        party_columns = F.lit(party_type).alias("party_type"), F.col(id_column).alias(
            "party_id"
        )
        return scores.select(*party_columns, "total_claims", "own_rate", "risk")

    prescribers = format_scores(
        to_prescribers(pharmacies), "PRESCRIBER", "prescriber_npi"
    )
    return format_scores(pharmacies, "PHARMACY", "pharmacy_id").unionByName(prescribers)


@contextmanager
def _risk_propagator(
    ties: DataFrame, source: str, target: str
) -> Iterator[_RiskPropagator]:
    """Yield a function that propagates risk scores from ``source`` nodes to ``target`` nodes.

    The edges in ``ties`` are partitioned once, so each call shuffles only scores and partial sums.
    """
    total_claims = F.sum("claims")
    aggregations = [
        total_claims.alias("total_claims"),
        (F.sum("hits") / total_claims).alias("own_rate"),
        (
            F.sum(F.col("hits") + F.col("claims") * F.col("risk")) / (2 * total_claims)
        ).alias("risk"),
    ]
    with standing_join(ties, [source]) as join:
        yield lambda scores: join(scores.select(source, "risk")).groupBy(target).agg(
            *aggregations
        )


def _has_converged(pharmacies: DataFrame, tolerance: float) -> bool:
    """Return whether every risk score is guaranteed to be within the relative ``tolerance``.

    Each iteration reduces the maximum error to a quarter, so the remaining error is at most a third
    of the largest change. When scores span many orders of magnitude, the relative change is used
    instead: the remaining error is at most that change times a node's distance from a conflict in
    iterations, and scores underflow beyond about 500 iterations.
    """
    delta = F.abs(F.col("risk") - F.col("risk_before"))
    max_delta, max_rel_delta, min_risk, is_propagating = (
        pharmacies.filter(F.col("risk") > 0)
        .agg(
            F.max(delta),
            F.max(delta / F.col("risk")),
            F.min("risk"),
            F.bool_or(F.col("risk_before") == 0),
        )
        .first()
    )
    if min_risk is None:
        return True
    within_tolerance = (
        max_delta / 3 <= tolerance * min_risk or max_rel_delta <= tolerance / 1000
    )
    return within_tolerance and not is_propagating


def run_pharmacy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade every pharmacy."""
    return pharmacy_scorecard(read_claims(spark, data_dir))


def run_submission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each pharmacy takes to submit its claims."""
    return submission_lag(read_claims(spark, data_dir))


def run_conflict_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pharmacies and prescribers for a formulary audit."""
    return conflict_risk_propagation(read_claims(spark, data_dir))
