"""Measure agreement between defect rules and source labels, and identify the sources of defects."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxsieve.functions import measures
from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.numbers import decimal_literal, grade, percentage
from rxsieve.functions.rules import all_not_null, broken_rules, is_flagged, has_label
from rxsieve.scaling.subsets import (
    GROUPING_SET,
    expand_grouping_sets,
    repartition_for_expansion,
    grouping_set_masks,
)
from rxsieve.schema import DEFECTS
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

SEGMENT_COLUMNS = (
    "plan_type",
    "member_state",
    "drug_tier",
    "pharmacy_id",
    "month_start",
)
_COARSE_COLUMNS = tuple(name for name in SEGMENT_COLUMNS if name != "pharmacy_id")


def label_rule_agreement(claims: DataFrame) -> DataFrame:
    """Return each defect's confusion matrix of rule against label, with precision and recall."""
    confusion_matrices = []
    for defect in DEFECTS:
        fails_rule = F.col(defect)
        is_labelled = has_label(defect)
        confusion_matrices.append(
            F.struct(
                F.lit(defect).alias("defect"),
                F.count_if(fails_rule & is_labelled).alias("rule_and_label"),
                F.count_if(fails_rule & ~is_labelled).alias("rule_only"),
                F.count_if(~fails_rule & is_labelled).alias("label_only"),
                F.count_if(~fails_rule & ~is_labelled).alias("neither"),
            )
        )
    true_positives = F.col("rule_and_label")
    return (
        claims.withColumns(broken_rules())
        .agg(F.array(*confusion_matrices).alias("tables"))
        .select(F.inline("tables"))
        .withColumn(
            "rule_precision",
            F.try_divide(true_positives, true_positives + F.col("rule_only")),
        )
        .withColumn(
            "rule_recall",
            F.try_divide(true_positives, true_positives + F.col("label_only")),
        )
    )


def rule_based_grade(claims: DataFrame) -> DataFrame:
    """Grade each plan and month using only the rules, which also works for unlabelled claims."""
    return (
        claims.withColumns(broken_rules())
        .groupBy("plan_type", dispensing_month())
        .agg(
            measures.total_claims(),
            *(F.count_if(defect).alias(defect.lower()) for defect in DEFECTS),
            F.count_if(F.greatest(*DEFECTS)).alias("failing_claims"),
        )
        .withColumn(
            "error_rate_pct", percentage(F.col("failing_claims"), F.col("total_claims"))
        )
        .withColumn("data_quality_grade", grade(F.col("error_rate_pct")))
    )


def defect_hot_spots(
    claims: DataFrame, max_fixed: int = 3, min_claims: int = 50, min_lift: float = 1.5
) -> DataFrame:
    """Return the segments whose error rate is at least ``min_lift`` times the overall rate.

    A segment is defined by non-null values for up to ``max_fixed`` of the dimensions plan, state,
    tier, pharmacy and month. The other dimensions are null in the output.
    """
    claim_count = F.col("total_claims")
    flagged_count = F.col("flagged_claims")
    base_counts = checkpoint(
        claims.withColumn("month_start", dispensing_month())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            measures.total_claims(),
            measures.flagged_claims_count().alias("flagged_claims"),
        )
    )
    coarse_counts = checkpoint(
        base_counts.groupBy(*_COARSE_COLUMNS).agg(*_summed_counts())
    )
    overall_claims, overall_flagged = (
        F.lit(n or 0) for n in coarse_counts.agg(*_summed_counts()).first()
    )

    # Nearly all segments include a pharmacy. The code lists and the number of months bound each
    # pharmacy's pre-aggregated rows, so its segments can be aggregated and filtered in a single
    # task, which emits only the hot spots.
    expanded_row_count = base_counts.count() * len(
        grouping_set_masks(_COARSE_COLUMNS, range(max_fixed))
    )
    pharmacy_counts = base_counts.filter(all_not_null("pharmacy_id"))
    repartitioned = repartition_for_expansion(
        pharmacy_counts, "pharmacy_id", expanded_row_count
    )
    segments = _aggregate_segments(
        repartitioned, range(max_fixed), "pharmacy_id"
    ).unionByName(
        _aggregate_segments(coarse_counts, range(1, max_fixed + 1)),
        allowMissingColumns=True,
    )
    # Cross-multiply the counts to avoid rounding error, as a lift equal to the threshold qualifies.
    count_type = DecimalType(15, 0)
    meets_min_lift = flagged_count.cast(count_type) * overall_claims.cast(
        count_type
    ) >= (
        decimal_literal(min_lift)
        * claim_count.cast(count_type)
        * overall_flagged.cast(count_type)
    )
    return (
        segments.filter(
            (claim_count >= min_claims) & (flagged_count > 0) & meets_min_lift
        )
        .select(
            *SEGMENT_COLUMNS,
            claim_count,
            flagged_count,
            (flagged_count / claim_count).alias("error_rate"),
        )
        .withColumn(
            "lift", F.col("error_rate") / F.try_divide(overall_flagged, overall_claims)
        )
    )


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_claims", "flagged_claims")]


def _aggregate_segments(
    counts: DataFrame, set_sizes: Iterable[int], *extra_keys: str
) -> DataFrame:
    """Sum counts by ``extra_keys`` and each grouping set of coarse columns of the given sizes."""
    non_null_count = sum(F.isnotnull(name).cast("int") for name in _COARSE_COLUMNS)
    return (
        expand_grouping_sets(
            counts, _COARSE_COLUMNS, grouping_set_masks(_COARSE_COLUMNS, set_sizes)
        )
        .filter(non_null_count == F.bit_count(GROUPING_SET))
        .groupBy(*extra_keys, *_COARSE_COLUMNS)
        .agg(*_summed_counts())
    )


def frequent_defect_sources(claims: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (pharmacy, label) pairs that account for at least ``min_share`` of flagged claims.

    There are far fewer pairs than claims, so exact counting is as fast as an approximate sketch.
    """
    source_counts = (
        claims.filter(is_flagged())
        .groupBy("pharmacy_id", "data_quality_flag")
        .agg(F.count("*").alias("approx_claims"))
    )
    return source_counts.withColumn(
        "flagged_total", source_counts.agg(F.sum("approx_claims")).scalar()
    ).filter(
        F.col("approx_claims") >= decimal_literal(min_share) * F.col("flagged_total")
    )


def run_label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each defect rule with the label of the same name."""
    return label_rule_agreement(read_claims(spark, data_dir))


def run_rule_based_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each plan and month using only the rules."""
    return rule_based_grade(read_claims(spark, data_dir))


def run_defect_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments with an unusually high error rate."""
    return defect_hot_spots(read_claims(spark, data_dir))


def run_frequent_defect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (pharmacy, label) pairs that occur frequently among flagged claims."""
    return frequent_defect_sources(read_claims(spark, data_dir))
