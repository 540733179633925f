"""Materialized tables for dashboards and leadership reports."""

from collections import ChainMap
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import measures
from rxsieve.functions.numbers import error_band
from rxsieve.operators import dashboard, estimates, fact_table, findings
from rxsieve.plans.stored_results import store_results, summarize_results
from rxsieve.schema import PLAN_TYPES
from rxsieve.session import execute_concurrently
from rxsieve.sources import deliveries
from rxsieve.sources.filesystem import literal_path
from rxsieve.sources.tables import read_claims, create_values_df, write_table
from rxsieve.workspace import (
    new_scratch_path,
    materialize_result,
    scratch_scope,
    scratch_table,
)

ALL_PLANS = "All"
PLAN_SELECTIONS = (ALL_PLANS, *PLAN_TYPES)

DASHBOARD_COLUMNS = (
    *dashboard.TRIAGE_COLUMNS,
    "drug_tier",
    "plan_paid_amount",
    "formulary_status",
    "prior_auth_flag",
    "claim_status",
)
_CHART_AXES = (
    "claim_status",
    "data_quality_flag",
    "drug_tier",
    "formulary_status",
    "prior_auth_flag",
)


def _kpi_cards_by_selection(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute KPI cards for every plan selection, with zero counts for those without claims."""
    selections = create_values_df(
        claims.sparkSession, "plan_selection", PLAN_SELECTIONS
    )
    return (
        selections.join(dashboard.kpi_cards(claims, by), "plan_selection", "left")
        .fillna(0, ["total_claims", "total_members", "error_rate"])
        .withColumn("error_band", error_band(F.col("error_rate")))
    )


PAGES = {
    1: {
        "kpi_cards": _kpi_cards_by_selection,
        "claims_by_status": dashboard.claims_by_status,
        "monthly_trend": dashboard.monthly_trend,
    },
    2: {
        "flagged_records": dashboard.flagged_records,
        "error_type_distribution": dashboard.error_type_distribution,
        "error_rate_by_plan": dashboard.error_rate_by_plan,
    },
    3: {
        "volume_by_tier": dashboard.volume_by_tier,
        "top_drugs": dashboard.top_drugs,
        "formulary_breakdown": dashboard.formulary_breakdown,
    },
}
DRILL_TABLE = "drill_through"


def _explode_plan_selections(df: DataFrame) -> DataFrame:
    """Repeat each row for every ``plan_selection`` that includes its plan."""
    plan = F.col("plan_type")
    all_plans = F.lit(ALL_PLANS)
    selections = F.when(plan.isin(*PLAN_TYPES), F.array(all_plans, plan))
    return df.withColumn(
        "plan_selection", F.explode(selections.otherwise(F.array(all_plans)))
    )


def store_dashboard(claims: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite each visual's table under ``output``, with rows for every ``plan_selection``.

    Charts are rolled up from per-plan aggregates. Only the KPI cards aggregate the claims directly,
    since distinct member counts are not additive across plans. The table for :func:`drill` is
    overwritten along with the visuals.
    """
    spark = claims.sparkSession
    visuals = {
        name: partial(visual, by=["plan_selection"])
        for page in PAGES.values()
        for name, visual in page.items()
    }
    charts = set(visuals) - {"kpi_cards", "flagged_records", "top_drugs"}

    def aggregate_by_plan(*keys: Column | str) -> DataFrame:
        measure_names = (
            *measures.TOOLTIP_MEASURES,
            "total_claims",
            "flagged_claims_count",
        )
        return scratch_table(
            measures.aggregate_measures(claims, ["plan_type", *keys], *measure_names)
        )

    def store_visuals(df: DataFrame, *names: str) -> dict[str, DataFrame]:
        return store_results(
            _explode_plan_selections(df),
            {name: visuals[name] for name in names},
            output,
        )

    month = F.trunc("dispensing_date", "month").alias("dispensing_date")
    flagged = dashboard.flagged_records(claims, by=["claim_status"])
    with scratch_scope(spark):
        results = execute_concurrently(
            spark,
            [
                lambda: store_visuals(claims, "kpi_cards"),
                lambda: store_visuals(
                    write_table(flagged, f"{output}/{DRILL_TABLE}"), "flagged_records"
                ),
                lambda: store_visuals(aggregate_by_plan("drug_name"), "top_drugs"),
                lambda: store_visuals(aggregate_by_plan(month, *_CHART_AXES), *charts),
            ],
        )
    return dict(ChainMap(*results))


def drill(
    spark: SparkSession,
    output: str,
    claim_status: str | None,
    plan_types: Sequence[str] = (),
) -> DataFrame:
    """Read flagged claims from the dashboard at ``output``, filtered by status and plan type."""
    return dashboard.drill_through(
        _read_drill_table(spark, output), claim_status, plan_types
    )


def read_drill_through_results(spark: SparkSession, output: str) -> DataFrame:
    """Read all drill-through results of the dashboard at ``output``, by selection and status."""
    flagged = _explode_plan_selections(_read_drill_table(spark, output))
    return dashboard.flagged_records(flagged, by=["plan_selection", "claim_status"])


def _read_drill_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{output}/{DRILL_TABLE}"))


def refresh_dashboard(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Rebuild the dashboard's tables from the CSV files in ``inbox`` and summarize the output."""

    def load_claims() -> DataFrame:
        claims = deliveries.typed_claims(deliveries.read_files(spark, inbox))
        return claims.select(*DASHBOARD_COLUMNS)

    with scratch_scope(spark):
        tables = store_dashboard(materialize_result(spark, load_claims), output)

    expected = create_values_df(spark, "plan_selection", PLAN_SELECTIONS).withColumn(
        "result", F.explode(F.lit(list(tables)))
    )
    page_no = [
        F.when(F.col("result").isin(*page), number) for number, page in PAGES.items()
    ]
    return summarize_results(tables, expected).select(
        "plan_selection",
        F.coalesce(*page_no).alias("page_no"),
        F.col("result").alias("visual"),
        "result_rows",
        "result_claims",
        "result_paid",
    )


def findings_report(claims: DataFrame, path: str) -> DataFrame:
    """Write the key findings to ``path`` and return the stored table."""
    return write_table(findings.key_findings(claims), path)


def report_model(claims: DataFrame, output: str) -> DataFrame:
    """Write the ``facts`` and ``dates`` tables under ``output`` and return their join."""
    reports = {"facts": fact_table.with_is_error, "dates": fact_table.date_table}
    model = store_results(claims, reports, output)
    return fact_table.with_calendar(model["facts"], model["dates"])


def approx_member_counts(claims: DataFrame, path: str) -> DataFrame:
    """Write member sketches per plan and month to ``path`` and estimate counts from them alone."""
    return estimates.member_count_levels(
        write_table(estimates.member_sketches(claims), path)
    )


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's tables from the archived CSV files."""
    inbox = deliveries.restore_inbox(spark, data_dir)
    return refresh_dashboard(spark, inbox, new_scratch_path(spark, "dashboard"))


def run_dashboard_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's tables and read all drill-through results from them."""
    output = new_scratch_path(spark, "dashboard")
    refresh_dashboard(spark, deliveries.restore_inbox(spark, data_dir), output)
    return read_drill_through_results(spark, output)


def run_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the key findings report for leadership."""
    return findings_report(
        read_claims(spark, data_dir), new_scratch_path(spark, "findings")
    )


def run_report_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and the date dimension, and join them."""
    return report_model(
        read_claims(spark, data_dir), new_scratch_path(spark, "report-model")
    )


def run_approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate member counts from stored sketches."""
    return approx_member_counts(
        read_claims(spark, data_dir), new_scratch_path(spark, "member-sketches")
    )
