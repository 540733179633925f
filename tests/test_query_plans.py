"""Tests for physical plan properties that drive cost at scale, and for result sort order."""

import re

import pytest

from rxsieve.queries import all_queries
from rxsieve.session import session_settings
from rxsieve.sources.tables import read_claims
from tests.compare import column_values

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, settings):
            QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("executive_summary", 2, 1),
        ("completeness", 12, 1),
        ("tier_spend", 3, 2),
        ("top_drugs", 3, 1),
        ("flagged_records", 8, 0),
        ("consistency_violations", 12, 0),
        ("label_rule_agreement", 10, 1),
        ("column_profile", 22, 2),
        ("early_refills", 6, 2),
        ("recovery_worklist", 6, 1),
        ("submission_lag", 3, 2),
        ("rolling_error_rate", 4, 1),
    ],
)
def test_plan_has_one_column_pruned_scan_and_expected_shuffle_count(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == columns
    assert plan.count("Exchange ") == shuffles


def test_cube_expands_grouping_sets_after_shuffling_by_member(plan_of):
    plan = plan_of("measure_cube")
    member_shuffles = re.findall(r"Exchange hashpartitioning\(member_id.*", plan)
    assert len(member_shuffles) == 2
    assert not any("subset" in exchange for exchange in member_shuffles)


def test_cube_partition_count_scales_with_expanded_rows(spark, small_dir, plan_of):
    claim_count = read_claims(spark, small_dir).count()
    with session_settings(spark, {"spark.rxsieve.copiesPerTask": "16"}):
        assert re.search(
            rf"hashpartitioning\(member_id#\d+, {claim_count}\)",
            plan_of("measure_cube"),
        )


def test_hot_spots_do_not_shuffle_pharmacy_segments(plan_of):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*pharmacy_id.*", plan_of("defect_hot_spots")
    )
    assert len(shuffles) == 1 and "plan_type" not in shuffles[0]


def test_attribution_shuffles_once_by_therapy_and_once_by_prescriber(plan_of):
    assert plan_of("prescriber_attribution").count("Exchange ") == 2


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("formulary_conflicts", "EqualTo(formulary_status,Off-Formulary)"),
        ("rejection_distribution", "EqualTo(claim_status,Rejected)"),
        ("drill_through", "In(plan_type"),
        ("flagged_records", "Not(EqualNullSafe(data_quality_flag,CLEAN))"),
        ("prior_auth_audit", "EqualTo(decision,Approved)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if ".operators." in query.__module__],
)
def test_operators_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("ndc_violations", "claim_id", False),
        ("date_violations", "claim_id", False),
        ("copay_violations", "overage_amount", True),
        ("formulary_conflicts", "paid_amount", True),
        ("duplicate_claims", "member_id", False),
        ("rejection_distribution", "rejection_count", True),
        ("tier_spend", "total_paid", True),
        ("monthly_trend", "month_start", False),
        ("error_type_distribution", "claim_count", True),
        ("volume_by_tier", "tier_order", False),
        ("top_drugs", "total_paid", True),
        ("flag_counts", "row_count", True),
    ],
)
def test_sorted_results_treat_null_as_lowest(
    spark, awkward_dir, name, column, descending
):
    values = column_values(QUERIES[name](spark, awkward_dir), column)
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )
