"""Tests for reports on small synthetic datasets with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from rxsieve.operators import (
    dashboard,
    entitlements,
    fact_table,
    fill_history,
    findings,
    payments,
)
from rxsieve.operators.controls import defect_hot_spots
from rxsieve.operators.measure_tables import measure_cube
from rxsieve.operators.trends import rolling_error_rate, time_intelligence
from rxsieve.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from rxsieve.session import session_settings
from tests.compare import column_values, sorted_rows
from tests.made_up import claim, day, create_df

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def five_claims(spark):
    high_cost = {
        "drug_tier": "Specialty",
        "paid_amount": "100",
        "plan_paid_amount": "68",
    }
    high_cost |= {"prior_auth_flag": "Y"}
    rows = [
        claim(),
        claim(claim_id=None, claim_status="Rejected", data_quality_flag=None),
        claim(dispensing_date=day(60), data_quality_flag="MISSING_NPI", **high_cost),
        claim(dispensing_date=None, data_quality_flag="MISSING_NPI", paid_amount=None),
        claim(claim_status="paid", formulary_status="Off-Formulary"),
    ]
    return create_df(spark, rows)


def test_null_label_counts_as_error(five_claims):
    assert column_values(fact_table.with_is_error(five_claims), "is_error") == [
        0,
        1,
        1,
        1,
        0,
    ]


def test_claims_by_status_is_case_sensitive_and_counts_non_null_ids(five_claims):
    expected = [("Paid", 3), ("Rejected", 0), ("paid", 1)]
    assert sorted_rows(dashboard.claims_by_status(five_claims)) == expected


def test_monthly_trend_skips_empty_months_and_keeps_null_dates(five_claims):
    expected = [(None, 1, None), (JANUARY, 2, 30), (MARCH, 1, 100)]
    assert sorted_rows(dashboard.monthly_trend(five_claims)) == expected


def test_error_type_distribution_excludes_only_clean_label(five_claims):
    expected = [(None, 0, 10), ("MISSING_NPI", 2, 100)]
    assert sorted_rows(dashboard.error_type_distribution(five_claims)) == expected


def test_formulary_breakdown_includes_all_statuses(five_claims):
    assert sorted_rows(dashboard.formulary_breakdown(five_claims)) == [
        ("Off-Formulary", "N", 1, 10),
        ("On-Formulary", "N", 2, 20),
        ("On-Formulary", "Y", 1, 100),
    ]


def test_defect_percentages_use_total_row_count(five_claims):
    assert sorted_rows(findings.defect_findings(five_claims)) == [
        (None, 1, 20),
        ("MISSING_NPI", 2, 40),
    ]


def test_spend_concentration_reports_shares_by_tier_group(five_claims):
    assert sorted_rows(findings.spend_concentration(five_claims)) == [
        ("HIGH_TIERS", 1, 68, 20, 68),
        ("OTHER_TIERS", 4, 32, 80, 32),
    ]


def test_cube_distinguishes_null_month_from_grand_total(five_claims):
    cube = measure_cube(five_claims).filter("grouped_by IN ('total', 'month_start')")
    assert sorted_rows(cube.drop("plan_type", "claim_status", "drug_tier")) == [
        ("month_start", None, 1, 1, 1, None, 8),
        ("month_start", JANUARY, 3, 1, 1 / 3, 30, 24),
        ("month_start", MARCH, 1, 1, 1, 100, 68),
        ("total", None, 5, 1, 3 / 5, 130, 100),
    ]


def test_time_intelligence_resets_ytd_and_compares_year_over_year(spark):
    paid_by_date = {date(2024, 12, 31): 10, JANUARY: 0, MARCH: 7}
    paid_by_date |= {date(2025, 12, 1): 15, date(2026, 1, 1): 3}
    rows = [
        claim(dispensing_date=d, plan_paid_amount=amount)
        for d, amount in paid_by_date.items()
    ]
    months = sorted_rows(
        time_intelligence(create_df(spark, rows)).drop("plan_type", "total_claims")
    )
    assert len(months) == 14
    assert months[2:4] == [(FEBRUARY, 0, 0, None, None), (MARCH, 7, 7, None, None)]
    assert months[-2:] == [
        (date(2025, 12, 1), 15, 22, 10, 0.5),
        (date(2026, 1, 1), 3, 3, 0, None),
    ]


def test_hot_spot_requires_minimum_claim_count_and_lift(spark):
    def make_claims(pharmacy_id, flagged_count, clean_count):
        labels = [None] * flagged_count + ["CLEAN"] * clean_count
        return [
            claim(pharmacy_id=pharmacy_id, data_quality_flag=label) for label in labels
        ]

    rows = (
        make_claims("hot", 30, 20)
        + make_claims("small", 49, 0)
        + make_claims("fine", 1, 100)
    )
    hot_spots = defect_hot_spots(create_df(spark, rows), max_fixed=1)
    assert sorted_rows(hot_spots) == [
        (None, None, None, "hot", None, 50, 30, 0.6, pytest.approx(1.5))
    ]


def test_refill_is_early_before_75_percent_of_days_supply(spark):
    supply_by_offset = {0: 40, 30: 40, 59: 4, 62: 30}
    rows = [
        claim(dispensing_date=day(offset), days_supply=days)
        for offset, days in supply_by_offset.items()
    ]
    rows += [claim(dispensing_date=day(59), days_supply=1)]
    rows += [claim(dispensing_date=day(1), claim_status="Rejected")]
    result = fill_history.early_refills(create_df(spark, rows))
    assert sorted_rows(result) == [("M1", "00000000011", day(59), day(30), 40, 29, 16)]


@pytest.mark.parametrize("hot_key_rows", ["1", "3", "1000"])
def test_rolling_error_rate_uses_28_day_window_at_any_hot_key_threshold(
    spark, hot_key_rows
):
    visits = [
        (0, "M1"),
        (0, "M1"),
        (27, "M2"),
        (28, "M1"),
        (55, ""),
        (57, "M1"),
        (200, None),
    ]
    rows = [
        claim(dispensing_date=day(offset), member_id=member)
        for offset, member in visits
    ]
    rows += [claim(member_id=None, data_quality_flag=None)]
    rows += [claim(pharmacy_id=None), claim(dispensing_date=None)]
    rows += 2 * [claim(pharmacy_id="", data_quality_flag="clean")]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert sorted_rows(rolling_error_rate(create_df(spark, []))) == []
        assert sorted_rows(rolling_error_rate(create_df(spark, rows))) == [
            ("", day(0), 2, 2, 1, 1.0, "red", False),
            ("PH1", day(0), 3, 1, 1, 1 / 3, "red", False),
            ("PH1", day(27), 4, 1, 2, 1 / 4, "red", False),
            ("PH1", day(28), 2, 0, 2, 0.0, "green", True),
            ("PH1", day(55), 2, 0, 2, 0.0, "green", False),
            ("PH1", day(57), 2, 0, 2, 0.0, "green", False),
            ("PH1", day(200), 1, 0, 0, 0.0, "green", False),
        ]


def test_rejection_is_resolved_by_payment_within_14_days(spark):
    def make_rejection(offset, **overrides):
        rejection_fields = {"claim_status": "Rejected", "rejection_code": "PA_REQUIRED"}
        return claim(claim_submission_date=day(offset), **rejection_fields, **overrides)

    rows = [
        make_rejection(0),
        make_rejection(1),
        make_rejection(15),
        make_rejection(16),
        make_rejection(10, member_id="M2"),
    ]
    rows += [claim(claim_submission_date=day(15))]
    outcomes = fill_history.rejection_outcomes(create_df(spark, rows))
    assert sorted_rows(outcomes) == [("PA_REQUIRED", 5, 2, 0.4, (14 + 0) / 2)]


def test_missing_prescriber_is_imputed_with_lowest_npi_of_latest_fill(spark):
    fills = [(0, "1"), (5, "3"), (5, "2"), (-1, None), (5, ""), (9, " ")]
    rows = [
        claim(dispensing_date=day(offset), prescriber_npi=npi) for offset, npi in fills
    ]
    assert sorted_rows(fill_history.prescriber_attribution(create_df(spark, rows))) == [
        (None, 1, 0, 8, 0),
        ("1", 1, 0, 8, 0),
        ("2", 3, 2, 24, 16),
        ("3", 1, 0, 8, 0),
    ]


@pytest.mark.parametrize("hot_key_rows", ["1", "3", "1000"])
def test_claims_with_null_keys_are_excluded_from_prescriber_imputation(
    spark, hot_key_rows
):
    rows = 2 * [
        claim(prescriber_npi="1"),
        claim(prescriber_npi=None, dispensing_date=day(1)),
    ]
    rows += [claim(prescriber_npi="", plan_paid_amount=None)]
    for key in ("member_id", "ndc_code", "dispensing_date"):
        rows += [claim(prescriber_npi=npi, **{key: None}) for npi in ("0", None)]
    rows += [claim(member_id="", prescriber_npi=npi) for npi in ("2", " ")]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert (
            sorted_rows(fill_history.prescriber_attribution(create_df(spark, []))) == []
        )
        assert sorted_rows(
            fill_history.prescriber_attribution(create_df(spark, rows))
        ) == [
            (None, 3, 0, 24, 0),
            ("0", 3, 0, 24, 0),
            ("1", 5, 3, 32, 16),
            ("2", 2, 1, 16, 8),
        ]


def test_recovery_worklist_stops_at_80_percent_of_total_amount(spark):
    amounts = {"A": 15, "B": 50, "C": 15, "D": 15, "E": 5, "F": -40}
    rows = [
        claim(
            claim_id=claim_id, plan_paid_amount=amount, formulary_status="Off-Formulary"
        )
        for claim_id, amount in amounts.items()
    ]
    assert sorted_rows(
        payments.recovery_worklist(create_df(spark, [*rows, claim()]))
    ) == [
        ("PH1", 1, "B", 50, 50, 100),
        ("PH1", 2, "A", 15, 65, 100),
        ("PH1", 3, "C", 15, 80, 100),
    ]


def test_member_with_overlapping_coverage_is_counted_once_per_month(spark):
    spans = [("M1", day(0), day(5)), ("M1", day(3), day(22)), ("M2", day(-99), None)]
    spans += [("M3", day(21), day(21)), ("ends first", day(5), day(4))]
    coverage = [
        dict(
            member_id=member, plan_type="Commercial", covered_from=start, covered_to=end
        )
        for member, start, end in spans
    ]
    rows = [claim(), claim(dispensing_date=day(60), claim_status="Rejected")]
    result = entitlements.spend_per_member_month(
        create_df(spark, rows),
        create_df(spark, coverage, "member_coverage"),
        ["Commercial"],
    )
    assert sorted_rows(result.drop("plan_type")) == [
        (JANUARY, 3, 8, Decimal("2.67")),
        (FEBRUARY, 2, 0, 0),
        (MARCH, 1, 0, 0),
    ]
