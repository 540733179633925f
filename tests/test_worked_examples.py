"""Test data quality checks and reports on synthetic claims against hand-computed results."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rxsieve.functions.numbers import divide_half_up
from rxsieve.operators import (
    audits,
    dashboard,
    duplicates,
    findings,
    measure_tables,
    violations,
)
from rxsieve.operators.catalog import ndc_repair
from rxsieve.schema import AMOUNT_TYPE
from tests.compare import column_values, sorted_rows
from tests.made_up import claim, create_df

_DRUGS = {
    "Alpha": ("00000000011", "Tier 1"),
    "Beta": ("00000000022", "Tier 2"),
    "Gamma": ("00000000000", "Tier 3"),
    "Delta": ("00000000044", "Tier 4"),
    "Omega": ("00000000055", "Specialty"),
}
_PLANS = {
    "M2": "Medicaid",
    "M5": "Medicaid",
    "M4": "Medicare Part D",
    "M7": "Medicare Part D",
}


def _make_example_claim(
    claim_id, member_id, drug, dispensed, paid, plan_paid, label="CLEAN", **changes
):
    dispensing_date = date.fromisoformat(dispensed)
    defaults = {
        "claim_id": claim_id,
        "member_id": member_id,
        "plan_type": _PLANS.get(member_id, "Commercial"),
        "drug_name": drug,
        "ndc_code": _DRUGS[drug][0],
        "drug_tier": _DRUGS[drug][1],
        "dispensing_date": dispensing_date,
        "claim_submission_date": dispensing_date,
        "paid_amount": paid,
        "plan_paid_amount": plan_paid,
        "copay_amount": paid and D(paid) - D(plan_paid),
        "data_quality_flag": label,
    }
    return claim(**defaults | changes)


@pytest.fixture(scope="module")
def claims(spark):
    off_formulary = {"formulary_status": "Off-Formulary"}
    rejected = {"claim_status": "Rejected"}
    duplicate = rejected | {"rejection_code": "DUPLICATE_CLAIM"}
    unsubmitted = (
        rejected
        | off_formulary
        | {"rejection_code": "PA_REQUIRED", "claim_submission_date": None}
    )
    early_submission = {"claim_submission_date": date(2024, 12, 30)}
    non_numeric_ndc = {"label": "INVALID_NDC", "ndc_code": "12345X78901"}
    missing_npi = {"label": "MISSING_NPI", "prescriber_npi": ""}
    missing_ndc = {"label": "INVALID_NDC", "ndc_code": None}
    rows = [
        _make_example_claim("C01", "M1", "Alpha", "2025-01-10", "10", "8"),
        _make_example_claim("C02", "M1", "Alpha", "2025-01-10", "10", "8", **duplicate),
        _make_example_claim(
            "C03", "M1", "Alpha", "2025-01-10", "10", "8", claim_status="Reversed"
        ),
        _make_example_claim(
            "C04",
            "M2",
            "Beta",
            "2025-02-01",
            "20",
            "15",
            "INVALID_NDC",
            ndc_code="4711",
        ),
        _make_example_claim(
            "C05", "M2", "Beta", "2025-02-02", "20.01", "15", **non_numeric_ndc
        ),
        _make_example_claim(
            "C06", "M3", "Gamma", "2025-02-03", "100", "80", "INVALID_NDC"
        ),
        _make_example_claim(
            "C07", "M3", "Gamma", "2025-03-01", "100", "80", **missing_ndc
        ),
        _make_example_claim(
            "C08", "M3", "Gamma", "2025-03-01", "100", "80", **missing_ndc, **rejected
        ),
        _make_example_claim(
            "C09", "M4", "Delta", "2025-03-05", "800", "700", **missing_npi
        ),
        _make_example_claim(
            "C10",
            "M4",
            "Delta",
            "2025-01-02",
            "800",
            "700",
            "DATE_MISMATCH",
            **early_submission
        ),
        _make_example_claim(
            "C11", "M5", "Alpha", "2025-03-10", "10", "8", "COPAY_EXCEEDS_PAID"
        )
        | {"copay_amount": D("25.50")},
        _make_example_claim(
            "C12",
            "M5",
            "Alpha",
            "2025-03-11",
            "10",
            "0",
            **off_formulary,
            prior_auth_flag=None
        ),
        _make_example_claim(
            "C13",
            "M6",
            "Omega",
            "2025-05-01",
            "5000",
            "4500",
            "FORMULARY_CONFLICT",
            **off_formulary
        ),
        _make_example_claim(
            "C14", "M6", "Omega", "2025-05-02", "6000", "5400", **off_formulary
        ),
        _make_example_claim(
            "C15", "M7", "Omega", "2026-01-15", None, None, None, **unsubmitted
        ),
        _make_example_claim(None, "M8", "Alpha", "2026-01-20", "10", "8"),
    ]
    return create_df(spark, rows)


def _collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_null_claim_id_is_excluded_only_from_record_count(claims):
    assert _collect_tuples(audits.record_count_audit(claims)) == [
        (
            15,
            8,
            date(2025, 1, 2),
            date(2026, 1, 20),
            date(2024, 12, 30),
            date(2026, 1, 20),
        )
    ]


def test_completeness(claims):
    assert _collect_tuples(audits.completeness(claims)) == [
        (1, 0, 0, 0, 2, 0, 1, 0, 1, 1, 1, 1)
    ]


def test_ndc_format_validation(spark):
    expected = {
        None: "MISSING",
        "": "INVALID_LENGTH",
        "00000000000": "VALID",
        "0000000001 ": "INVALID_LENGTH",
        "00000000011 ": "NON_NUMERIC",
        "00000000011\n": "INVALID_LENGTH",
        "00000-000-1": "NON_NUMERIC",
        "０" * 11: "NON_NUMERIC",
    }
    statuses = violations.ndc_status(
        create_df(spark, [claim(ndc_code=code) for code in expected])
    )
    assert dict(sorted_rows(statuses, "ndc_code", "ndc_validation_status")) == expected


def test_violation_reports_return_expected_rows_in_order(claims):
    assert column_values(violations.ndc_violations(claims), "claim_id") == [
        "C04",
        "C05",
        "C07",
        "C08",
    ]
    assert sorted_rows(
        violations.date_violations(claims), "claim_id", "days_between"
    ) == [("C10", -3)]
    assert column_values(violations.copay_violations(claims), "overage_amount") == [
        D("15.50")
    ]
    assert column_values(violations.formulary_conflicts(claims), "claim_id") == [
        "C14",
        "C13",
    ]


def test_duplicate_detection_ignores_status_and_matches_null_ndcs(claims):
    duplicates_df = duplicates.duplicate_claims(claims).select(
        "claim_id", "occurrence_number"
    )
    assert _collect_tuples(duplicates_df) == [("C02", 2), ("C03", 3), ("C08", 2)]


def test_claim_ids_are_sorted_lexicographically(spark):
    claims = create_df(spark, [claim(claim_id="CLM99999"), claim(claim_id="CLM100000")])
    assert column_values(duplicates.duplicate_claims(claims), "claim_id") == [
        "CLM99999"
    ]


def test_rounded_rejection_percentages_need_not_sum_to_100(claims):
    codes = [None, "DUPLICATE_CLAIM", "PA_REQUIRED"]
    assert _collect_tuples(audits.rejection_distribution(claims)) == [
        (c, 1, D("33.33")) for c in codes
    ]


def test_tier_averages_ignore_null_amounts_and_round_half_up(claims):
    assert _collect_tuples(audits.tier_spend(claims)) == [
        ("Specialty", 3, 11000, 5500),
        ("Tier 4", 2, 1600, 800),
        ("Tier 3", 3, 300, 100),
        ("Tier 1", 5, 60, 10),
        ("Tier 2", 2, D("40.01"), D("20.01")),
    ]


def test_monthly_volume_is_sorted_and_omits_empty_months(claims):
    assert _collect_tuples(audits.monthly_volume(claims)) == [
        (2025, 1, 4, 830),
        (2025, 2, 3, D("140.01")),
        (2025, 3, 5, 1020),
        (2025, 5, 2, 11000),
        (2026, 1, 1, 10),
    ]


def test_null_quality_flag_is_error_in_dashboard_but_not_audit(claims):
    assert _collect_tuples(audits.executive_summary(claims)) == [(15, 9, 60, "D")]
    assert _collect_tuples(measure_tables.claim_measures(claims, by=[])) == [
        (16, 15, 10, 0.625, D("13000.01"), 11610, D("812.50"), 8)
    ]
    assert _collect_tuples(findings.flag_summary(claims)) == [(16, 10, D("62.5"))]


def test_claim_measures_on_empty_input(claims):
    result = measure_tables.claim_measures(claims.limit(0), by=[])
    assert _collect_tuples(result) == [(0, 0, 0, 0.0, None, None, 0, 0)]


@pytest.mark.parametrize(
    ("errors", "rows", "rate", "grade", "band"),
    [
        (5, 100, "5.00", "A", "green"),
        (1251, 25000, "5.00", "A", "yellow"),
        (1001, 20000, "5.01", "B", "yellow"),
        (10, 100, "10.00", "B", "yellow"),
        (60, 400, "15.00", "C", "red"),
        (20, 100, "20.00", "C", "red"),
        (2001, 10000, "20.01", "D", "red"),
    ],
)
def test_grade_uses_rounded_rate_and_band_uses_exact_rate(
    spark, errors, rows, rate, grade, band
):
    label = F.when(F.col("number") <= errors, "MISSING_NPI").otherwise("CLEAN")
    claims = (
        create_df(spark, [claim()])
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(rows))))
        .withColumn("data_quality_flag", label)
    )
    assert _collect_tuples(audits.executive_summary(claims)) == [
        (rows, errors, D(rate), grade)
    ]
    assert column_values(dashboard.kpi_cards(claims), "error_band") == [band]


def test_divide_half_up_avoids_double_rounding(spark):
    cases = [
        ("100.00", 20001),
        ("0.01", 2),
        ("-0.01", 2),
        ("-100.00", 20001),
        ("5.00", 0),
    ]
    quotients = [divide_half_up(F.lit(D(a)), F.lit(b), AMOUNT_TYPE) for a, b in cases]
    assert _collect_tuples(spark.range(1).select(*quotients)) == [
        (0, D("0.01"), D("-0.01"), 0, None)
    ]


def test_plan_slicer_and_drill_through(claims):
    rates = dict(
        sorted_rows(dashboard.error_rate_by_plan(claims), "plan_type", "error_rate")
    )
    assert rates == {"Commercial": 4 / 9, "Medicaid": 3 / 4, "Medicare Part D": 1}
    assert sorted_rows(dashboard.drill_through(claims, "Rejected"), "claim_id") == [
        ("C08",),
        ("C15",),
    ]
    commercial_df = dashboard.drill_through(claims, "Rejected", ["Commercial"])
    assert column_values(commercial_df, "claim_id") == ["C08"]


def test_tiers_are_in_business_order(claims):
    tiers = column_values(dashboard.volume_by_tier(claims), "drug_tier")
    assert tiers == ["Tier 1", "Tier 2", "Tier 3", "Tier 4", "Specialty"]


def test_top_drugs_handles_ties(spark):
    prices = {"Omega": "9", "Beta": "5", "Alpha": "5", "Gamma": "1", "Delta": None}
    claims = create_df(
        spark, [claim(drug_name=name, paid_amount=prices[name]) for name in prices]
    )
    assert column_values(dashboard.top_drugs(claims, 2), "drug_name") == [
        "Omega",
        "Alpha",
    ]
    with_ties = dashboard.top_drugs(claims, 2, with_ties=True)
    assert column_values(with_ties, "drug_name") == ["Omega", "Alpha", "Beta"]


def test_ndc_repair_strategies(spark):
    names_by_ndc = {"01111111111": "Solo", "02222222221": "Twin", "02222222233": "Twin"}
    catalog = [
        {"ndc_code": code, "drug_name": name} for code, name in names_by_ndc.items()
    ]
    expected = {
        ("1111-1111-11", "Twin"): ("01111111111", "DIGITS"),
        (None, " SOLO "): ("01111111111", "NAME"),
        ("0222２222221", "twin"): ("02222222221", "NEAREST"),
        ("022222222xx", "Twin"): (None, "NONE"),
        ("022222xxx21", "Twin"): (None, "NONE"),
        (None, "Twin"): (None, "NONE"),
    }
    claims = create_df(
        spark, [claim(ndc_code=code, drug_name=name) for code, name in expected]
    )
    repaired = ndc_repair(claims, create_df(spark, catalog, "drug_catalog")).collect()
    assert {(row.ndc_code, row.drug_name): row[-2:] for row in repaired} == expected
