"""Test adherence, provider use and copay caps on synthetic claims against hand-computed results."""

from datetime import date

from rxsieve.operators import utilization
from tests.compare import sorted_rows
from tests.made_up import claim, day, create_df


def _make_fill(month, day_of_month, supply=30, **changes):
    return claim(
        dispensing_date=date(2025, month, day_of_month), days_supply=supply, **changes
    )


def test_covered_days_carry_over_early_refills_and_exclude_gaps(spark):
    rows = [
        _make_fill(9, 1),
        _make_fill(9, 1, supply=7),
        _make_fill(9, 21),
        _make_fill(11, 5, claim_status="Rejected"),
        _make_fill(11, 6, supply=999),
        _make_fill(12, 22),
        _make_fill(12, 30),
        _make_fill(3, 1, member_id="filled once"),
    ]
    covered_days = 30 + 30 + 10
    ((*values, unusable_count, coverage_ratio, is_adherent, _, _),) = sorted_rows(
        utilization.medication_adherence(create_df(spark, rows))
    )
    assert values == ["M1", "00000000011", 2025, 5, date(2025, 9, 1), 122, covered_days]
    assert (unusable_count, coverage_ratio, is_adherent) == (
        1,
        covered_days / 122,
        False,
    )


def test_fill_with_invalid_days_supply_still_starts_period(spark):
    rows = [_make_fill(12, 12, None), _make_fill(12, 22, 999), _make_fill(12, 22, -30)]
    result = utilization.medication_adherence(create_df(spark, rows))
    assert sorted_rows(result, "period_days", "covered_days", "unusable_supplies") == [
        (20, 0, 2)
    ]


def test_placeholder_members_and_malformed_ndcs_are_flagged(spark):
    rows = [
        _make_fill(1, day_of_month, member_id=member, ndc_code=code, copay_amount="900")
        for member, code in [("M1", "123"), ("nobody", "00000000011")]
        for day_of_month in (1, 2, 3)
    ]
    claims = create_df(spark, rows)
    options = {"placeholders": ["nobody"]}
    adherence = utilization.medication_adherence(claims, **options)
    providers = utilization.multiple_provider_use(claims, 1, 1, **options)
    refunds = utilization.out_of_pocket_excess(claims, "Commercial", **options)
    for result in (adherence, providers, refunds):
        assert sorted_rows(result, "member_id", "is_placeholder") == [
            ("M1", False),
            ("nobody", True),
        ]
    assert sorted_rows(adherence, "member_id", "is_malformed_ndc") == [
        ("M1", True),
        ("nobody", False),
    ]


def test_member_at_threshold_is_adherent(spark):
    result = utilization.medication_adherence(
        create_df(spark, [_make_fill(12, 22, 4), _make_fill(12, 28, 4)])
    )
    assert sorted_rows(result, "covered_days", "period_days", "is_adherent") == [
        (8, 10, True)
    ]


def test_providers_are_counted_per_half_year_excluding_missing_ids(spark):
    rows = [
        _make_fill(1, 1, pharmacy_id="A", prescriber_npi="1"),
        _make_fill(6, 30, pharmacy_id="B", prescriber_npi="2"),
        _make_fill(6, 30, pharmacy_id=None, prescriber_npi=" "),
        _make_fill(7, 1, pharmacy_id="C", prescriber_npi="3"),
    ]
    assert utilization.multiple_provider_use(create_df(spark, rows)).isEmpty()
    assert sorted_rows(
        utilization.multiple_provider_use(create_df(spark, rows), 2, 2)
    ) == [("M1", "00000000011", date(2025, 1, 1), 2, 2, 3, 24, False)]


def test_only_copays_above_annual_cap_are_refunded(spark):
    rows = [
        claim(dispensing_date=day(offset), copay_amount="50")
        for offset in (-20, 0, 1, 2, 3)
    ]
    rows += [claim(member_id="at the cap", copay_amount="100")]
    rows += [claim(member_id="other plan", copay_amount="500", plan_type="Medicaid")]
    result = utilization.out_of_pocket_excess(
        create_df(spark, rows), "Commercial", {2025: 100}
    )
    assert sorted_rows(result) == [("M1", 2025, 100, day(2), 200, 100, False, False)]


def test_duplicate_row_is_not_refunded_twice(spark):
    rows = [claim(copay_amount="60")] * 2 + [claim(claim_id="C2", copay_amount="60")]
    result = utilization.out_of_pocket_excess(
        create_df(spark, rows), "Commercial", {2025: 100}
    )
    assert sorted_rows(result, "total_copay", "excess_copay") == [(120, 20)]


def test_cap_is_flagged_as_assumed_after_last_known_year(spark):
    future_claim = claim(
        plan_type="Medicare Part D",
        dispensing_date=date(2027, 5, 1),
        copay_amount="2500",
    )
    result = utilization.out_of_pocket_excess(create_df(spark, [future_claim]))
    assert sorted_rows(result, "year", "excess_copay", "is_cap_assumed") == [
        (2027, 400, True)
    ]
