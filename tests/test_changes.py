"""Test spend drivers and code drift on synthetic claims against hand-computed results."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from rxsieve.functions.numbers import prorate
from rxsieve.operators import changes
from tests.compare import sorted_rows
from tests.made_up import claim, create_df


def test_spend_change_decomposes_into_volume_price_and_mix(spark):
    def make_paid_claim(year, code, amount):
        return claim(
            dispensing_date=date(year, 6, 1), ndc_code=code, plan_paid_amount=amount
        )

    rows = [
        make_paid_claim(2022, "cheap", 1),
        make_paid_claim(2024, "cheap", 10),
        make_paid_claim(2024, "dear", 30),
    ]
    rows += [
        make_paid_claim(2025, "cheap", 12),
        make_paid_claim(2025, "dear", 30),
        make_paid_claim(2025, "new", 100),
    ]
    result = changes.spend_trend_drivers(create_df(spark, rows))
    effects = ("spend_change", "volume_effect", "price_effect", "mix_effect")
    assert sorted_rows(result, "year", *effects) == [(2025, 102, 20, 2, 80)]


def test_code_drift_measures_month_over_month_distribution_shift(spark):
    states_by_month = {
        1: ["CA", "TX"],
        2: ["CA", "TX"] * 3,
        3: ["CA", "CA", "ca", None],
        5: ["TX"],
    }
    rows = [
        claim(dispensing_date=date(2025, month, 9), member_state=state)
        for month in states_by_month
        for state in states_by_month[month]
    ]
    assert sorted_rows(
        changes.code_drift(create_df(spark, rows), ["member_state"])
    ) == [
        ("member_state", date(2025, 2, 1), 6, 2, 0, 0),
        ("member_state", date(2025, 3, 1), 4, 3, 2, 0.5),
    ]


def test_spend_is_prorated_to_the_cent_for_trillions_of_claims(spark):
    expected = {
        ("2000000000000000.01", 6 * 10**12, 4 * 10**12): "3000000000000000.02",
        ("39999999999.99", 4 * 10**12, 4 * 10**12): "39999999999.99",
        ("-0.01", 3, 2): "-0.02",
        ("1.00", 1, 3): "0.33",
    }
    cases = [map(F.lit, (Decimal(amount), *counts)) for amount, *counts in expected]
    results = spark.range(1).select(*(prorate(*case) for case in cases)).first()
    assert list(map(str, results)) == list(expected.values())
