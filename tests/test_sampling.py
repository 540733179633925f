"""Tests for defect injection and audit sampling: exact sizes, unbiased selection and determinism."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rxsieve.operators import defects
from rxsieve.operators.payments import AUDIT_COLUMNS, AUDIT_STRATA, audit_sample
from rxsieve.plans.control_testing import plant_labelled_defects, planted_defect_recall
from rxsieve.schema import DEFECTS
from rxsieve.sources.claims_csv import read_claims_csv
from rxsieve.sources.tables import read_claims
from tests.compare import column_values, sorted_rows
from tests.made_up import claim, create_df


def _is_within_binomial_tolerance(count: int, trials: int, prob: float) -> bool:
    return abs(count - trials * prob) <= 4 * math.sqrt(trials * prob * (1 - prob)) + 1


def _clean_by_id(claims) -> dict[str, dict]:
    rows = claims.toArrow().to_pylist()
    id_counts = Counter(row["claim_id"] for row in rows)
    return {
        row["claim_id"]: row
        for row in rows
        if row["claim_id"] is not None and id_counts[row["claim_id"]] == 1
        if row["data_quality_flag"] == "CLEAN"
    }


def _expected_changes(row: dict) -> dict:
    """Return the field changes allowed by the row's injected defect, failing on invalid values."""
    match row["data_quality_flag"]:
        case "INVALID_NDC":
            assert row["ndc_code"] in defects.BAD_NDC_CODES
            return {"ndc_code": row["ndc_code"]}
        case "MISSING_NPI":
            return {"prescriber_npi": ""}
        case "DATE_MISMATCH" if row["dispensing_date"] is None:
            return {"claim_submission_date": None}
        case "DATE_MISMATCH":
            assert (
                1 <= (row["dispensing_date"] - row["claim_submission_date"]).days <= 9
            )
            return {"claim_submission_date": row["claim_submission_date"]}
        case "COPAY_EXCEEDS_PAID" if row["paid_amount"] is None:
            return {"copay_amount": None}
        case "COPAY_EXCEEDS_PAID":
            assert 5 <= row["copay_amount"] - row["paid_amount"] <= 50
            return {"copay_amount": row["copay_amount"]}
        case "FORMULARY_CONFLICT":
            overrides = {"formulary_status": "Off-Formulary", "prior_auth_flag": "N"}
            return overrides | {"claim_status": "Paid", "rejection_code": ""}
    return {}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_defect_injection_changes_only_expected_fields(
    spark, request, tmp_path, folder
):
    claims = read_claims(spark, request.getfixturevalue(folder))
    clean_by_id = _clean_by_id(claims)
    test_set = plant_labelled_defects(claims, str(tmp_path))
    labelled_rows = test_set.toArrow().to_pylist()

    assert sorted(row["claim_id"] for row in labelled_rows) == sorted(clean_by_id)
    for row in labelled_rows:
        label = {"data_quality_flag": row["data_quality_flag"]}
        assert row == clean_by_id[row["claim_id"]] | label | _expected_changes(row)

    label_counts = Counter(row["data_quality_flag"] for row in labelled_rows)
    sample_size = round(Fraction(15, 100) * len(clean_by_id))
    assert len(labelled_rows) - label_counts["CLEAN"] == sample_size
    assert all(
        _is_within_binomial_tolerance(label_counts[defect], sample_size, 0.2)
        for defect in DEFECTS
    )

    assert sorted_rows(read_claims_csv(spark, f"{tmp_path}/csv")) == sorted_rows(
        test_set.replace("", None)
    )
    report = spark.read.parquet(f"{tmp_path}/label_counts")
    assert dict(sorted_rows(report, "data_quality_flag", "row_count")) == label_counts
    assert set(sorted_rows(report, "records", "flagged_records")) == {
        (len(clean_by_id), sample_size)
    }


def test_defect_injection_is_deterministic_for_given_seed(spark, awkward_dir, request):
    def inject_defects(claims, seed):
        return sorted_rows(
            defects.generate_labelled_defects(defects.clean_claims(claims), seed=seed)
        )

    claims = read_claims(spark, awkward_dir)
    baseline = inject_defects(claims, 42)
    assert baseline != inject_defects(claims, 43)
    request.getfixturevalue("as_if_huge")
    assert baseline == inject_defects(claims.repartition(7), 42)


@pytest.mark.parametrize(
    ("rows", "rate", "drawn"),
    [(10, 0.15, 2), (30, 0.15, 4), (400, 0.15, 60), (3, 0.15, 0), (4, 1, 4)],
)
def test_defect_count_is_rounded_half_to_even(spark, rows, rate, drawn):
    claims = create_df(spark, [claim(claim_id=f"C{i}") for i in range(rows)])
    selected = column_values(defects.mark_exact_sample(claims, rate), "selected")
    assert sorted(selected) == [False] * (rows - drawn) + [True] * drawn


def test_defect_injection_respects_weights_and_covers_all_variants(spark):
    claims = create_df(spark, [claim(claim_id=f"C{i}") for i in range(4000)])
    weights = {"INVALID_NDC": 3, "DATE_MISMATCH": 1}
    labelled_rows = defects.generate_labelled_defects(claims, 1, weights).collect()

    ndc_counts = Counter(
        row.ndc_code for row in labelled_rows if row.data_quality_flag == "INVALID_NDC"
    )
    assert all(
        _is_within_binomial_tolerance(ndc_counts[code], 4000, 0.15)
        for code in defects.BAD_NDC_CODES
    )
    offset_counts = Counter(
        (row.dispensing_date - row.claim_submission_date).days for row in labelled_rows
    )
    assert all(
        _is_within_binomial_tolerance(offset_counts[offset], 4000, 0.25 / 9)
        for offset in range(1, 10)
    )
    assert {row.data_quality_flag for row in labelled_rows} == set(weights)
    with pytest.raises(ValueError, match="Weights"):
        defects.generate_labelled_defects(claims, weights={"TYPO": 1})


@pytest.mark.parametrize("defect", DEFECTS)
def test_injector_modifies_only_claims_assigned_its_defect(spark, small_dir, defect):
    clean_by_id = _clean_by_id(read_claims(spark, small_dir))
    injected = getattr(defects, f"run_inject_{defect.lower()}")(spark, small_dir)
    for row in injected.toArrow().to_pylist():
        selected = row.pop("selected")
        assigned_defect = row.pop("defect")
        assert selected == (assigned_defect is not None)
        label = {"data_quality_flag": defect if assigned_defect == defect else "CLEAN"}
        assert row == clean_by_id[row["claim_id"]] | label | _expected_changes(row)


def test_rules_miss_only_undetectable_defects(spark, medium_dir, tmp_path):
    claims = read_claims(spark, medium_dir)
    recall = planted_defect_recall(claims, str(tmp_path))

    labelled_rows = defects.generate_labelled_defects(
        defects.clean_claims(claims)
    ).collect()
    undetectable = {
        "INVALID_NDC": lambda row: row.ndc_code == "0" * 11,
        "DATE_MISMATCH": lambda row: row.dispensing_date is None,
        "COPAY_EXCEEDS_PAID": lambda row: row.paid_amount is None,
    }
    missed_rows = [
        row
        for row in labelled_rows
        if undetectable.get(row.data_quality_flag, lambda _: False)(row)
    ]
    totals, misses = (
        Counter(row.data_quality_flag for row in rows)
        for rows in (labelled_rows, missed_rows)
    )
    assert sorted_rows(recall) == [
        (d, totals[d], totals[d] - misses[d], misses[d]) for d in sorted(DEFECTS)
    ]
    stored_ids = column_values(spark.read.parquet(str(tmp_path)), "claim_id")
    assert sorted(stored_ids) == sorted(row.claim_id for row in missed_rows)


def test_audit_sample_has_exact_size_per_stratum(spark, awkward_dir, request):
    claims = read_claims(spark, awkward_dir)
    candidates = sorted_rows(
        claims.filter("claim_status = 'Paid'"), *AUDIT_STRATA, *AUDIT_COLUMNS
    )
    sample = sorted_rows(audit_sample(claims, rate=0.1))

    stratum_sizes = Counter(row[:2] for row in candidates)
    assert Counter(row[:2] for row in sample) == {
        key: -(-n // 10) for key, n in stratum_sizes.items()
    }
    assert all(
        row[-2:] == (stratum_sizes[row[:2]], -(-stratum_sizes[row[:2]] // 10))
        for row in sample
    )
    assert Counter(row[:-2] for row in sample) <= Counter(candidates)

    assert sorted_rows(audit_sample(claims, rate=0.1, seed=7)) != sample
    request.getfixturevalue("as_if_huge")
    assert sorted_rows(audit_sample(claims.repartition(5), rate=0.1)) == sample


def test_duplicate_claims_are_sampled_individually(spark):
    is_duplicate = F.col("number") % 3 == 0
    claims = (
        create_df(spark, [claim()])
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(30_000))))
        .withColumn("claim_id", F.when(~is_duplicate, F.col("number").cast("string")))
    )
    sampled_ids = column_values(audit_sample(claims), "claim_id")
    assert len(sampled_ids) == 600
    assert _is_within_binomial_tolerance(sampled_ids.count(None), 600, 1 / 3)
    assert _is_within_binomial_tolerance(
        sum(Decimal(n or 0) > 15_000 for n in sampled_ids), 600, 1 / 3
    )
