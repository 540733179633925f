"""Tests for pre-publish standardization, labelling and quality gates on synthetic claims."""

import pytest

from rxsieve.operators.duplicates import duplicate_claims
from rxsieve.operators.gate import quality_gate
from rxsieve.operators.spellings import standardize_claims
from rxsieve.operators.violations import formulary_conflicts, label_by_rules
from rxsieve.sources.tables import read_claims
from tests.compare import column_values, sorted_rows
from tests.made_up import claim, create_df


def test_standardization_zero_pads_short_segment_of_hyphenated_ndc(spark):
    expected = {
        "12345-6789-12": "12345678912",
        "2345-6789-12": "02345678912",
        "12345-789-12": "12345078912",
        " 12345-6789-2": "12345678902",
        "12345678912 ": "12345678912",
        "\t12345678912\r\n\N{NO-BREAK SPACE}": "12345678912",
        **{
            unchanged: unchanged
            for unchanged in ["2345-789-12", "2345678912", "1234X-6789-12", None]
        },
    }
    rows = [claim(drug_name=code, ndc_code=code) for code in expected]
    standardized = standardize_claims(create_df(spark, rows))
    assert dict(sorted_rows(standardized, "drug_name", "ndc_code")) == expected


def test_id_standardization_reveals_duplicate(spark):
    duplicate = claim(
        claim_id="c2", member_id=" m1\t", member_state="ca ", pharmacy_id="Ph1"
    )
    claims = create_df(spark, [claim(), duplicate])
    standardized = standardize_claims(claims)
    assert duplicate_claims(claims).isEmpty()
    assert column_values(duplicate_claims(standardized), "claim_id") == ["C2"]
    assert sorted_rows(
        standardized, "member_state", "pharmacy_id", "respelled_columns"
    ) == [
        ("CA", "PH1", ""),
        ("CA", "PH1", "claim_id,member_id,member_state,pharmacy_id"),
    ]


def test_standardization_reveals_formulary_conflict_and_preserves_unknown_codes(spark):
    raw_claim = claim(
        formulary_status="off-formulary ", claim_status="PAID", plan_type="exchange"
    )
    standardized = standardize_claims(create_df(spark, [raw_claim]))
    assert formulary_conflicts(create_df(spark, [raw_claim])).isEmpty()
    assert formulary_conflicts(standardized).count() == 1
    assert sorted_rows(standardized, "plan_type", "respelled_columns") == [
        ("exchange", "formulary_status,claim_status")
    ]


def test_standardization_is_idempotent(spark, awkward_dir):
    standardized = standardize_claims(read_claims(spark, awkward_dir)).drop(
        "respelled_columns"
    )
    assert set(
        column_values(standardize_claims(standardized), "respelled_columns")
    ) == {""}


def test_label_by_rules_only_fills_missing_labels(spark):
    invalid_fields = {"ndc_code": "123", "prescriber_npi": None}
    rows = [
        claim(**invalid_fields),
        claim(**invalid_fields, data_quality_flag=None),
        claim(data_quality_flag=None),
    ]
    claims = create_df(spark, rows)
    labels = column_values(label_by_rules(claims), "data_quality_flag")
    assert labels == ["CLEAN", "INVALID_NDC", "CLEAN"]
    labels = column_values(
        label_by_rules(claims.drop("data_quality_flag")), "data_quality_flag"
    )
    assert labels == ["INVALID_NDC", "INVALID_NDC", "CLEAN"]


@pytest.mark.parametrize(("sound", "passed"), [(19_000, True), (18_999, False)])
def test_quality_gate_uses_unrounded_failure_rate(spark, sound, passed):
    claims = create_df(spark, [claim()] * sound + [claim(member_id=None)] * 1000)
    result = quality_gate(claims, {"MISSING_KEY": 5})
    assert sorted_rows(result, "failing_pct", "passed") == [(5, passed)]


def test_quality_gate_fails_empty_table_and_rejects_unknown_checks(spark):
    assert set(column_values(quality_gate(create_df(spark, [])), "passed")) == {False}
    with pytest.raises(ValueError, match="TYPO"):
        quality_gate(create_df(spark, []), {"TYPO": 1})
