"""Test claim repairs, defect case tracking and member matching against hand-computed results."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxsieve.plans.case_tracking import CaseStore, defect_case_tracking
from rxsieve.plans.member_matching import (
    resolve_unmatched_members,
    with_tied_candidates,
)
from rxsieve.plans.repairing import repair_quarantined_claims
from rxsieve.sources.tables import read_claims
from tests.compare import assert_matches_sql, sorted_rows
from tests.made_up import (
    BASE_TIMESTAMP,
    make_dirty_tables,
    claim,
    day,
    create_df,
    message,
)
from tests.stopping import stopped_at


def test_repairs_are_applied_sequentially_and_logged(spark, tmp_path):
    code, cost = "00000000011", Decimal(1)
    catalog = [dict(ndc_code=code, drug_name="Alpha", low_cost=cost, high_cost=cost)]
    auths = [
        dict(
            auth_id=7,
            member_id="M1",
            ndc_code=code,
            decision="Approved",
            valid_from=day(1),
        )
    ]
    defects = dict(
        ndc_code="00000-0000-11", prescriber_npi=" ", formulary_status="Off-Formulary"
    )
    rows = [
        claim(claim_id="sound", dispensing_date=day(9), prescriber_npi="0000000009"),
        claim(claim_id="lender", ndc_code=code[1:]),
        claim(
            claim_id="thrice",
            dispensing_date=day(1),
            claim_submission_date=day(1),
            **defects,
        ),
        claim(claim_id="too early", dispensing_date=day(-1), **defects),
    ]
    rows[0]["claim_submission_date"] = day(9)
    lookup_dfs = create_df(spark, catalog, "drug_catalog"), create_df(
        spark, auths, "prior_auths"
    )
    for _ in range(2):
        result = repair_quarantined_claims(
            create_df(spark, rows), *lookup_dfs, str(tmp_path)
        )

    remaining_violations = "MISSING_NPI,FORMULARY_CONFLICT"
    assert sorted_rows(
        result, "claim_id", "prescriber_npi", "broken_after", "destination"
    ) == [
        ("lender", "0000000001", "", "RELEASED"),
        ("thrice", "0000000001", "", "RELEASED"),
        ("too early", " ", remaining_violations, "HELD"),
    ]
    outputs = {
        table.name: spark.read.parquet(str(table)) for table in tmp_path.iterdir()
    }
    assert sorted_rows(outputs["published"], "claim_id") == [
        ("lender",),
        ("sound",),
        ("thrice",),
    ]
    assert sorted_rows(outputs["held"], "ndc_code", "broken_rules") == [
        (code, remaining_violations)
    ]
    assert [
        row[3:] for row in sorted_rows(outputs["changes"].filter("claim_id = 'thrice'"))
    ] == [
        ("ndc_code", "00000-0000-11", code, "DIGITS"),
        ("prescriber_npi", " ", "0000000001", "LATEST_FILL"),
        ("prior_auth_flag", "N", "Y", "AUTHORIZATION 7"),
    ]


def test_late_arriving_message_splits_case(spark, tmp_path):
    def at_minute(offset):
        return BASE_TIMESTAMP + timedelta(minutes=offset)

    store = CaseStore(spark, str(tmp_path))
    store.create(
        create_df(
            spark, [claim(), claim(ndc_code="1"), claim(claim_id=None, ndc_code="1")]
        )
    )
    invalid_corrections = [message(n, "CORRECT", n, ndc_code="1") for n in (1, 3, 4)]
    null_key_message = message(6, claim_id=None, ndc_code="")
    first_batch = [
        *invalid_corrections,
        message(5, "VOID", 5, ndc_code=None),
        null_key_message,
    ]
    store.apply(create_df(spark, first_batch * 2, "claim_messages"), 1)
    assert sorted_rows(store.read()) == [
        ("C1", "INVALID_NDC", 1, None, 3, at_minute(5), "VOID")
    ]

    store.apply(
        create_df(
            spark, [message(2, "REVERSE", 2), *invalid_corrections], "claim_messages"
        ),
        2,
    )
    assert sorted_rows(store.read()) == [
        ("C1", "INVALID_NDC", 1, None, 1, at_minute(2), "REVERSE"),
        ("C1", "INVALID_NDC", 2, at_minute(3), 1, at_minute(5), "VOID"),
    ]
    assert sorted_rows(store.set_aside(), "message_id") == [(None,), (6,)]


@pytest.mark.parametrize("table", ["states", "cases"])
def test_case_tracking_recovers_after_crash(spark, awkward_dir, tmp_path, table):
    messages = make_dirty_tables(seed=1)["claim_messages"]
    batches = [
        create_df(spark, messages[start::2], "claim_messages") for start in range(2)
    ]
    claims = read_claims(spark, awkward_dir)
    with stopped_at(f"{table}/changes/batch-00000001", after_writing=True):
        defect_case_tracking(claims, batches, str(tmp_path))
    cases = defect_case_tracking(claims, batches, str(tmp_path))
    assert_matches_sql(cases, "defect_case_tracking", awkward_dir)


def test_members_are_matched_by_claim_history(spark, tmp_path):
    nonmatching_fields = dict(pharmacy_id="PH9", prescriber_npi="", ndc_code=None)
    rows = [
        claim(),
        claim(prescriber_npi=""),
        claim(member_id="M2", pharmacy_id="PH2"),
    ] * 2
    rows += [
        claim(claim_id="A", member_id="unknown ", member_state="ca", pharmacy_id="ph2"),
        claim(claim_id="B", member_id=None, pharmacy_id="PH9"),
        claim(claim_id="C", member_id=" ", **nonmatching_fields),
        claim(claim_id="D", member_id=None, member_dob=None),
    ]
    result = resolve_unmatched_members(
        create_df(spark, rows), str(tmp_path), ["UNKNOWN"]
    )
    assert sorted_rows(result.drop("dispensing_date")) == [
        ("A", "UNKNOWN", 2, 3, "MATCHED", "M2"),
        ("B", None, 2, 2, "AMBIGUOUS", None),
        ("C", "", 2, 0, "NO_MATCH", None),
        ("D", None, 0, None, "NO_MATCH", None),
    ]
    claims = spark.read.parquet(f"{tmp_path}/claims")
    changed = claims.filter("member_id IS DISTINCT FROM former_member_id")
    assert claims.count() == len(rows)
    assert sorted_rows(changed, "claim_id", "member_id", "former_member_id") == [
        ("A", "M2", "UNKNOWN")
    ]
    outputs = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("ambiguous", "tied_candidates")
    )
    ties = with_tied_candidates(*outputs)
    assert sorted_rows(ties, "claim_id", "candidate_id") == [("B", "M1"), ("B", "M2")]


def test_member_matching_handles_high_cardinality_claim_history(
    spark, awkward_dir, tmp_path
):
    claims = read_claims(spark, awkward_dir)
    result = resolve_unmatched_members(claims, str(tmp_path), listed_clues=6)
    assert_matches_sql(result, "resolve_unmatched_members", awkward_dir)


def test_skewed_birth_date_and_pharmacy_do_not_cause_join_explosion(spark, tmp_path):
    num_members, row_id = 30_000, F.col("id")
    copies = create_df(spark, [claim()]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(num_members)))
    )
    members = copies.withColumns(
        {
            "member_id": F.format_string("M%d", row_id),
            "prescriber_npi": row_id.cast("string"),
        }
    )
    unmatched = copies.withColumns(
        {"member_id": F.lit(""), "prescriber_npi": (2 * row_id).cast("string")}
    )
    result = resolve_unmatched_members(members.union(unmatched), str(tmp_path))
    assert sorted_rows(
        result.groupBy("outcome", "candidate_count", "best_score").count()
    ) == [
        ("AMBIGUOUS", num_members, 2, num_members // 2),
        ("MATCHED", num_members, 3, num_members // 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/ambiguous").count() == num_members // 2
    assert spark.read.parquet(f"{tmp_path}/tied_candidates").count() == num_members
