"""Test that sketch estimates and iterative scores are within error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsieve.operators.estimates import approx_paid_quantiles
from rxsieve.operators.pharmacies import conflict_risk_propagation
from rxsieve.plans.reporting import approx_member_counts
from rxsieve.sources.tables import read_claims
from tests.compare import sorted_rows
from tests.made_up import claim, create_df


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def claims(spark, request):
    return read_claims(spark, request.getfixturevalue(request.param))


def test_approx_member_counts_at_every_grouping_level(claims, tmp_path):
    members_by_group = defaultdict(list)
    for plan, day, member in sorted_rows(
        claims, "plan_type", "dispensing_date", "member_id"
    ):
        month = day and day.replace(day=1)
        members_by_group["plan_month", plan, month].append(member)
        members_by_group["plan", plan, None].append(member)
        members_by_group["month", None, month].append(member)
        members_by_group["total", None, None].append(member)

    counts = sorted_rows(approx_member_counts(claims, str(tmp_path)))
    assert len(counts) == len(members_by_group)
    for *group_key, total_claims, estimate in counts:
        exact_count = len(set(members_by_group[tuple(group_key)]) - {None})
        assert total_claims == len(members_by_group[tuple(group_key)])
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_member_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    claims = (
        create_df(spark, [claim()])
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(100_000))))
        .withColumn("member_id", F.col("number").cast("string"))
        .withColumn("plan_type", F.floor(F.log2("number")).cast("string"))
    )
    baseline = approx_member_counts(claims, f"{tmp_path}/once")
    duplicated = approx_member_counts(
        claims.union(claims).repartition(9), f"{tmp_path}/twice"
    )
    assert sorted_rows(baseline.drop("total_claims")) == sorted_rows(
        duplicated.drop("total_claims")
    )
    assert baseline.filter("abs(approx_members / total_claims - 1) > 0.05").isEmpty()


def test_approx_quantiles_are_within_rank_error(claims):
    amounts_by_group = defaultdict(list)
    for tier, plan, paid in sorted_rows(
        claims, "drug_tier", "plan_type", "paid_amount"
    ):
        if paid is not None:
            amounts_by_group[tier, plan].append(paid)

    result = sorted_rows(approx_paid_quantiles(claims))
    assert len(result) == len(amounts_by_group)
    for tier, plan, count, min_paid, *quantiles, max_paid in result:
        amounts = amounts_by_group[tier, plan]
        assert (count, min_paid, max_paid) == (len(amounts), amounts[0], amounts[-1])
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def _assert_risks_solve_the_equations(claims):
    edges = [
        (("PHARMACY", row.pharmacy_id), ("PRESCRIBER", npi), row)
        for row in claims.collect()
        if row.pharmacy_id is not None
        if len(npi := row.prescriber_npi or "") == 10
        and npi.isascii()
        and npi.isdigit()
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    conflicts = np.zeros(len(nodes))
    for pharmacy, prescriber, row in edges:
        endpoints = [node_index[pharmacy], node_index[prescriber]]
        adjacency[endpoints, endpoints[::-1]] += 1
        outcome = row.formulary_status, row.prior_auth_flag, row.claim_status
        conflicts[endpoints] += outcome == ("Off-Formulary", "N", "Paid")
    degrees = adjacency.sum(axis=1)
    exact_risks = np.linalg.solve(np.diag(2 * degrees) - adjacency, conflicts)

    result = sorted_rows(conflict_risk_propagation(claims))
    assert [row[:2] for row in result] == nodes
    assert [row[2:4] for row in result] == list(zip(degrees, conflicts / degrees))
    np.testing.assert_allclose(
        [row[4] for row in result], exact_risks, rtol=1e-4, atol=1e-15
    )


def test_conflict_risk_matches_exact_solution(claims):
    _assert_risks_solve_the_equations(claims)


def test_risk_propagates_to_distant_nodes_but_not_disconnected_ones(spark, as_if_huge):
    chain = [
        claim(pharmacy_id=f"PH{hop // 2}", prescriber_npi=f"{(hop + 1) // 2:010}")
        for hop in range(9)
    ]
    disconnected = [
        claim(pharmacy_id="apart", prescriber_npi=f"{100 + n:010}") for n in range(40)
    ]
    conflict = chain[0] | {"formulary_status": "Off-Formulary"}
    _assert_risks_solve_the_equations(
        create_df(spark, [conflict, *chain, *disconnected])
    )
