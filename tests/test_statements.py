"""Every query with a SQL equivalent matches DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rxsieve.queries import all_queries
from rxsieve.session import session_settings
from rxsieve.statements import list_statement_names
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in list_statement_names() if name in QUERIES]
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="class", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark, huge_table_settings):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle.

    The edge-case dataset runs with the large-table settings.
    """
    data_dir = request.getfixturevalue(request.param)
    settings = huge_table_settings if request.param == "awkward_dir" else {}
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with session_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["deduplicate_claims", "improper_payment_exposure"])
def test_edge_case_rows_bypassing_window_match_sql(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, name):
    expected_counts = {"claim_volume_forecast": 84, "planted_defect_recall": 5}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
