"""End-to-end tests for the CLI commands, from argument parsing to output tables."""

import re
from pathlib import Path

import pytest

from rxsieve.cli import main
from rxsieve.queries import all_queries
from tests.compare import assert_matches_sql, column_values, sorted_rows
from tests.made_up import claim, message, write_rows


def test_run_reports_injected_defects(spark, tmp_path, capsys):
    rows = [claim(claim_id=f"C{n}", member_id=f"M{n}") for n in range(400)]
    write_rows(tmp_path / "clean.parquet", rows, "claims")
    main(
        [
            "plant",
            "--claims",
            f"{tmp_path}/clean.parquet",
            "--output",
            f"{tmp_path}/planted",
        ]
    )
    main(["run", "--inbox", f"{tmp_path}/planted/csv", "--output", f"{tmp_path}/run"])

    summary = spark.read.parquet(f"{tmp_path}/run/summary")
    metric_columns = (
        "loaded_rows",
        "quarantined_lines",
        "total_errors",
        "error_rate_pct",
    )
    assert sorted_rows(summary, *metric_columns, "data_quality_grade") == [
        (400, 0, 60, 15, "C")
    ]
    assert "data_quality_grade" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["query", "tier_spend", "--data", small_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/tier_spend"), "tier_spend", small_dir
    )


def test_drill_through_is_consistent_across_entry_points(spark, tmp_path):
    matching_fields = {"claim_status": "Reversed", "data_quality_flag": "MISSING_NPI"}
    cases = {
        "wanted": matching_fields,
        "clean": matching_fields | {"data_quality_flag": "CLEAN"},
        "other plan": matching_fields | {"plan_type": "Medicaid"},
        "no status": matching_fields | {"claim_status": None},
    }
    claims_path = f"{tmp_path}/claims.parquet"
    dashboard_dir = f"{tmp_path}/board"
    write_rows(
        Path(claims_path),
        [claim(claim_id=name, **cases[name]) for name in cases],
        "claims",
    )
    main(["export", "--claims", claims_path, "--output", str(tmp_path)])
    main(["dashboard", "--inbox", f"{tmp_path}/csv", "--output", dashboard_dir])
    for csv_file in (tmp_path / "csv").glob("*.csv"):
        csv_file.write_text("the dashboard does not read its files again")

    def run_drill(*args):
        main(["drill", *args, "--output", f"{tmp_path}/found"])
        return sorted(
            column_values(spark.read.parquet(f"{tmp_path}/found"), "claim_id")
        )

    filters = ["--status", "Reversed", "--plan", "Commercial"]
    assert (
        run_drill("--dashboard", dashboard_dir, *filters)
        == run_drill("--claims", claims_path, *filters)
        == ["wanted"]
    )
    assert run_drill("--dashboard", dashboard_dir, *filters, "--plan", "Medicaid") == [
        "other plan",
        "wanted",
    ]
    assert run_drill("--dashboard", dashboard_dir, "--no-status") == ["no status"]

    query_args = [
        "query",
        "drill_through",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    main(
        [
            *query_args,
            "--set",
            "claim_status=Reversed",
            "--set",
            "plan_types=Commercial",
        ]
    )
    assert column_values(
        spark.read.parquet(f"{tmp_path}/drill_through"), "claim_id"
    ) == ["wanted"]
    with pytest.raises(SystemExit, match="plan_types"):
        main([*query_args, "--set", "plan=Commercial"])


def test_watch_processes_backlog_and_exits(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "in" / "1.parquet", [message(1, ndc_code="123")], "claim_messages"
    )
    path_args = ["--messages", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    main(["watch", "rule-alerts", *path_args])
    assert "INVALID_NDC" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--history"):
        main(["watch", "duplicate-billing", *path_args])


def test_gate_fails_unless_defects_are_within_limits(spark, tmp_path):
    write_rows(
        tmp_path / "claims.parquet", [claim()] * 9 + [claim(ndc_code="123")], "claims"
    )
    command = ["gate", "--claims", f"{tmp_path}/claims.parquet"]
    with pytest.raises(SystemExit, match="failed: INVALID_NDC$"):
        main(command)
    main([*command, "--limit", "INVALID_NDC=10"])


def test_merge_applies_one_batch_per_invocation(spark, tmp_path):
    write_rows(tmp_path / "claims.parquet", [claim(), claim(claim_id="C2")], "claims")
    write_rows(tmp_path / "1.parquet", [message(1, "VOID")], "claim_messages")
    write_rows(tmp_path / "2.parquet", [message(2, claim_id="C3")], "claim_messages")
    path_args = [
        "--claims",
        f"{tmp_path}/claims.parquet",
        "--output",
        f"{tmp_path}/store",
    ]
    path_args += ["--publish", f"{tmp_path}/merged"]
    for batch in ["1", "2", "2"]:
        main(
            [
                "merge",
                *path_args,
                "--messages",
                f"{tmp_path}/{batch}.parquet",
                "--batch",
                batch,
            ]
        )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/merged"), "claim_id") == [
        ("C2",),
        ("C3",),
    ]


def test_docs_list_every_query_once():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(
        all_queries()
    )
