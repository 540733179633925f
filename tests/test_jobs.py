"""Tests for batch job outputs, idempotency and recovery after an interruption."""

import gzip
import random
from datetime import date

import pytest

from rxsieve.functions.csv_fields import HEADER
from rxsieve.operators import dashboard
from rxsieve.operators.duplicates import duplicate_claims
from rxsieve.plans import cleansing, loading, reporting, updates, validation
from rxsieve.plans.claim_store import ClaimStore
from rxsieve.plans.end_to_end import EndToEndPipeline
from rxsieve.schema import CLAIM_COLUMNS, FILL_KEY
from rxsieve.sources import deliveries
from rxsieve.sources.tables import read_claims, read_messages, read_table
from tests.compare import assert_matches_sql, column_values, sorted_rows
from tests.costs import collect_stage_metrics
from tests.made_up import make_dirty_tables, claim, csv_line, day, create_df, message
from tests.stopping import stopped_at


def _write_inbox_file(inbox, name, *lines):
    inbox.mkdir(exist_ok=True)
    (inbox / name).write_text("\n".join(lines) + "\n")


def _modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def _message_batches(spark, seed, num_batches=3):
    messages = make_dirty_tables(seed=1)["claim_messages"]
    random.Random(seed).shuffle(messages)
    return [
        create_df(spark, messages[i::num_batches], "claim_messages")
        for i in range(num_batches)
    ]


def test_load_accounts_for_every_line_and_overwrites_table(
    spark, awkward_dir, tmp_path
):
    inbox = deliveries.restore_inbox(spark, awkward_dir)
    for _ in range(2):
        loading.load_claims_csv(spark, inbox, str(tmp_path), "loaded_twice")
    assert_matches_sql(spark.table("loaded_twice"), "load_claims_csv", awkward_dir)

    raw_lines = read_table(spark, awkward_dir, "claim_file_lines").filter(
        "line_text != ''"
    )
    header_count = raw_lines.filter(f"line_no = 1 AND line_text = '{HEADER}'").count()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        header_count + spark.table("loaded_twice").count() + quarantine.count()
        == raw_lines.count()
    )
    assert quarantine.drop("reason").exceptAll(raw_lines).isEmpty()
    reasons = set(column_values(quarantine, "reason"))
    assert reasons == {"REFUSED_FILE", "WRONG_FIELD_COUNT", "BROKEN_QUOTES"}


def test_files_are_loaded_exactly_once_across_reruns_and_interruptions(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    loader = loading.FileLoader(spark, str(store_dir))
    _write_inbox_file(inbox, "2.csv", HEADER, csv_line(), csv_line(), "torn")
    loader.load_new_files(str(inbox))

    _write_inbox_file(inbox, "1_late_copy.csv", HEADER, csv_line(), csv_line(), "torn")
    _write_inbox_file(
        inbox, "3.csv", HEADER, csv_line(claim_id="C3", data_quality_flag="")
    )
    _write_inbox_file(inbox, "4.csv", csv_line())
    with stopped_at("/ledger/"):
        loader.load_new_files(str(inbox))
    assert loader.claims().count() == 2

    _write_inbox_file(inbox, "2.csv", "a file in the ledger is not opened again")
    loader.load_new_files(str(inbox), files_per_batch=2)
    assert sorted_rows(loader.ledger()) == [
        ("1_late_copy.csv", "REPEAT", 0, 0, None, 0),
        ("2.csv", "LOADED", 2, 0, 20, 1),
        ("3.csv", "LOADED", 1, 1, 10, 0),
        ("4.csv", "REFUSED", 0, 0, None, 1),
    ]
    assert sorted_rows(loader.claims(), "claim_id") == [("C1",), ("C1",), ("C3",)]
    assert sorted_rows(loader.quarantine(), "file_name", "line_no", "reason") == [
        ("2.csv", 4, "WRONG_FIELD_COUNT"),
        ("4.csv", 1, "REFUSED_FILE"),
    ]

    mtimes_before = _modification_times(store_dir)
    loader.load_new_files(str(inbox))
    assert _modification_times(store_dir) == mtimes_before


def test_hidden_and_empty_files_are_accounted_for(spark, tmp_path):
    inbox = tmp_path / "in box"
    for name in ["a.csv", "_b 100%.csv", ".c"]:
        _write_inbox_file(inbox, name, HEADER, csv_line(claim_id=name), "torn")
    _write_inbox_file(inbox / "_late", "d.csv", HEADER, csv_line())
    (inbox / "_e.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_line(claim_id='e')}".encode())
    )
    (inbox / "empty.csv").touch()
    (inbox / "_SUCCESS").touch()

    loader = loading.FileLoader(spark, f"{tmp_path}/store")
    loader.load_new_files(str(inbox), files_per_batch=5)
    loaded_files = [".c", "_b 100%.csv", "_e.csv.gz", "_late/d.csv", "a.csv"]
    assert sorted_rows(loader.ledger(), "file_name", "file_status", "loaded_rows") == [
        *((name, "LOADED", 1) for name in loaded_files),
        ("empty.csv", "REFUSED", 0),
    ]
    table = loading.load_claims_csv(
        spark, str(inbox), f"{tmp_path}/all", "loaded_with_hidden"
    )
    assert sorted(column_values(table, "file_name")) == loaded_files
    summary = EndToEndPipeline(spark, str(inbox), f"{tmp_path}/run").run()
    assert sorted_rows(summary, "file_count", "loaded_rows", "quarantined_lines") == [
        (6, 5, 3)
    ]


def test_stored_dashboard_tables_match_direct_query_per_plan_selection(
    spark, awkward_dir, tmp_path
):
    claims = read_claims(spark, awkward_dir).filter(
        "plan_type IS DISTINCT FROM 'Medicaid'"
    )
    reporting.store_dashboard(read_claims(spark, awkward_dir), str(tmp_path))
    for name, table in reporting.store_dashboard(claims, str(tmp_path)).items():
        for selection in ["All", "Commercial", "Medicaid"]:
            stored = table.filter(table.plan_selection == selection).drop(
                "plan_selection"
            )
            plan_claims = dashboard.slice_by_plan(
                claims, [] if selection == "All" else [selection]
            )
            assert sorted_rows(stored) == sorted_rows(
                getattr(dashboard, name)(plan_claims)
            )


def test_pipeline_resumes_from_interrupted_stage(spark, small_dir, tmp_path):
    pipeline = EndToEndPipeline(
        spark, deliveries.restore_inbox(spark, small_dir), str(tmp_path)
    )
    stage_mtimes = {}
    for table in [
        "load/quarantine",
        "validation/tier_spend",
        "dashboard/top_drugs",
        "summary",
    ]:
        with stopped_at(f"{tmp_path}/{table}", after_writing=True):
            pipeline.run()
        with pytest.raises(RuntimeError, match="has not finished"):
            pipeline.result(table)
        for stage in filter(
            pipeline.is_finished, ["load", "validation", "dashboard", "findings"]
        ):
            stage_mtimes.setdefault(stage, _modification_times(tmp_path / stage))

    assert_matches_sql(pipeline.run(), "end_to_end_run", small_dir)
    assert len(stage_mtimes) == 4
    assert stage_mtimes == {
        stage: _modification_times(tmp_path / stage) for stage in stage_mtimes
    }
    assert_matches_sql(pipeline.result("load/claims"), "load_claims_csv", small_dir)
    assert pipeline.result("findings").count() == 9


def test_completed_pipeline_warns_about_late_arriving_files(spark, tmp_path, caplog):
    _write_inbox_file(tmp_path / "inbox", "1.csv", HEADER, csv_line())
    pipeline = EndToEndPipeline(spark, str(tmp_path / "inbox"), str(tmp_path / "run"))
    summary = sorted_rows(pipeline.run())
    assert (
        sorted_rows(pipeline.run()) == summary and "not in this run" not in caplog.text
    )

    _write_inbox_file(tmp_path / "inbox", "2.csv", HEADER, csv_line())
    assert sorted_rows(pipeline.run()) == summary and "not in this run" in caplog.text
    assert sorted_rows(pipeline.unloaded_files()) == [("2.csv",)]


def test_quarantine_split_preserves_all_input_rows(spark, awkward_dir, tmp_path):
    claims = read_claims(spark, awkward_dir)
    for _ in range(2):
        cleansing.quarantine_split(claims, str(tmp_path))
    combined = spark.read.parquet(
        str(tmp_path / "accepted"), str(tmp_path / "quarantined")
    )
    assert sorted_rows(combined, *CLAIM_COLUMNS) == sorted_rows(claims)


def test_removed_duplicates_are_stored_with_original_claim_id(
    spark, awkward_dir, tmp_path
):
    claims = read_claims(spark, awkward_dir)
    deduped = cleansing.deduplicate_claims(claims, str(tmp_path / "once"))
    removed = spark.read.parquet(str(tmp_path / "once" / "outcome=removed"))

    columns = ["claim_id", *FILL_KEY, "paid_amount"]
    assert sorted_rows(removed, *columns) == sorted_rows(
        duplicate_claims(claims), *columns
    )
    original_keys = set(sorted_rows(deduped, *FILL_KEY, "claim_id"))
    assert set(sorted_rows(removed, *FILL_KEY, "kept_claim_id")) <= original_keys
    second_pass = cleansing.deduplicate_claims(
        deduped.drop("occurrences"), str(tmp_path / "twice")
    )
    assert sorted_rows(second_pass, *CLAIM_COLUMNS) == sorted_rows(
        deduped, *CLAIM_COLUMNS
    )


def test_unique_claims_are_written_without_buffering(spark, tmp_path):
    def measure_peak_write_memory(num_rows):
        members = spark.range(num_rows, numPartitions=1).selectExpr(
            "string(id) AS member_id"
        )
        claims = members.crossJoin(
            create_df(spark, [claim()]).drop("member_id").hint("broadcast")
        )
        output = str(tmp_path / str(num_rows))
        stages = collect_stage_metrics(
            spark, lambda: cleansing.deduplicate_claims(claims, output)
        )
        (write_stage,) = (
            stage for stage in stages if stage.outputRecords() == num_rows
        )
        return write_stage.peakExecutionMemory()

    assert measure_peak_write_memory(200_000) <= measure_peak_write_memory(100)


def test_date_dimension_has_no_gaps(spark, tmp_path):
    claims = create_df(
        spark,
        [claim(dispensing_date=fill_date) for fill_date in (day(0), None, day(100))],
    )
    assert reporting.report_model(claims, str(tmp_path)).count() == 3
    dates = sorted_rows(spark.read.parquet(str(tmp_path / "dates")))
    assert [row[0] for row in dates] == [day(offset) for offset in range(101)]
    assert dates[-1] == (date(2025, 4, 20), 2025, 2, 4, date(2025, 4, 1))


def test_merge_result_is_unaffected_by_batching_or_interruption(
    spark, awkward_dir, tmp_path
):
    claims = read_claims(spark, awkward_dir)
    batches = _message_batches(spark, seed=4)
    batches.append(batches[0])
    with stopped_at("versions/changes/batch-00000002"):
        updates.merge_claim_messages(claims, batches, str(tmp_path))
    merged = updates.merge_claim_messages(claims, batches, str(tmp_path))
    assert_matches_sql(merged, "merge_claim_messages", awkward_dir)

    messages = read_messages(spark, awkward_dir)
    invalid = messages.filter("claim_id IS NULL OR message_type = 'submit'")
    assert sorted_rows(ClaimStore(spark, str(tmp_path)).set_aside()) == sorted_rows(
        invalid.distinct()
    )


def test_late_arriving_older_message_does_not_override_void(spark, tmp_path):
    store = ClaimStore(spark, str(tmp_path))
    store.create(create_df(spark, [claim(), claim(), claim(claim_id=None)]))
    store.apply(create_df(spark, [message(2, "VOID", minute=5)], "claim_messages"), 1)
    store.apply(
        create_df(spark, [message(3, "CORRECT", minute=4)], "claim_messages"), 3
    )
    assert column_values(store.read(), "claim_id") == [None]
    assert column_values(store.changes(1), "sign") == [-1, -1]
    assert store.changes(3).isEmpty()
    with pytest.raises(ValueError, match="Batch 2"):
        store.apply(create_df(spark, [], "claim_messages"), 2)


@pytest.mark.parametrize("after_writing", [False, True])
def test_monthly_summary_recovers_from_interruption(
    spark, awkward_dir, tmp_path, after_writing
):
    claims = read_claims(spark, awkward_dir)
    batches = _message_batches(spark, after_writing)
    with stopped_at("months/changes/batch-00000002", after_writing):
        updates.incremental_monthly_refresh(claims, batches, str(tmp_path))
    restated = updates.incremental_monthly_refresh(claims, batches, str(tmp_path))
    assert_matches_sql(restated, "incremental_monthly_refresh", awkward_dir)


def test_batch_rewrites_only_affected_months(spark, tmp_path):
    summary = updates.MonthlySummary(spark, str(tmp_path))
    monthly_claims = [
        claim(claim_id=f"C{n}", dispensing_date=day(30 * n)) for n in range(6)
    ]
    summary.create(create_df(spark, monthly_claims))
    date_correction = message(1, "CORRECT", claim_id="C1", dispensing_date=day(90))
    summary.apply(create_df(spark, [date_correction], "claim_messages"), 1)
    assert sorted_rows(
        summary.months.changes.read([1]), "month_start", "claim_count"
    ) == [
        (date(2025, 2, 1), 0),
        (date(2025, 4, 1), 2),
    ]


def test_version_history_stores_full_record_for_every_version(spark, tmp_path):
    correction = message(2, "CORRECT", minute=1, paid_amount="11", member_state=None)
    messages = [message(1), correction, message(1)]
    history = updates.claim_version_history(
        create_df(spark, messages, "claim_messages"), str(tmp_path)
    )
    assert sorted_rows(history, "version_no", "is_current", "changed_columns") == [
        (1, False, None),
        (2, True, "member_state,paid_amount"),
    ]
    stored = spark.read.parquet(str(tmp_path))
    assert sorted_rows(stored, *CLAIM_COLUMNS) == sorted_rows(
        create_df(spark, messages[:2])
    )
