"""Tests for job scan counts, partition pruning, shuffle volume and scratch table cleanup."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from rxsieve.functions.csv_fields import HEADER
from rxsieve.plans import loading, reporting, updates, validation
from rxsieve.plans.claim_store import ClaimStore
from rxsieve.plans.control_testing import plant_labelled_defects
from rxsieve.plans.end_to_end import end_to_end_run
from rxsieve.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from rxsieve.scaling.joins import BROADCAST_BYTES_SETTING
from rxsieve.session import session_settings
from rxsieve.sources.batch_tables import PART_ROWS_SETTING, UpsertTable
from rxsieve.sources.tables import read_claims
from rxsieve.streaming import billing, quality
from rxsieve.streaming.monitor import message_stream
from tests.compare import sorted_rows
from tests.costs import collect_stage_metrics
from tests.made_up import claim, csv_line, day, create_df, message, write_rows


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (validation.store_checks, 5),
        (reporting.store_dashboard, 4),
        (plant_labelled_defects, 3),
    ],
)
def test_job_stays_within_scan_limit(spark, small_dir, tmp_path, job, scans):
    claims = read_claims(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(claims.mapInArrow(count_rows, claims.schema), str(tmp_path))
    assert 0 < rows_read.value <= scans * claims.count()


def test_jobs_clean_up_scratch_tables(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(f"{HEADER}\n{csv_line()}\n")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("scratch-*"))
    loading.load_claims_csv(spark, str(inbox), f"{tmp_path}/load", "loaded_tidily")
    loading.FileLoader(spark, f"{tmp_path}/append").load_new_files(str(inbox))
    reporting.refresh_dashboard(spark, str(inbox), f"{tmp_path}/dashboard")
    end_to_end_run(spark, str(inbox), f"{tmp_path}/run")
    assert set(checkpoint_dir.glob("scratch-*")) == scratch_dirs_before


@pytest.fixture
def share_opened(spark, tmp_path):
    """Force small partitions and yield a function measuring the fraction an action reads."""

    def measure_read_fraction(action) -> float:
        partitions = list(tmp_path.rglob("part=*"))
        patcher = patch.object(
            DataFrameReader, "parquet", autospec=True, side_effect=original_read
        )
        with patcher as read_spy:
            action()
        assert len(partitions) >= 16
        read_paths = [path for call in read_spy.mock_calls for path in call.args[1:]]
        return sum(
            any(map(part.is_relative_to, read_paths)) for part in partitions
        ) / len(partitions)

    original_read = DataFrameReader.parquet
    with session_settings(
        spark, {PART_ROWS_SETTING: "10", "spark.sql.shuffle.partitions": "2"}
    ):
        yield measure_read_fraction


def _daily_claims():
    return [claim(claim_id=f"C{n}", dispensing_date=day(n)) for n in range(200)]


def test_monthly_summary_prunes_partitions_for_single_message(
    spark, tmp_path, share_opened
):
    summary = updates.MonthlySummary(spark, str(tmp_path))
    summary.create(create_df(spark, _daily_claims()))
    void = create_df(spark, [message(1, "VOID", claim_id="C5")], "claim_messages")
    assert 0 < share_opened(lambda: summary.apply(void, 1)) < 0.1
    restated = summary.restatement().filter("restated")
    assert sorted_rows(restated, "claim_count_before", "claim_count") == [(22, 21)]


@pytest.mark.parametrize(
    ("monitor_class", "message_type", "column", "expected"),
    [
        (quality.LiveKpis, "VOID", "total_claims", 199),
        (billing.DuplicateBilling, "SUBMIT", "stored_claims", 1),
        (billing.ReversalMatches, "REVERSE", "submit_id", 5),
    ],
)
def test_monitor_prunes_partitions_for_single_message(
    spark, tmp_path, share_opened, monitor_class, message_type, column, expected
):
    history_args = [create_df(spark, _daily_claims())] * (
        monitor_class is billing.DuplicateBilling
    )
    monitor = monitor_class(spark, f"{tmp_path}/monitor", *history_args)
    backlog = [message(n, claim_id=f"C{n}", member_id=f"N{n}") for n in range(200)]
    write_rows(tmp_path / "in" / "1.parquet", backlog, "claim_messages")
    stream = message_stream(spark, f"{tmp_path}/in")
    monitor.catch_up(stream)

    new_message = message(999, message_type, 1, claim_id="C5")
    write_rows(tmp_path / "in" / "2.parquet", [new_message], "claim_messages")
    assert 0 < share_opened(lambda: monitor.run(stream, availableNow=True)) < 0.1
    assert sorted_rows(monitor.result(), column) == [(expected,)]


def test_compaction_rewrites_older_rows_less_often(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id BIGINT", ["id"], snapshot_every=1)
    for batch_no in range(7):
        table.write(spark.range(batch_no, batch_no + 1), batch_no)
    snapshots = sorted((tmp_path / "snapshots").iterdir())
    assert [spark.read.parquet(str(path)).count() for path in snapshots] == [
        1,
        2,
        1,
        4,
        1,
        2,
        1,
    ]
    assert sorted_rows(table.read()) == [(n,) for n in range(7)]


def test_store_read_does_not_shuffle_unchanged_claims(spark, tmp_path):
    rows = [
        claim(claim_id=claim_id)
        for claim_id in [*(f"C{n}" for n in range(5000)), "C4999", None]
    ]
    voids = [message(n, "VOID", claim_id=f"C{n}") for n in range(100)]
    store = ClaimStore(spark, str(tmp_path))
    merged = []
    store.create(create_df(spark, [*rows, rows[0]]))
    store.apply(create_df(spark, voids, "claim_messages"), 1)
    low_broadcast_limits = {
        BROADCAST_BYTES_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, low_broadcast_limits):
        stages = collect_stage_metrics(
            spark, lambda: merged.extend(sorted_rows(store.read()))
        )
        assert sorted_rows(store.changes(1), "sign") == [(-1,)] * 101
    assert merged == sorted_rows(create_df(spark, rows[100:]))
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 5


def _rows_shuffled(spark, action) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def test_merge_writes_base_claims_without_shuffle(spark, tmp_path):
    rows = [
        claim(claim_id=claim_id)
        for claim_id in [*(f"C{n}" for n in range(2000)), "C1", None]
    ]
    claims, merged = create_df(spark, rows), []
    voids = [create_df(spark, [message(1, "VOID", claim_id="C0")], "claim_messages")]

    def merge():
        merged.extend(
            sorted_rows(updates.merge_claim_messages(claims, voids, str(tmp_path)))
        )

    with session_settings(spark, {PART_ROWS_SETTING: "500"}):
        shuffled_rows = _rows_shuffled(spark, merge)
    assert merged == sorted_rows(create_df(spark, rows[1:]))
    assert sorted_rows(
        ClaimStore(spark, str(tmp_path)).changes(1), "claim_id", "sign"
    ) == [("C0", -1)]
    assert 0 < shuffled_rows < len(rows) / 10


def test_multi_partition_batch_is_shuffled_once(spark, tmp_path):
    rows = [message(n, claim_id=f"C{n}") for n in range(2000)]
    store = ClaimStore(spark, str(tmp_path))
    messages = create_df(spark, rows, "claim_messages")
    with session_settings(spark, {PART_ROWS_SETTING: "600"}):
        shuffled_rows = _rows_shuffled(spark, lambda: store.apply(messages, 1))
    assert sorted_rows(store.read()) == sorted_rows(create_df(spark, rows))
    assert len(list(tmp_path.rglob("part=*"))) == 4
    assert 0 < shuffled_rows < 1.1 * len(rows)


def test_hot_key_messages_are_not_shuffled_to_one_task(spark, tmp_path):
    rows = [message(n, "CORRECT", days_supply=n) for n in range(2000)]
    store = ClaimStore(spark, str(tmp_path))
    messages = create_df(spark, rows, "claim_messages")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        shuffled_rows = _rows_shuffled(spark, lambda: store.apply(messages, 1))
        store.apply(messages, 2)
    assert sorted_rows(store.read(), "days_supply") == [(1999,)]
    assert store.changes(2).isEmpty()
    assert 0 < shuffled_rows < len(rows) / 5


def test_store_read_does_not_shuffle_base_claims_after_bulk_insert(spark, tmp_path):
    # Use long, random synthetic drug names so that they do not compress.
    drug_names = [Random(n).randbytes(500).hex() for n in range(2000)]
    rows = [
        claim(claim_id=f"C{n}", drug_name=name) for n, name in enumerate(drug_names)
    ]
    inserts = [message(n, claim_id=f"N{n}") for n in range(1, 2000)]
    store = ClaimStore(spark, str(tmp_path))
    merged = []
    store.create(create_df(spark, rows))
    store.apply(
        create_df(
            spark, [message(0, "VOID", claim_id="C0"), *inserts], "claim_messages"
        ),
        1,
    )
    low_broadcast_limits = {
        BROADCAST_BYTES_SETTING: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, low_broadcast_limits):
        stages = collect_stage_metrics(
            spark, lambda: merged.extend(sorted_rows(store.read()))
        )
    assert merged == sorted_rows(create_df(spark, [*rows[1:], *inserts]))
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, drug_names)) / 5
    )
