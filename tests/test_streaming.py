"""Streaming monitors produce the same result regardless of micro-batch boundaries and restarts."""

import time
from datetime import date

import pytest

from rxsieve.session import session_settings
from rxsieve.sources.tables import read_claims
from rxsieve.streaming import billing, quality
from rxsieve.streaming.monitor import message_stream
from tests.compare import assert_matches_sql, sorted_rows
from tests.made_up import make_dirty_tables, claim, create_df, message, write_rows
from tests.stopping import stopped_at

MONITORS = {
    "stream_rule_alerts": (quality.RuleAlerts, None),
    "stream_hourly_error_rate": (quality.HourlyErrorRate, "hours/changes"),
    "stream_live_kpis": (quality.LiveKpis, "figures"),
    "stream_duplicate_claims": (billing.DuplicateBilling, "duplicates/changes"),
    "stream_reversal_matches": (billing.ReversalMatches, "matches"),
    "stream_rejection_bursts": (billing.RejectionBursts, "runs/changes"),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Yield a function that writes a message file and returns a one-file-per-batch stream."""
    landing_dir = tmp_path / "landing"

    def write_messages(*messages, max_delay=None):
        write_rows(
            landing_dir / f"{len([*landing_dir.glob('*')])}.parquet",
            [*messages],
            "claim_messages",
        )
        return message_stream(
            spark, str(landing_dir), files_per_batch=1, max_delay=max_delay
        )

    # A time zone with a half-hour UTC offset exposes any dependence on local time.
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with session_settings(spark, settings):
        yield write_messages


@pytest.mark.parametrize("name", MONITORS)
def test_out_of_order_batches_with_restarts_match_sql(
    spark, awkward_dir, tmp_path, arrive, name
):
    monitor_class, last_table = MONITORS[name]
    history = [read_claims(spark, awkward_dir)] * (
        monitor_class is billing.DuplicateBilling
    )
    messages = make_dirty_tables(seed=1)["claim_messages"]

    def run_monitor(stream):
        return monitor_class(spark, str(tmp_path / "monitor"), *history).catch_up(
            stream
        )

    run_monitor(arrive(*messages[0::4]))
    for batch_no, after_writing in [(1, False), (2, True)]:
        stream = arrive(*messages[batch_no::4])
        if last_table is None:
            run_monitor(stream)
        else:
            with stopped_at(f"{last_table}/batch-{batch_no:08}", after_writing):
                run_monitor(stream)
    result = run_monitor(arrive(*messages[3::4], *messages[:50]))
    assert_matches_sql(result, name, awkward_dir)


@pytest.mark.parametrize("name", MONITORS)
def test_empty_stream_returns_empty_result(spark, empty_dir, tmp_path, name):
    monitor_class, _ = MONITORS[name]
    history = [read_claims(spark, empty_dir)] * (
        monitor_class is billing.DuplicateBilling
    )
    monitor = monitor_class(spark, str(tmp_path / "monitor"), *history)
    (tmp_path / "landing").mkdir()
    assert monitor.catch_up(message_stream(spark, str(tmp_path / "landing"))).isEmpty()


def test_late_rejection_merges_two_bursts(spark, tmp_path, arrive):
    def make_rejections(*minutes):
        return [
            message(minute, minute=minute, claim_status="Rejected")
            for minute in minutes
        ]

    monitor = billing.RejectionBursts(spark, str(tmp_path / "monitor"))
    bursts_df = monitor.catch_up(arrive(*make_rejections(0, 1, 31, 91, 92, 93, 124)))
    assert sorted_rows(bursts_df, "rejection_count") == [(3,), (3,)]
    assert sorted_rows(
        monitor.catch_up(arrive(*make_rejections(61))), "rejection_count"
    ) == [(7,)]


def test_reversal_is_unmatched_until_submission_arrives(spark, tmp_path, arrive):
    monitor = billing.ReversalMatches(spark, str(tmp_path / "monitor"))
    columns = ("reversal_id", "submit_id", "seconds_between")
    unmatched_df = monitor.catch_up(
        arrive(message(9, "REVERSE", 168 * 60), message(1, minute=-0.01))
    )
    assert sorted_rows(unmatched_df, *columns) == [(9, None, None)]
    assert sorted_rows(monitor.catch_up(arrive(message(2))), *columns) == [
        (9, 2, 168 * 3600)
    ]


def test_detects_duplicates_on_null_and_extreme_dates(spark, tmp_path, arrive):
    days = [None, date(1, 2, 1), date(1582, 10, 10), date(9999, 12, 31)]
    history = create_df(spark, [claim(dispensing_date=day) for day in days])
    monitor = billing.DuplicateBilling(spark, str(tmp_path / "monitor"), history)
    for message_id, day in enumerate(days):
        stream = arrive(message(message_id, dispensing_date=day))
    assert sorted_rows(monitor.catch_up(stream), "dispensing_date") == [
        (day,) for day in days
    ]


def test_live_kpis_reflect_latest_claim_version(spark, tmp_path, arrive):
    monitor = quality.LiveKpis(spark, str(tmp_path / "monitor"))
    steps = [
        (message(1), [("Paid", 1, 10)]),
        (message(2, "CORRECT", 2, paid_amount=None), [("Paid", 1, None)]),
        (message(3, "REVERSE", 3, claim_status="Reversed"), [("Reversed", 1, 10)]),
        (message(4, "CORRECT", 1, paid_amount="99"), [("Reversed", 1, 10)]),
        (message(5, "VOID", 3), []),
    ]
    for event, expected in steps:
        kpis_df = monitor.catch_up(arrive(event))
        assert (
            sorted_rows(kpis_df, "claim_status", "total_claims", "total_paid")
            == expected
        )


@pytest.mark.parametrize("name", MONITORS)
def test_late_messages_within_watermark_match_sql(
    spark, awkward_dir, tmp_path, arrive, name
):
    monitor_class, _ = MONITORS[name]
    history = [read_claims(spark, awkward_dir)] * (
        monitor_class is billing.DuplicateBilling
    )
    messages = make_dirty_tables(seed=1)["claim_messages"]
    arrive(*messages[0::2])
    stream = arrive(*messages[1::2], max_delay="9 days")
    result = monitor_class(spark, str(tmp_path / "monitor"), *history).catch_up(stream)
    assert_matches_sql(result, name, awkward_dir)


def test_watermark_evicts_old_state(spark, tmp_path, arrive):
    monitor = billing.ReversalMatches(spark, str(tmp_path / "monitor"))
    arrive(message(1), message(2, "REVERSE", 5), message(3, claim_id="C3"))
    stream = arrive(message(4, minute=30 * 24 * 60, claim_id="C4"), max_delay="2 days")
    assert sorted_rows(monitor.catch_up(stream), "reversal_id", "submit_id") == [(2, 1)]

    state = spark.read.format("statestore").option(
        "path", f"{monitor.folder}/checkpoint"
    )
    assert sorted_rows(state.load(), "key.message_id") == [(4,)]


def test_messages_dropped_by_watermark_are_counted(spark, tmp_path, arrive, caplog):
    monitor = quality.HourlyErrorRate(spark, str(tmp_path / "monitor"))
    monitor.catch_up(arrive(message(1, minute=30 * 24 * 60), max_delay="2 days"))
    assert monitor.dropped_messages() == 0
    monitor.catch_up(arrive(message(2), message(3), max_delay="2 days"))
    assert monitor.dropped_messages() == 2 and "ignored 2 messages" in caplog.text


def test_reversal_matching_avoids_quadratic_join_on_hot_key(spark, tmp_path, arrive):
    # Comparing all 2.5 billion pairs would take hours. All event times are within a few minutes.
    reversals = [message(n, "REVERSE", n / 50_000) for n in range(50_000)]
    submissions = [message(n, "SUBMIT", n / 50_000) for n in range(50_000, 100_000)]
    monitor = billing.ReversalMatches(spark, str(tmp_path / "monitor"))
    start_time = time.monotonic()
    result = monitor.catch_up(arrive(*reversals, *submissions))
    assert result.count() == result.filter("submit_id IS NULL").count() == 50_000

    matched_df = monitor.catch_up(arrive(message(-1, minute=0.5))).filter(
        "submit_id = -1"
    )
    assert sorted_rows(matched_df, "reversal_id") == [
        (n,) for n in range(25_000, 50_000)
    ]
    assert time.monotonic() - start_time < 300
