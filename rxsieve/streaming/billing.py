"""Streaming monitors for pharmacy billing: duplicates, reversals and rejection bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rxsieve.functions import dates
from rxsieve.functions.numbers import total
from rxsieve.functions.rules import all_not_null, is_rejected
from rxsieve.operators.messages import is_type, reversal_pairs
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import FILL_KEY
from rxsieve.sources.batch_tables import BATCH_NO, BatchTable, UpsertTable
from rxsieve.sources.tables import read_claims
from rxsieve.streaming.monitor import (
    Monitor,
    deduplicate_messages,
    make_idempotent_writer,
    stream_messages,
)
from rxsieve.workspace import checkpoint, new_scratch_path, scratch_scope, scratch_table


class DuplicateBilling(Monitor):
    """Detects fills that are submitted more than once, or submitted when already in ``history``.

    ``history`` is read once, on first start, and stored as per-fill counts partitioned by date.
    Each micro-batch reads only the partitions for the dates it contains.
    """

    SCHEMA = """
        member_id STRING, ndc_code STRING, dispensing_date DATE, stored_claims BIGINT,
        submissions BIGINT, first_sent_at TIMESTAMP, last_sent_at TIMESTAMP,
        submitted_paid DECIMAL(20, 2)
    """
    _FILLS = "member_id STRING, ndc_code STRING, dispensing_date DATE, count BIGINT"

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = history
        self._billed = BatchTable(
            spark, f"{folder}/history", self._FILLS, ["dispensing_date"]
        )
        self._duplicates = UpsertTable(
            spark, f"{folder}/duplicates", self.SCHEMA, FILL_KEY
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        if not self._billed.batches():
            with scratch_scope(self.spark):
                self._billed.write(
                    scratch_table(self._history.groupBy(*FILL_KEY).count()), 0
                )
        fills_df = (
            deduplicate_messages(
                messages.filter(is_type("SUBMIT")), *FILL_KEY, "paid_amount"
            )
            .groupBy(*FILL_KEY)
            .agg(
                F.count("*").alias("submissions"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                total("paid_amount").alias("submitted_paid"),
            )
        )
        write_batch = make_idempotent_writer(self._duplicates, self._store)
        return fills_df.writeStream.outputMode("update").foreachBatch(write_batch)

    def _store(self, updated_fills_df: DataFrame, batch_id: int) -> None:
        fill_key = F.struct(*FILL_KEY).alias("fill")
        updates_df = checkpoint(updated_fills_df.select("*", fill_key))
        history_df = self._billed.read(near=updates_df).select(fill_key, "count")
        prior_counts_df = lookup_join(
            history_df, updates_df.select("fill"), ["fill"], "left_semi"
        )
        counts_df = updates_df.join(prior_counts_df, "fill", "left").withColumn(
            "stored_claims", F.zeroifnull("count")
        )
        is_duplicate = F.col("stored_claims") + F.col("submissions") >= 2
        self._duplicates.write(counts_df.filter(is_duplicate), batch_id)

    def result(self) -> DataFrame:
        return self._duplicates.read()


class ReversalMatches(Monitor):
    """Matches each reversal to the submissions of its claim sent up to ``within_hours`` earlier.

    Messages may arrive in either order. Every reversal is also stored as an unmatched row on
    arrival, and that row appears in the result until a submission matches.
    """

    SCHEMA = """
        reversal_id BIGINT, claim_id STRING, reversed_at TIMESTAMP,
        submit_id BIGINT, plan_paid_amount DECIMAL(10, 2), seconds_between BIGINT
    """
    _MESSAGES = """
        message_id BIGINT, sent_at TIMESTAMP, message_type STRING,
        claim_id STRING, plan_paid_amount DECIMAL(10, 2)
    """

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 168):
        super().__init__(spark, folder)
        self._reach = within_hours * dates.MICROS_PER_HOUR
        self._matches = BatchTable(spark, f"{folder}/matches", self.SCHEMA)
        keys = ["claim_id", "message_id"]
        self._seen = UpsertTable(
            spark, f"{folder}/seen", self._MESSAGES, keys, parted_by=keys[:1]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        columns = ("message_type", "claim_id", "plan_paid_amount")
        deduped_df = deduplicate_messages(
            messages.filter(is_type("SUBMIT", "REVERSE")), *columns
        )
        return deduped_df.writeStream.foreachBatch(
            make_idempotent_writer(self._matches, self._store)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the pairs that include a new message, plus an unmatched row per new reversal."""
        batch_df = checkpoint(batch_df)
        new_df = batch_df.filter(all_not_null("claim_id"))
        is_reversal = is_type("REVERSE")
        is_submission = is_type("SUBMIT")
        if batch_id == 0:
            pairs_df = reversal_pairs(
                new_df.filter(is_reversal), new_df.filter(is_submission), self._reach
            )
        else:
            prior_df = checkpoint(self._earlier_in_reach(new_df, batch_id))
            pairs_df = reversal_pairs(
                new_df.filter(is_reversal),
                new_df.unionByName(prior_df).filter(is_submission),
                self._reach,
            ).union(
                reversal_pairs(
                    prior_df.filter(is_reversal),
                    new_df.filter(is_submission),
                    self._reach,
                )
            )
        reversals_df = batch_df.filter(is_reversal).select(
            "message_id", "claim_id", "sent_at"
        )
        reversals_df = reversals_df.toDF("reversal_id", "claim_id", "reversed_at")
        self._seen.write(new_df, batch_id)
        self._matches.write(
            pairs_df.unionByName(reversals_df, allowMissingColumns=True), batch_id
        )

    def _earlier_in_reach(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        sent_micros = F.unix_micros("sent_at")
        since = F.min(sent_micros) - self._reach
        until = F.max(sent_micros) + self._reach
        ranges_df = checkpoint(
            new_df.groupBy("claim_id").agg(since.alias("since"), until.alias("until"))
        )

        def filter_by_time_range(seen_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(seen_df, ranges_df, ["claim_id"], "inner")
            return joined_df.filter(
                sent_micros.between(F.col("since"), F.col("until"))
            ).select(*seen_df.columns)

        return self._seen.read(
            before=batch_id, only=filter_by_time_range, near=ranges_df
        )

    def result(self) -> DataFrame:
        stored_df = self._matches.read().drop(BATCH_NO)
        pairs_df = stored_df.filter(all_not_null("submit_id"))
        unmatched_df = stored_df.filter(F.isnull("submit_id")).join(
            pairs_df.select("reversal_id").distinct(), "reversal_id", "left_anti"
        )
        return pairs_df.unionByName(unmatched_df)


class RejectionBursts(Monitor):
    """Sessionizes each pharmacy's rejected submissions, with a maximum gap of ``gap_minutes``.

    Sessions of every size are stored, since a late message can extend one or merge two. A session
    that is merged into another remains as a tombstone with a count of 0.
    """

    SCHEMA = """
        pharmacy_id STRING, first_sent_at TIMESTAMP, last_sent_at TIMESTAMP,
        rejection_count BIGINT, retry_count BIGINT
    """
    KEYS = ("pharmacy_id", "first_sent_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_rejections: int = 3,
    ):
        super().__init__(spark, folder)
        self._gap = gap_minutes * dates.MICROS_PER_MINUTE
        self._min_rejections = max(min_rejections, 1)
        self._runs = UpsertTable(spark, f"{folder}/runs", self.SCHEMA, self.KEYS)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        rejected_df = messages.filter(
            is_type("SUBMIT") & is_rejected() & all_not_null("pharmacy_id")
        )
        deduped_df = deduplicate_messages(rejected_df, "pharmacy_id", "prior_claim_id")
        return deduped_df.writeStream.foreachBatch(
            make_idempotent_writer(self._runs, self._store)
        )

    def _store(self, rejections_df: DataFrame, batch_id: int) -> None:
        # Messages in the same gap-sized time bucket always share a session. Pre-aggregate them so
        # that even the busiest pharmacy sends only a few rows per hour to the window function.
        time_bucket = dates.period_start("sent_at", self._gap).alias("slot")
        buckets_df = checkpoint(
            rejections_df.groupBy("pharmacy_id", time_bucket)
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                F.count("*").alias("rejection_count"),
                F.count("prior_claim_id").alias("retry_count"),
            )
            .drop("slot")
        )
        earliest_df = buckets_df.groupBy("pharmacy_id").agg(
            F.min("first_sent_at").alias("earliest")
        )

        # A session's end time never decreases, so if an old version passes, the latest does too.
        def filter_merge_candidates(sessions_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(sessions_df, earliest_df, ["pharmacy_id"], "inner")
            candidates_df = joined_df.filter(
                dates.micros_between("last_sent_at", "earliest") <= self._gap
            )
            return candidates_df.drop("earliest")

        stored_df = self._runs.read(only=filter_merge_candidates).filter(
            F.col("rejection_count") > 0
        )
        self._runs.write(self._unite(buckets_df, stored_df), batch_id)

    def _unite(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Merge new buckets with stored sessions, adding a tombstone per superseded session."""
        pharmacy_window = Window.partitionBy("pharmacy_id").orderBy("first_sent_at")
        max_prior_end = F.max("last_sent_at").over(
            pharmacy_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            dates.micros_between(max_prior_end, "first_sent_at") <= self._gap
        )
        sessionized_df = (
            new_df.unionByName(stored_df)
            .withColumn(
                "opens", F.when(~is_within_gap.eqNullSafe(True), F.col("first_sent_at"))
            )
            .withColumn("first_sent_at", F.max("opens").over(pharmacy_window))
            .drop("opens")
        )
        tombstones_df = stored_df.withColumns(
            {"rejection_count": F.lit(0), "retry_count": F.lit(0)}
        )
        return (
            sessionized_df.unionByName(tombstones_df)
            .groupBy(*self.KEYS)
            .agg(
                F.max("last_sent_at").alias("last_sent_at"),
                F.sum("rejection_count").alias("rejection_count"),
                F.sum("retry_count").alias("retry_count"),
            )
        )

    def result(self) -> DataFrame:
        return self._runs.read().filter(
            F.col("rejection_count") >= self._min_rejections
        )


def run_stream_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and return the fills that are billed more than once."""
    history = read_claims(spark, data_dir)
    monitor = DuplicateBilling(
        spark, new_scratch_path(spark, "duplicate-billing"), history
    )
    return monitor.catch_up(stream_messages(spark, data_dir))


def run_stream_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and match reversals to their submissions."""
    monitor = ReversalMatches(spark, new_scratch_path(spark, "reversal-matches"))
    return monitor.catch_up(stream_messages(spark, data_dir))


def run_stream_rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and detect rejection bursts for each pharmacy."""
    monitor = RejectionBursts(spark, new_scratch_path(spark, "rejection-bursts"))
    return monitor.catch_up(stream_messages(spark, data_dir))
