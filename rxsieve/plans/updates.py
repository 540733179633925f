"""Incrementally update stored tables from claim messages."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.dates import dispensing_month
from rxsieve.functions.numbers import sum_or_zero
from rxsieve.operators.messages import claim_versions, split_by_arrival
from rxsieve.plans.claim_store import ClaimStore
from rxsieve.session import execute_concurrently
from rxsieve.sources.batch_tables import BATCH_NO, UpsertTable
from rxsieve.sources.tables import read_claims, read_messages, write_table
from rxsieve.workspace import checkpoint, new_scratch_path


def merge_claim_messages(
    claims: DataFrame, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Write ``claims`` to ``path``, merge the message ``batches``, and return the result.

    If interrupted, the same call resumes from the first unapplied batch.
    """
    store = ClaimStore(claims.sparkSession, path)

    def apply_batches() -> None:
        for batch_no, messages in enumerate(batches, start=1):
            store.apply(messages, batch_no)

    # Skip partitioning: no batch looks up the stored claims, and the result scans them all.
    create = partial(store.create, claims, in_parts=False)
    execute_concurrently(claims.sparkSession, [create, apply_batches])
    return store.read()


class MonthlySummary:
    """Incrementally maintained claim counts and paid amounts per dispensing month and status.

    Each batch adds its deltas to the stored aggregates and upserts only the affected months.
    """

    _COLUMNS = ("claim_id", "dispensing_date", "claim_status", "paid_amount")
    _GROUP = ("month_start", "claim_status")
    _SCHEMA = """
        month_start DATE, claim_status STRING,
        row_count BIGINT, claim_count BIGINT, total_paid DECIMAL(20, 2)
    """

    def __init__(self, spark: SparkSession, path: str):
        self._claims = ClaimStore(spark, f"{path}/claims", self._COLUMNS)
        self.months = UpsertTable(
            spark, f"{path}/months", self._SCHEMA, ["month_start"]
        )

    def create(self, claims: DataFrame) -> None:
        """Write the summary of ``claims`` as batch 0, unless already initialized."""
        if not self.months.batches():
            self._claims.create(claims)
            self.months.write(self._summarize(claims, F.lit(1)), 0)

    def apply(self, messages: DataFrame, batch_no: int) -> None:
        """Restate the months affected by ``messages``.

        Batch numbers increase from 1. A batch that was already applied is skipped.
        """
        if batch_no in self.months.batches():
            return
        self._claims.apply(messages, batch_no)
        deltas = checkpoint(
            self._summarize(self._claims.changes(batch_no), F.col("sign"))
        )
        affected_months = deltas.select(F.col("month_start").alias("touched"))
        existing = self.months.read().join(
            affected_months,
            F.col("month_start").eqNullSafe(F.col("touched")),
            "left_semi",
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("row_count", "claim_count", "total_paid")
        ]
        self.months.write(
            existing.unionByName(deltas).groupBy(*self._GROUP).agg(*sums), batch_no
        )

    def restatement(self) -> DataFrame:
        """Compare the initial and current aggregates, flagging changed rows as ``restated``."""
        initial = (
            self.months.changes.read([0])
            .drop(BATCH_NO)
            .withColumn("current", F.lit(False))
        )
        snapshots = initial.unionByName(
            self.months.read().withColumn("current", F.lit(True))
        )
        is_current = F.col("current")
        count = F.col("claim_count")
        paid = F.col("total_paid")
        is_restated = (count != F.col("claim_count_before")) | (
            paid != F.col("total_paid_before")
        )
        return (
            snapshots.filter(F.col("row_count") > 0)
            .groupBy(*self._GROUP)
            .agg(
                F.sum(F.when(~is_current, count).otherwise(0)).alias(
                    "claim_count_before"
                ),
                F.sum(F.when(is_current, count).otherwise(0)).alias("claim_count"),
                sum_or_zero(F.when(~is_current, paid)).alias("total_paid_before"),
                sum_or_zero(F.when(is_current, paid)).alias("total_paid"),
            )
            .withColumn("restated", is_restated)
        )

    @staticmethod
    def _summarize(claims: DataFrame, sign: Column) -> DataFrame:
        return claims.groupBy(dispensing_month(), "claim_status").agg(
            F.sum(sign).alias("row_count"),
            F.sum(F.when(F.isnotnull("claim_id"), sign).otherwise(0)).alias(
                "claim_count"
            ),
            sum_or_zero(sign * F.col("paid_amount")).alias("total_paid"),
        )


def incremental_monthly_refresh(
    claims: DataFrame, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Summarize ``claims`` at ``path``, apply the ``batches``, and return the restatement."""
    summary = MonthlySummary(claims.sparkSession, path)
    summary.create(claims)
    for batch_no, messages in enumerate(batches, start=1):
        summary.apply(messages, batch_no)
    return summary.restatement()


def claim_version_history(messages: DataFrame, path: str) -> DataFrame:
    """Write the full record of every claim version to ``path`` and return the change history."""
    return write_table(claim_versions(messages), path).select(
        "message_id",
        "claim_id",
        "message_type",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "changed_columns",
    )


def run_merge_claim_messages(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Store the claims and apply the messages to them in batches."""
    message_batches = split_by_arrival(read_messages(spark, data_dir), batches)
    return merge_claim_messages(
        read_claims(spark, data_dir), message_batches, new_scratch_path(spark, "merge")
    )


def run_incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Write a monthly summary and update it incrementally with each batch of messages."""
    message_batches = split_by_arrival(read_messages(spark, data_dir), batches)
    path = new_scratch_path(spark, "monthly-summary")
    return incremental_monthly_refresh(
        read_claims(spark, data_dir), message_batches, path
    )


def run_claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each claim and list the columns changed in each version."""
    return claim_version_history(
        read_messages(spark, data_dir), new_scratch_path(spark, "history")
    )
