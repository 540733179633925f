"""Build claim version history and resubmission chains from claim messages.

Messages can arrive late, out of order and more than once. They are ordered only by ``sent_at``,
with ``message_id`` as the tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions.dates import MICROS_PER_SECOND, micros_between
from rxsieve.functions.numbers import integer_divide
from rxsieve.functions.rules import all_not_null, is_paid
from rxsieve.functions.text import concat_matching_names
from rxsieve.scaling import ordered
from rxsieve.scaling.graphs import find_roots
from rxsieve.scaling.hot_keys import find_hot_keys
from rxsieve.scaling.joins import salted_join
from rxsieve.scaling.ranges import explode_range
from rxsieve.schema import CLAIM_COLUMNS, VERSION_TYPES
from rxsieve.sources.tables import read_messages
from rxsieve.workspace import checkpoint

VERSION_ORDER = ("sent_at", "message_id")


def is_type(*message_types: str) -> Column:
    """Return whether the message type is one of ``message_types``."""
    return F.col("message_type").isin(*message_types)


def is_version() -> Column:
    """Return whether the message has a claim ID and submits, corrects, reverses or voids it."""
    return all_not_null("claim_id", "message_type") & is_type(*VERSION_TYPES)


def latest_versions(
    messages: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Return each claim's latest version: sent_at, message_id, message_type and ``columns``."""
    # Spark applies the one-row group limit in each task before the shuffle, so hot keys are safe.
    latest_first = Window.partitionBy("claim_id").orderBy(*map(F.desc, VERSION_ORDER))
    return (
        messages.filter(is_version())
        .withColumn("age", F.row_number().over(latest_first))
        .filter(F.col("age") == 1)
        .select(*VERSION_ORDER, "message_type", *columns)
    )


def split_by_arrival(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages into ``num_batches`` batches covering equal intervals of ``received_at``."""
    micros = F.unix_micros("received_at")
    min_ts, max_ts = messages.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    timestamps = [F.timestamp_micros(F.lit(bound)) for bound in bounds]
    received_at = F.col("received_at")
    return [
        messages.filter((received_at >= start) & (received_at < end))
        for start, end in zip(timestamps, timestamps[1:])
    ]


def claim_versions(messages: DataFrame) -> DataFrame:
    """Build each claim's full history (SCD Type 2), with validity intervals and changed columns."""
    raw_versions = messages.filter(is_version()).select(
        *VERSION_ORDER, "message_type", *CLAIM_COLUMNS
    )
    hot_keys = find_hot_keys(raw_versions, ["claim_id"])
    if not hot_keys:
        # Without skew, deduplication and version ordering can share a single shuffle.
        raw_versions = raw_versions.repartition("claim_id")
    versions = ordered.with_group_windows(
        raw_versions.distinct(),
        keys=["claim_id"],
        order=VERSION_ORDER,
        functions={
            "version_no": ordered.position(),
            "after": ordered.following("sent_at"),
            "before": ordered.previous(*CLAIM_COLUMNS),
        },
        hot=hot_keys,
    )
    changed = {
        name: ~F.col(name).eqNullSafe(F.col(f"before.{name}")) for name in CLAIM_COLUMNS
    }
    return versions.select(
        "message_id",
        "message_type",
        F.col("version_no").cast("int"),
        F.col("sent_at").alias("valid_from"),
        F.col("after.sent_at").alias("valid_to"),
        (F.isnull("after") & ~is_type("VOID")).alias("is_current"),
        F.when(F.col("version_no") > 1, concat_matching_names(changed)).alias(
            "changed_columns"
        ),
        *CLAIM_COLUMNS,
    )


def reversal_pairs(
    reversals: DataFrame, submissions: DataFrame, lookback_micros: int
) -> DataFrame:
    """Join each reversal to its claim's submissions sent up to ``lookback_micros`` earlier.

    Both inputs must be deduplicated and have non-null claim IDs. To avoid pairwise comparisons,
    each claim's submissions are numbered chronologically. Each reversal looks up the sequence
    numbers at the bounds of its lookback window and equi-joins on those in between. Cost scales
    with the number of matches, regardless of claim ID skew.
    """
    window_start, submit_event, window_end = range(3)
    sent_micros = F.unix_micros("sent_at")
    running_count = F.col("so_far")

    def to_events(
        messages: DataFrame, event_type: int, event_time: Column
    ) -> DataFrame:
        columns = ("claim_id", "message_id", "sent_at", "plan_paid_amount")
        return messages.select(
            *columns, event_time.alias("moment"), F.lit(event_type).alias("kind")
        )

    events = (
        to_events(reversals, window_start, sent_micros - lookback_micros)
        .union(to_events(submissions, submit_event, sent_micros))
        .union(to_events(reversals, window_end, sent_micros))
    )
    is_submission = F.col("kind") == submit_event
    window_fns = {"so_far": ordered.running_sum(is_submission.cast("long"))}
    numbered = checkpoint(
        ordered.with_group_windows(events, ["claim_id"], ["moment", "kind"], window_fns)
    )
    sequence_ranges = checkpoint(
        numbered.filter(~is_submission)
        .groupBy(F.col("message_id").alias("reversal_id"), "claim_id", "sent_at")
        .agg(
            (F.min(running_count) + 1).alias("first"),
            F.max(running_count).alias("last"),
        )
        .withColumnRenamed("sent_at", "reversed_at")
    )
    exploded = explode_range(sequence_ranges, "so_far", F.col("first"), F.col("last"))
    lag_seconds = integer_divide(
        micros_between("sent_at", "reversed_at"), F.lit(MICROS_PER_SECOND)
    )
    pairs = salted_join(
        exploded, numbered.filter(is_submission), ["claim_id", "so_far"], "inner"
    )
    return pairs.select(
        "reversal_id",
        "claim_id",
        "reversed_at",
        F.col("message_id").alias("submit_id"),
        "plan_paid_amount",
        lag_seconds.alias("seconds_between"),
    )


def resubmission_chains(messages: DataFrame) -> DataFrame:
    """Trace each submitted claim back through its retries to the first attempt.

    Returns ``root_claim_id``, ``retry_depth``, ``chain_size`` and ``chain_paid`` (whether any claim
    in the chain was paid). All four are null if the chain contains a cycle.
    """
    submission = F.struct(*VERSION_ORDER, "prior_claim_id", is_paid().alias("paid"))
    claims = checkpoint(
        messages.filter(is_type("SUBMIT") & all_not_null("claim_id"))
        .groupBy(F.col("claim_id").alias("node"))
        .agg(F.min(submission).alias("first"))
        .select("node", F.col("first.prior_claim_id").alias("parent"), "first.paid")
    )
    is_root = F.isnull("parent")
    claims_with_roots = checkpoint(
        claims.join(find_roots(claims.filter(~is_root)), "node", "left").select(
            F.col("node").alias("claim_id"),
            F.when(is_root, F.col("node"))
            .otherwise(F.col("root"))
            .alias("root_claim_id"),
            F.when(is_root, 0)
            .otherwise(F.col("depth"))
            .cast("int")
            .alias("retry_depth"),
            "paid",
        )
    )
    chain_stats = claims_with_roots.groupBy("root_claim_id").agg(
        F.count("*").alias("chain_size"), (F.count_if("paid") > 0).alias("chain_paid")
    )
    return salted_join(claims_with_roots.drop("paid"), chain_stats, ["root_claim_id"])


def run_resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each submission back to its first attempt."""
    return resubmission_chains(read_messages(spark, data_dir))
