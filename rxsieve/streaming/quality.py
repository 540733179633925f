"""Streaming data quality and KPI monitors for incoming claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rxsieve.functions import measures
from rxsieve.functions.dates import MICROS_PER_HOUR, micros_between, period_start
from rxsieve.functions.numbers import error_band
from rxsieve.functions.rules import broken_rules, is_flagged
from rxsieve.functions.text import explode_matching_names
from rxsieve.operators.messages import is_type
from rxsieve.plans.claim_store import ClaimStore
from rxsieve.sources.batch_tables import BatchTable, UpsertTable
from rxsieve.streaming.monitor import (
    DELIVERY_KEY,
    Monitor,
    deduplicate_messages,
    make_idempotent_writer,
    stream_messages,
)
from rxsieve.workspace import new_scratch_path


class RuleAlerts(Monitor):
    """Appends one alert per rule violation in a submitted or corrected claim."""

    SCHEMA = """
        message_id BIGINT, rule_name STRING, claim_id STRING, pharmacy_id STRING, sent_at TIMESTAMP
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        rule_name = explode_matching_names(broken_rules()).alias("rule_name")
        # Deduplicate redeliveries after applying the rules, so valid claims add no streaming state.
        alerts = (
            messages.filter(is_type("SUBMIT", "CORRECT"))
            .select("message_id", rule_name, "claim_id", "pharmacy_id", "sent_at")
            .dropDuplicates([*DELIVERY_KEY, "rule_name"])
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/alerts")


class HourlyErrorRate(Monitor):
    """Maintains the submission error rate per plan type and UTC hour of ``sent_at``.

    A submission that took more than an hour to arrive is also counted as late.
    """

    SCHEMA = """
        hour_start TIMESTAMP, plan_type STRING, total_claims BIGINT, flagged_claims BIGINT,
        late_claims BIGINT, error_rate DOUBLE, error_band STRING
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["hour_start", "plan_type"]
        self._hours = UpsertTable(spark, f"{folder}/hours", self.SCHEMA, keys)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        columns = ("received_at", "plan_type", "data_quality_flag")
        is_late = micros_between("sent_at", "received_at") > MICROS_PER_HOUR
        hourly_metrics = (
            deduplicate_messages(messages.filter(is_type("SUBMIT")), *columns)
            .groupBy(
                period_start("sent_at", MICROS_PER_HOUR).alias("hour_start"),
                "plan_type",
            )
            .agg(
                measures.total_claims(),
                measures.flagged_claims_count().alias("flagged_claims"),
                F.count_if(is_late).alias("late_claims"),
                measures.error_rate(),
            )
            .withColumn("error_band", error_band(F.col("error_rate")))
        )
        upsert_batch = make_idempotent_writer(self._hours, self._hours.write)
        return hourly_metrics.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class LiveKpis(Monitor):
    """Publishes KPIs for the current claim versions by plan and status after each micro-batch.

    Updates are incremental: each batch subtracts the superseded versions from the previous
    aggregates and adds the new versions.
    """

    GROUP = ("plan_type", "claim_status")
    COLUMNS = (
        "claim_id",
        *GROUP,
        "data_quality_flag",
        "paid_amount",
        "plan_paid_amount",
    )

    # Non-null amounts are also counted, to distinguish a total of 0 from an all-null group.
    SCHEMA = """
        plan_type STRING, claim_status STRING, total_claims BIGINT, flagged_claims BIGINT,
        paid_amounts BIGINT, total_paid DECIMAL(20, 2),
        plan_paid_amounts BIGINT, total_plan_paid DECIMAL(20, 2)
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._claims = ClaimStore(spark, f"{folder}/claims", self.COLUMNS)
        self._figures = BatchTable(spark, f"{folder}/figures", self.SCHEMA)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(
            make_idempotent_writer(self._figures, self._publish)
        )

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        self._claims.apply(messages, batch_id)
        metric_exprs = {
            "total_claims": F.lit(1),
            "flagged_claims": is_flagged().cast("int"),
            "paid_amounts": F.isnotnull("paid_amount").cast("int"),
            "total_paid": F.col("paid_amount"),
            "plan_paid_amounts": F.isnotnull("plan_paid_amount").cast("int"),
            "total_plan_paid": F.col("plan_paid_amount"),
        }
        deltas = [
            (F.col("sign") * expr).alias(name) for name, expr in metric_exprs.items()
        ]
        kpis = (
            self._claims.changes(batch_id)
            .select(*self.GROUP, *deltas)
            .unionByName(self._figures.read_last(before=batch_id))
            .groupBy(*self.GROUP)
            .agg(*(F.sum(name).alias(name) for name in metric_exprs))
        )
        self._figures.write(kpis.filter(F.col("total_claims") > 0), batch_id)

    def result(self) -> DataFrame:
        count_cols = {
            "total_paid": "paid_amounts",
            "total_plan_paid": "plan_paid_amounts",
        }
        return self._figures.read_last().select(
            *self.GROUP,
            "total_claims",
            "flagged_claims",
            (F.col("flagged_claims") / F.col("total_claims")).alias("error_rate"),
            *(
                F.when(F.col(count) > 0, F.col(name)).alias(name)
                for name, count in count_cols.items()
            ),
        )


def run_stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and emit an alert for each rule violation."""
    monitor = RuleAlerts(spark, new_scratch_path(spark, "rule-alerts"))
    return monitor.catch_up(stream_messages(spark, data_dir))


def run_stream_hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and compute the error rate per plan and hour."""
    monitor = HourlyErrorRate(spark, new_scratch_path(spark, "hourly-error-rate"))
    return monitor.catch_up(stream_messages(spark, data_dir))


def run_stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and compute KPIs for the current claim versions."""
    monitor = LiveKpis(spark, new_scratch_path(spark, "live-kpis"))
    return monitor.catch_up(stream_messages(spark, data_dir))
