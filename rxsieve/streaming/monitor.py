"""The message stream and query lifecycle (start, stop, resume) shared by all monitors.

By default, monitors never drop late messages, so results do not depend on micro-batch boundaries.
State then grows without bound; it is stored on disk in RocksDB and in the checkpoint under the
monitor's folder. If senders guarantee a maximum delivery delay, passing it as ``max_delay`` sets a
watermark that lets Spark evict older state.
"""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxsieve.schema import MESSAGE_SCHEMA
from rxsieve.session import session_settings
from rxsieve.sources.batch_tables import BatchTable, UpsertTable
from rxsieve.sources.filesystem import list_entry_names, is_file, literal_path, touch
from rxsieve.sources.tables import table_path

log = logging.getLogger(__name__)

# message_id alone identifies a message. Including sent_at lets a watermark evict the dedup state.
DELIVERY_KEY = ["message_id", "sent_at"]

_SECONDS_BETWEEN_COUNTS = 10
_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so only one monitor may override it at a time.
_start_lock = threading.Lock()


def message_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = 1000,
    max_delay: str | None = None,
) -> DataFrame:
    """Stream claim messages from the Parquet files that land in the folder ``path``.

    ``path`` may also be a single file. ``max_delay``, such as ``"14 days"``, sets a watermark:
    messages that far behind the latest event time may be dropped. Monitors count these drops.
    """
    pattern = literal_path(path)
    if is_file(spark, path):
        # The file stream source rejects a single file, but accepts a glob that matches only it.
        folder, _, name = pattern.rpartition("/")
        pattern = f"{folder or '.'}/{{{name}}}"
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    messages = reader.parquet(pattern)
    return (
        messages if max_delay is None else messages.withWatermark("sent_at", max_delay)
    )


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim messages from ``data_dir``."""
    return message_stream(spark, table_path(data_dir, "claim_messages"))


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select message_id, sent_at and ``columns``, and drop duplicate deliveries."""
    return messages.select(*DELIVERY_KEY, *columns).dropDuplicates(DELIVERY_KEY)


class Monitor(ABC):
    """A streaming job that maintains a result table and a checkpoint under ``folder``.

    A monitor started on a previous monitor's folder resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes ``messages`` into the result table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on ``messages``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(messages).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _start_lock, session_settings(self.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, messages: DataFrame, **trigger) -> None:
        """Like :meth:`start`, but await termination and count the rows dropped by the watermark."""
        query = self.start(messages, **trigger)
        terminated = False
        while not terminated:
            try:
                terminated = query.awaitTermination(_SECONDS_BETWEEN_COUNTS)
            finally:
                self._record_drops(query)

    def dropped_messages(self) -> int:
        """Return the number of deliveries dropped by the stream's ``max_delay`` watermark."""
        marker_names = list_entry_names(self.spark, f"{self.folder}/dropped", "batch-*")
        return sum(int(name.rpartition("-")[2]) for name in marker_names)

    def _record_drops(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            num_dropped = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            marker_path = (
                f"{self.folder}/dropped/batch-{progress.batchId}-rows-{num_dropped}"
            )
            if num_dropped and not is_file(self.spark, marker_path):
                log.warning(
                    "Batch %d ignored %d messages as too late",
                    progress.batchId,
                    num_dropped,
                )
                touch(self.spark, marker_path)

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        self.run(messages, availableNow=True)
        return self.result()


def make_idempotent_writer(
    table: BatchTable | UpsertTable, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write_batch`` to skip an already written batch that Spark replays after a restart."""

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # The batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_if_new
