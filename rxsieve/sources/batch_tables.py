"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Each batch has its own directory and becomes visible only once committed. A partially written
batch is ignored and is overwritten when the job restarts. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rxsieve.functions.hashing import digest
from rxsieve.sources.filesystem import (
    find_entry_with_prefix,
    list_committed_tables,
    is_folder,
    literal_path,
)
from rxsieve.sources.tables import create_overwrite_writer

BATCH_NO = "batch_no"
PART_ROWS_SETTING = "spark.rxsieve.partRows"
DEFAULT_PART_ROWS = 1_000_000

_FOLDER_PREFIX = "batch-"
_PART = "part"
_SLOT = "_slot"
# Powers of two, like the partition count, so each hash slot maps to one partition and one file.
_SLOTS_PER_PART = 8
_MIN_SLOTS = 1024

WindowPredicate = Callable[[WindowSpec], Column]


class BatchTable:
    """An append-only table in which each row is tagged with its batch number.

    With ``parted_by``, each batch is hash-partitioned on those columns so that key lookups can
    prune partitions. The partition count n is a power of two based on the batch size. Partition
    IDs run from n to 2n - 1, so the count can be inferred from any single ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        parted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._parted_by = parted_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        dir_names = list_committed_tables(self._spark, self._folder)
        batch_numbers = sorted(
            int(name.removeprefix(_FOLDER_PREFIX)) for name in dir_names
        )
        return [
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        ]

    def write(
        self,
        rows: DataFrame,
        batch_no: int,
        keep: WindowPredicate | None = None,
        in_parts: bool = True,
    ) -> DataFrame:
        """Write one batch and return the written rows. A partitioned write counts ``rows`` first.

        ``keep`` selects the rows to write, given a window partitioned by ``parted_by``. It reuses
        the write's partitioning shuffle, so each key's rows must fit in a single task.
        With ``in_parts=False`` there is no shuffle, but every read scans the whole batch.
        """
        in_parts = in_parts and bool(self._parted_by)
        if keep is not None and not in_parts:
            raise ValueError("Only a batch in parts can choose the rows to keep")
        columns = [F.col(field.name).cast(field.dataType) for field in self._schema]
        batch_df = rows.select(*columns, F.lit(batch_no).cast("long").alias(BATCH_NO))
        if in_parts:
            rows_per_partition = int(
                self._spark.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS))
            )
            num_partitions = 1 << (rows.count() // rows_per_partition).bit_length()
            batch_df = batch_df.withColumn(
                _PART, num_partitions + self._slot(num_partitions)
            )
            if keep is not None:
                batch_df = self._chosen(batch_df, num_partitions, keep)
            elif num_partitions > 1:
                batch_df = batch_df.hint("rebalance", _PART)
        path = self._path(batch_no)
        create_overwrite_writer(batch_df, path, _PART if in_parts else None).parquet(
            path
        )
        return self.read([batch_no])

    def read(
        self, batches: Sequence[int] | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the given ``batches``, or all committed batches by default.

        With ``near``, only partitions that may contain that DataFrame's keys are scanned.
        """
        paths = list(map(self._path, self.batches() if batches is None else batches))
        if self._parted_by and near is not None:
            paths = self._parts_near(paths, near)
        schema = StructType([*self._schema, StructField(BATCH_NO, LongType())])
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(1).select(*null_cols).limit(0)
        reader = self._spark.read.schema(schema)
        return reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:]).drop(BATCH_NO)

    def _path(self, batch_no: int) -> str:
        return f"{self._folder}/{_FOLDER_PREFIX}{batch_no:08d}"

    def _slot(self, num_slots: int) -> Column:
        return F.pmod(digest(*self._parted_by), F.lit(num_slots))

    def _chosen(
        self, rows: DataFrame, num_partitions: int, keep: WindowPredicate
    ) -> DataFrame:
        slot = self._slot(max(num_partitions * _SLOTS_PER_PART, _MIN_SLOTS))
        repartitioned_df = rows.withColumn(_SLOT, slot).repartition(_SLOT)
        # Put the partition column first so the writer can reuse the window's sort order.
        should_keep = keep(Window.partitionBy(_PART, _SLOT, *self._parted_by))
        return (
            repartitioned_df.withColumn("_kept", should_keep)
            .filter("_kept")
            .drop(_SLOT, "_kept")
        )

    def _parts_near(self, batch_paths: list[str], near: DataFrame) -> list[str]:
        partition_counts = {
            path: 1 << int(name.removeprefix(f"{_PART}=")).bit_length() - 1
            for path in batch_paths
            if (name := find_entry_with_prefix(self._spark, path, f"{_PART}="))
        }
        max_partitions = max(partition_counts.values(), default=1)
        # Safe to collect: the number of slots is bounded by the largest batch's partition count.
        slots = (
            near.select(self._slot(max_partitions)).distinct().collect()
            if max_partitions > 1
            else [(0,)]
        )
        partition_paths = {
            f"{path}/{_PART}={num_partitions + slot % num_partitions}"
            for path, num_partitions in partition_counts.items()
            for (slot,) in slots
        }
        unpartitioned_paths = [
            path for path in batch_paths if path not in partition_counts
        ]
        return unpartitioned_paths + [
            path for path in sorted(partition_paths) if is_folder(self._spark, path)
        ]


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only its own rows. Every ``snapshot_every`` batch numbers are compacted into a
    snapshot; every second snapshot also merges the previous one, every fourth the previous three,
    and so on. This keeps both write and read amplification logarithmic.
    ``parted_by`` works as in :class:`BatchTable` and must be a subset of ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        parted_by: Sequence[str] = (),
    ):
        self.changes = BatchTable(spark, f"{folder}/changes", schema, parted_by)
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", schema, parted_by)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return self.changes.batches()

    def write(
        self, rows: DataFrame, batch_no: int, keep: WindowPredicate | None = None
    ) -> None:
        """Upsert ``rows`` as one batch, then compact into a snapshot if one is due.

        ``keep`` works as in :meth:`BatchTable.write`.
        """
        self.changes.write(rows, batch_no, keep)
        snapshot_no = batch_no - (batch_no + 1) % self._snapshot_every
        snapshots, changes = (
            [number for number in batch_numbers if number in self._span(snapshot_no)]
            for batch_numbers in self._layers(before=snapshot_no + 1)
        )
        if changes:
            self._snapshots.write(self._reconcile(snapshots, changes), snapshot_no)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state ``before`` a given batch.

        ``only`` is a filter applied before the shuffle that merges the batches. If it keeps a row,
        it must also keep all newer rows for that key. If it filters to the keys of another
        DataFrame, pass that DataFrame as ``near`` to enable partition pruning.
        """
        return self._reconcile(*self._layers(before), only, near)

    def _reconcile(
        self,
        snapshots: list[int],
        changes: list[int],
        only: Callable[[DataFrame], DataFrame] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        df = self.changes.read(changes, near)
        if snapshots:
            df = df.unionByName(self._snapshots.read(snapshots, near))
        if only is not None and (snapshots or changes):
            df = only(df)
        if len(snapshots) + len(changes) > 1:
            latest_first = Window.partitionBy(*self._keys).orderBy(F.desc(BATCH_NO))
            df = df.withColumn("_age", F.rank().over(latest_first)).filter(
                F.col("_age") == 1
            )
        return df.drop(BATCH_NO, "_age")

    def _span(self, snapshot_no: int) -> range:
        """Return the range of batch numbers a snapshot covers, ending with ``snapshot_no``."""
        ordinal = (snapshot_no + 1) // self._snapshot_every
        return range((ordinal & ordinal - 1) * self._snapshot_every, snapshot_no + 1)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the snapshots and change batches not yet compacted into a later snapshot."""
        snapshots = []

        def is_compacted(batch_no: int) -> bool:
            return any(
                batch_no in self._span(later_snapshot) for later_snapshot in snapshots
            )

        for snapshot_no in reversed(self._snapshots.batches(before)):
            if not is_compacted(snapshot_no):
                snapshots.append(snapshot_no)
        return snapshots, [
            batch_no
            for batch_no in self.changes.batches(before)
            if not is_compacted(batch_no)
        ]
