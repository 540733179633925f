"""Full and incremental loads of delivered CSV files."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rxsieve.functions import measures
from rxsieve.scaling import ordered
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import CLAIM_SCHEMA
from rxsieve.session import execute_concurrently
from rxsieve.sources import deliveries
from rxsieve.sources.batch_tables import BATCH_NO, BatchTable
from rxsieve.sources.tables import (
    read_table,
    require_table_ownership,
    write_named_table,
    write_table,
)
from rxsieve.workspace import checkpoint, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

LOADED_SCHEMA = StructType([StructField("file_name", StringType()), *CLAIM_SCHEMA])
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING, reason STRING"
LEDGER_SCHEMA = """
    file_name STRING, file_status STRING, loaded_rows BIGINT, flagged_rows BIGINT,
    total_paid DECIMAL(20, 2), quarantined_lines BIGINT, fingerprint STRING
"""


def load_claims_csv(
    spark: SparkSession, inbox: str, output: str, table: str
) -> DataFrame:
    """Overwrite the catalog ``table`` with the claims from all files in ``inbox``, and return it.

    The table is stored at ``output/claims``. Rejected lines are written to ``output/quarantine``
    with their file name, line number and reason.
    """
    require_table_ownership(spark, table)
    with scratch_scope(spark):
        lines = deliveries.read_files(spark, inbox)
        claims = deliveries.typed_claims(lines)
        quarantined = deliveries.quarantined_lines(lines)
        loaded_claims, _ = execute_concurrently(
            spark,
            [
                partial(write_named_table, claims, table, f"{output}/claims"),
                partial(write_table, quarantined, f"{output}/quarantine"),
            ],
        )
    return loaded_claims


class FileLoader:
    """Incremental loader that appends each inbox file to a claims table exactly once.

    A batch writes its claims and quarantined lines, then commits by writing its ledger entries.
    Only committed batches are visible, so an interrupted batch is rewritten on the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._claims = BatchTable(spark, f"{folder}/claims", LOADED_SCHEMA)
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._ledger = BatchTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per processed file: LOADED, REFUSED (bad header) or REPEAT (duplicate)."""
        return self._ledger.read().drop("fingerprint", BATCH_NO)

    def claims(self) -> DataFrame:
        """Return all loaded claims with their source file_name."""
        return self._claims.read(self._ledger.batches()).drop(BATCH_NO)

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines."""
        return self._quarantine.read(self._ledger.batches()).drop(BATCH_NO)

    def load_new_files(self, inbox: str, files_per_batch: int = 10_000) -> None:
        """Load the files not yet in the ledger, in name order. No other files are opened."""
        inbox_files = deliveries.list_files(self._spark, inbox)
        while True:
            pending_files = (
                inbox_files.join(self._ledger.read(), "file_name", "left_anti")
                .groupBy("file_name")
                .agg(F.collect_list("path").alias("paths"))
                .orderBy("file_name")
                .take(files_per_batch)
            )
            if pending_files:
                with scratch_scope(self._spark):
                    self._load_batch(
                        inbox, [path for file in pending_files for path in file.paths]
                    )
            if len(pending_files) < files_per_batch:
                return

    def _load_batch(self, inbox: str, paths: Sequence[str]) -> None:
        batch_no = len(self._ledger.batches())
        log.info("Loading batch %d from %d new files or segments", batch_no, len(paths))
        lines = deliveries.read_files(self._spark, inbox, paths)
        file_listing = deliveries.list_files(self._spark, inbox, paths)
        files = checkpoint(self._decide_files(lines, file_listing))
        is_duplicate = F.col("file_status") == "REPEAT"
        new_lines = lookup_join(
            lines, files.filter(is_duplicate), ["file_name"], "left_anti"
        )
        claims, _ = execute_concurrently(
            self._spark,
            [
                partial(
                    self._claims.write, deliveries.typed_claims(new_lines), batch_no
                ),
                partial(
                    self._quarantine.write,
                    deliveries.quarantined_lines(new_lines),
                    batch_no,
                ),
            ],
        )
        file_metrics = claims.groupBy("file_name").agg(
            measures.total_claims(),
            measures.flagged_claims_count(),
            measures.total_paid(),
        )
        ledger_entries = files.join(file_metrics, "file_name", "left").withColumns(
            {
                "loaded_rows": F.zeroifnull("total_claims"),
                "flagged_rows": F.zeroifnull("flagged_claims_count"),
                "quarantined_lines": F.when(is_duplicate, 0).otherwise(
                    F.col("quarantined_lines")
                ),
            }
        )
        self._ledger.write(ledger_entries, batch_no)

    def _decide_files(self, lines: DataFrame, file_listing: DataFrame) -> DataFrame:
        """Assign each file a status, deduplicating by checksum and keeping the first to arrive."""
        files = checkpoint(
            deliveries.summarize_file_outcomes(lines, file_listing, _file_checksum())
        )
        processed_files = self._ledger.read().select(
            "fingerprint", "file_name", F.lit(False).alias("new")
        )
        originals = (
            files.select("fingerprint", "file_name", F.lit(True).alias("new"))
            .unionByName(processed_files)
            .groupBy("fingerprint")
            .agg(F.min(F.struct("new", "file_name"))["file_name"].alias("original"))
        )
        status = (
            F.when(~F.col("accepted"), "REFUSED")
            .when(F.col("file_name") != F.col("original"), "REPEAT")
            .otherwise("LOADED")
        )
        return files.join(originals, "fingerprint", "left").withColumn(
            "file_status", status
        )


def _file_checksum() -> Column:
    """Return an order-sensitive 128-bit checksum of a file's lines.

    The checksum supports partial aggregation across tasks.
    """
    hashes = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line_text")))
        for salt in range(2)
    ]
    return F.concat_ws("-", F.count("*"), *hashes).alias("fingerprint")


def run_load_claims_csv(
    spark: SparkSession, data_dir: str, table: str = "rxsieve_loaded_claims"
) -> DataFrame:
    """Load the archived CSV files into a catalog table."""
    inbox = deliveries.restore_inbox(spark, data_dir)
    return load_claims_csv(spark, inbox, new_scratch_path(spark, "load"), table)


def run_incremental_file_load(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Replay the archived files in name order over ``runs`` loads, and return the ledger."""
    archive = read_table(spark, data_dir, "claim_file_lines")
    ranked_files = ordered.with_group_windows(
        checkpoint(archive.select("file_name").distinct()),
        keys=[],
        order=["file_name"],
        functions={"place": ordered.position(), "files": ordered.group_sum(F.lit(1))},
    )
    run_no = F.ceil(F.col("place") * runs / F.col("files"))
    name_ranges = (
        ranked_files.groupBy(run_no)
        .agg(F.min("file_name"), F.max("file_name"))
        .collect()
    )

    folder = new_scratch_path(spark, "incremental-load")
    loader = FileLoader(spark, folder)
    for _, first_file, last_file in sorted(name_ranges):
        new_lines = archive.filter(F.col("file_name").between(first_file, last_file))
        deliveries.restore_files(new_lines, f"{folder}/inbox")
        loader.load_new_files(f"{folder}/inbox")
    return loader.ledger()
