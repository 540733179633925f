"""Ingest delivered CSV files, which hold one claim per line and may contain malformed lines.

An inbox contains plain files or segmented files (``file_name=NAME/segment=N/``).
:func:`restore_files` writes the segmented layout so that a large file is spread across tasks.

Reading returns *classified lines*: file_name, line_no, line_text and a ``verdict``, which is
``HEADER``, ``CLAIM``, ``EMPTY``, or the reason the line was quarantined.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions.csv_fields import HEADER, line_parse_error, split_line
from rxsieve.functions.hashing import digest
from rxsieve.functions.numbers import integer_divide
from rxsieve.scaling.joins import lookup_join
from rxsieve.session import session_settings
from rxsieve.sources.claims_csv import conform_claims
from rxsieve.sources.filesystem import (
    absolute_path,
    is_hidden,
    literal_path,
    mount_visible_paths,
    walk_files,
)
from rxsieve.sources.tables import read_table
from rxsieve.workspace import checkpoint, new_scratch_path, scratch_table

LINES_PER_SEGMENT = 100_000

# The block offsets table takes about 100 bytes per block of up to 128 MB. Broadcasting it at this
# multiple of the usual size limit is still far cheaper than shuffling the lines.
_BLOCK_ALLOWANCE = 8

# Marker and staging files from Spark, Hadoop and their committers, plus in-progress uploads.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(committed|started)_\w+|\.spark-staging-.*"
    r"|\..*\.crc|.*\._COPYING_"
)
# List files on the driver. By default, Spark launches one listing task per path above 32 paths.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"
}

_SEGMENT_PATH_PATTERN = r"\Afile_name=([^/]*)/segment=([0-9]+)/[^/]+\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def restore_files(
    archive_df: DataFrame, inbox: str, lines_per_segment: int = LINES_PER_SEGMENT
) -> None:
    """Append the files in a line archive (file_name, line_no, line_text) to ``inbox``."""
    line_no = F.col("line_no")
    text = F.col("line_text")
    segment = integer_divide(line_no - 1, F.lit(lines_per_segment))
    segment_window = Window.partitionBy("file_name", "segment").orderBy(line_no)
    # Replace a missing first line with an empty one, so the next is not mistaken for the header.
    # The reader strips one BOM per segment and one carriage return per line, so double them.
    segment_prefix = F.when((F.col("segment") == 0) & (line_no > 1), "\n").when(
        text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    escaped_text = F.concat_ws(
        "",
        F.when(F.col("opens_segment"), segment_prefix),
        text,
        F.when(text.endswith("\r"), "\r"),
    )
    (
        archive_df.withColumn("segment", segment)
        .withColumn("opens_segment", F.row_number().over(segment_window) == 1)
        .sortWithinPartitions("file_name", "segment", "line_no")
        .select("file_name", "segment", escaped_text)
        .write.partitionBy("file_name", "segment")
        .mode("append")
        .option("maxRecordsPerFile", 0)
        .text(inbox, lineSep="\n")
    )


def restore_inbox(spark: SparkSession, data_dir: str) -> str:
    """Restore the line archive in ``data_dir`` to files in a new inbox and return its path."""
    inbox = new_scratch_path(spark, "inbox")
    restore_files(read_table(spark, data_dir, "claim_file_lines"), inbox)
    return inbox


def inbox_paths(spark: SparkSession, inbox: str) -> list[str]:
    """Return the relative path of every file or segment in ``inbox``, even if hidden or empty.

    Only writer artifacts such as ``_SUCCESS`` are excluded.
    """
    return sorted(walk_files(spark, inbox, _MARKER_FILE_PATTERN.fullmatch))


def list_files(
    spark: SparkSession, inbox: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Return the file_name and path for each of ``paths`` (default: all :func:`inbox_paths`)."""
    paths = inbox_paths(spark, inbox) if paths is None else paths
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    file_name, _ = _file_and_segment(F.col("path"))
    return paths_df.select(file_name, "path")


def read_files(
    spark: SparkSession, inbox: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read and classify the lines in ``paths`` (default: all :func:`inbox_paths`).

    Spark reads the blocks of a large file in parallel. Lines are staged once with their position
    in the block, then per-block line counts are used to derive line numbers within each file.
    """
    paths = inbox_paths(spark, inbox) if paths is None else paths
    hidden = list(filter(is_hidden, paths))
    mount_urls, options = mount_visible_paths(
        spark, [f"{inbox}/{path}" for path in hidden]
    )
    visible = [literal_path(f"{inbox}/{path}") for path in paths if not is_hidden(path)]
    with session_settings(spark, _DRIVER_LISTING_SETTINGS):
        raw_df = spark.read.options(**options).text(visible + mount_urls, lineSep="\n")
    value = F.col("value")
    text = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    indexed_df = raw_df.select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("place"),
        text.alias("line_text"),
    )
    staged_df = scratch_table(
        indexed_df.withColumns(
            {
                "block": digest("url", "block_start"),
                "is_header": F.col("line_text") == HEADER,
                "fault": line_parse_error(F.col("line_text")),
            }
        )
    )
    mounts = pa.table(
        {
            "url": pa.array(mount_urls, pa.string()),
            "path": pa.array(hidden, pa.string()),
        }
    )
    mounts = spark.createDataFrame(mounts)
    offsets_df = checkpoint(
        _compute_block_offsets(staged_df, absolute_path(spark, inbox), mounts)
    )
    lines = lookup_join(
        staged_df,
        offsets_df,
        ["block"],
        "inner",
        allowance=_BLOCK_ALLOWANCE,
        reused=True,
    )
    return _classify_lines(lines.withColumn("line_no", F.col("place") + F.col("shift")))


def _compute_block_offsets(
    staged_df: DataFrame, inbox_path: str, mounts: DataFrame
) -> DataFrame:
    """Return each block's file name, invalid-header flag and offset (``line_no - place``)."""
    decoded_url = F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B")))
    full_path = F.regexp_replace(decoded_url, r"\A[\w+.-]+:(//[^/]*)?", "")
    relative_path = F.coalesce("path", F.substr(full_path, F.lit(len(inbox_path) + 2)))
    blocks_df = (
        staged_df.groupBy("block", "url", "block_start")
        .agg(
            F.count("*").alias("lines"),
            F.min("place").alias("first_place"),
            F.min_by("is_header", "place").alias("opens_with_header"),
        )
        .join(mounts, "url", "left")
        .select("*", *_file_and_segment(relative_path))
    )
    file_window = Window.partitionBy("file_name").orderBy(
        "segment", "url", "block_start"
    )
    is_header = F.col("opens_with_header") & (F.col("segment") == 0)
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    return blocks_df.select(
        "block",
        "file_name",
        (~F.first(is_header).over(file_window)).alias("refused"),
        (lines_before + 1 - F.col("first_place")).alias("shift"),
    )


def _file_and_segment(relative_path: Column) -> tuple[Column, Column]:
    """Parse the file name and segment. A plain file uses its relative path and segment 0."""
    partition_value = F.regexp_extract(relative_path, _SEGMENT_PATH_PATTERN, 1)
    decoded_name = F.url_decode(F.replace(partition_value, F.lit("+"), F.lit("%2B")))
    file_name = (
        F.when(~relative_path.rlike(_SEGMENT_PATH_PATTERN), relative_path)
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(decoded_name)
    )
    segment = F.zeroifnull(
        F.regexp_extract(relative_path, _SEGMENT_PATH_PATTERN, 2).try_cast("long")
    )
    return file_name.alias("file_name"), segment.alias("segment")


def classify_archive_lines(archive_df: DataFrame) -> DataFrame:
    """Classify the lines of a line archive without restoring it to files."""
    is_header = (F.col("line_no") == 1) & (F.col("line_text") == HEADER)
    files_df = archive_df.groupBy("file_name").agg(
        F.bool_and(~is_header).alias("refused")
    )
    lines = lookup_join(
        archive_df, checkpoint(files_df.filter("refused")), ["file_name"]
    )
    return _classify_lines(
        lines.withColumn("fault", line_parse_error(F.col("line_text")))
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    verdict = (
        F.when(F.col("line_text") == "", "EMPTY")
        .when(F.col("refused"), "REFUSED_FILE")
        .when(F.col("line_no") == 1, "HEADER")
        .otherwise(F.coalesce("fault", F.lit("CLAIM")))
    )
    return lines.select("file_name", "line_no", "line_text", verdict.alias("verdict"))


def is_quarantined() -> Column:
    """Return a predicate for non-empty lines that are neither a valid header nor a claim."""
    return ~F.col("verdict").isin("HEADER", "CLAIM", "EMPTY")


def extract_claim_fields(lines: DataFrame) -> DataFrame:
    """Return the file_name and the 22 raw string fields of each line classified as a claim."""
    claims_df = lines.filter(F.col("verdict") == "CLAIM")
    parsed_df = claims_df.select(
        "file_name", split_line(F.col("line_text")).alias("fields")
    )
    return parsed_df.select("file_name", "fields.*")


def typed_claims(lines: DataFrame) -> DataFrame:
    """Parse the classified lines into typed claims, each with its file_name."""
    return conform_claims(extract_claim_fields(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the quarantined lines with their ``reason``."""
    return lines.filter(is_quarantined()).withColumnRenamed("verdict", "reason")


def summarize_file_outcomes(
    lines: DataFrame, files_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the acceptance status, line counts and ``extra_aggs`` for each file in ``files_df``.

    An empty file has no header, so it is not accepted.
    """
    outcomes_df = lines.groupBy("file_name").agg(
        F.bool_or(F.col("verdict") == "HEADER").alias("accepted"),
        F.count_if(F.col("verdict") == "CLAIM").alias("loaded_rows"),
        F.count_if(is_quarantined()).alias("quarantined_lines"),
        *extra_aggs,
    )
    summary_df = (
        files_df.select("file_name").distinct().join(outcomes_df, "file_name", "left")
    )
    return summary_df.fillna(
        {"accepted": False, "loaded_rows": 0, "quarantined_lines": 0}
    )


def run_conform_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed claims directly from the line archive, without restoring it to files."""
    return typed_claims(
        classify_archive_lines(read_table(spark, data_dir, "claim_file_lines"))
    )
