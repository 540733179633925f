"""Read large CSV files in parallel, even when fields contain line breaks.

Spark reads a multiline CSV file in one task, since a line may fall inside a quoted field. Most
lines are complete records, however, and are parsed without a shuffle. Only the remaining lines,
the *fragments*, are numbered, shuffled and merged into records by counting quotes. A file is split
only if its header and every merged record are valid, so a wrong guess costs time but loses no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsieve.functions.csv_fields import FIELD_SCHEMA, QUOTE_OPTIONS
from rxsieve.scaling import ordered
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import CLAIM_COLUMNS
from rxsieve.workspace import checkpoint

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(CLAIM_COLUMNS) - 1}}}\r?\z"
_HEADER = (
    r"(?i)\A" + ",".join(f'(?:{name}|"{name}")' for name in CLAIM_COLUMNS) + r"\r?\z"
)
_BLANK = ("", "\r")


def split_long_files(
    spark: SparkSession, path: str, multiline_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Return the rows of ``multiline_df``, splitting files over ``max_bytes`` across tasks.

    ``multiline_df`` reads each file at ``path`` in one task. A file that fails validation falls
    back to that reader, which parses it or reports the error. Records may end in LF or CRLF.
    """
    url = F.col("_metadata.file_path")
    is_large = F.col("_metadata.file_size") > max_bytes
    raw_df = spark.read.text(path, lineSep="\n").filter(is_large)
    if raw_df.isEmpty():
        return multiline_df

    partition_columns = raw_df.columns[1:]
    lines = raw_df.select(
        F.struct(url.alias("_url"), *partition_columns).alias("file"), "value"
    )
    block_stats_df = checkpoint(_summarize_blocks(lines))
    merged_df = checkpoint(_merge_fragments(_number_fragments(block_stats_df)))
    value = F.col("value")
    is_first_line = F.col("line_no") == 1
    valid_header_files_df = merged_df.filter(
        is_first_line & value.rlike(_HEADER)
    ).select("file._url")
    invalid_files_df = merged_df.filter(~F.col("sound")).select("file._url")
    fallback_files_df = (
        block_stats_df.select("file._url")
        .subtract(valid_header_files_df)
        .union(invalid_files_df)
        .distinct()
    )
    # Safe to collect: at most one URL per ``max_bytes`` bytes of input.
    fallback_urls = [file_url for (file_url,) in fallback_files_df.collect()]

    merged_records_df = merged_df.filter(~is_first_line & ~value.isin(*_BLANK)).select(
        "file", "value"
    )
    records_df = (
        lines.filter(_is_complete_record(value))
        .union(merged_records_df)
        .filter(~F.col("file._url").isin(fallback_urls))
    )
    lf_value = F.replace(F.left(value, F.length(value) - 1), F.lit("\r\n"), F.lit("\n"))
    # Prepend a dummy field, since the parser may strip a BOM from the start of a record.
    padded = F.concat(
        F.lit(","), F.when(value.endswith("\r"), lf_value).otherwise(value)
    )
    fields = F.from_csv(
        padded, f"_lead STRING, {FIELD_SCHEMA}", {**QUOTE_OPTIONS, "lineSep": "\n"}
    )
    parsed_df = records_df.select(F.inline(F.array(fields)), "file.*").drop(
        "_lead", "_url"
    )
    return multiline_df.filter(~is_large | url.isin(fallback_urls)).unionByName(
        parsed_df
    )


def _is_complete_record(line: Column) -> Column:
    return line.rlike(_RECORD) & ~line.rlike(_HEADER)


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """For each file block, return one row per fragment and one row counting complete records."""
    indexed_df = lines.withColumns(
        {
            "block_start": F.col("_metadata.file_block_start"),
            "place": F.monotonically_increasing_id(),
        }
    )
    fragment = F.when(
        ~_is_complete_record(F.col("value")), F.struct("place", "value")
    ).alias("piece")
    return indexed_df.groupBy("file", "block_start", fragment).agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )


def _number_fragments(block_stats_df: DataFrame) -> DataFrame:
    """Return each fragment with its ``line_no`` within its file."""
    file_window = Window.partitionBy("file").orderBy("block_start")
    offset = (
        F.sum("lines").over(file_window) - F.col("lines") + 1 - F.col("first_place")
    )
    offsets_df = checkpoint(
        block_stats_df.groupBy("file", "block_start")
        .agg(F.sum("lines").alias("lines"), F.min("first_place").alias("first_place"))
        .select("file", "block_start", offset.alias("shift"))
    )
    fragments_df = lookup_join(
        block_stats_df.filter(F.isnotnull("piece")), offsets_df, ["file", "block_start"]
    )
    line_no = F.col("piece.place") + F.col("shift")
    return fragments_df.select("file", line_no.alias("line_no"), "piece.value")


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into records that span from one line with an odd quote count to the next.

    Lines outside such a span become single-line records. A record is valid (``sound``) if it is
    blank or well formed, and none of its lines was mistaken for a complete record.
    """
    line_no = F.col("line_no")
    value = F.col("value")
    quote_toggles = F.col("turns")
    quote_parity = F.regexp_count(value, F.lit('"')) % 2
    window_aggs = {"turns": ordered.running_sum(quote_parity)}
    toggles_df = ordered.with_group_windows(
        fragments_df, ["file"], ["line_no"], window_aggs
    )
    is_single_line = (quote_parity == 0) & (quote_toggles % 2 == 0)
    record_no = (
        F.when(is_single_line, -line_no)
        .otherwise(quote_toggles + quote_toggles % 2)
        .alias("record_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(line_no, value)))["value"]
    records_df = toggles_df.groupBy("file", record_no).agg(
        F.min(line_no).alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("value"),
        (F.max(line_no) - F.min(line_no) + 1 == F.count("*")).alias("gapless"),
    )
    is_valid = F.col("gapless") & (value.rlike(_RECORD) | value.isin(*_BLANK))
    return records_df.select("file", line_no, value, is_valid.alias("sound"))
