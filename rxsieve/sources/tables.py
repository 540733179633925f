"""Read and write Parquet tables by path or catalog name."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rxsieve.schema import require_columns
from rxsieve.sources.filesystem import (
    count_entries,
    is_file,
    literal_path,
    qualified_path,
)

_FILE_PREFIX = "part-rxsieve"
_OWNED_FILE_PATTERNS = f"{_FILE_PREFIX}-*,.{_FILE_PREFIX}-*.crc"
# Files that Hadoop and Spark committers leave next to the data, including after interrupted writes.
_COMMIT_FILE_PATTERNS = "_SUCCESS,._SUCCESS.crc,_temporary,__magic*,.spark-staging-*"
_TABLE_OWNERSHIP_MARKER = "Written by rxsieve, and replaced by its next load"
_WRITE_OPTIONS = {
    "mapreduce.output.basename": _FILE_PREFIX,
    # Restartable jobs detect committed tables by _SUCCESS, so override the cluster default.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``: a file or folder ``name.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims table from ``data_dir``."""
    return read_table(spark, data_dir, "claims")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claim messages from ``data_dir``."""
    return read_table(spark, data_dir, "claim_messages")


def scan_claims(spark: SparkSession, table: str) -> DataFrame:
    """Read the claim columns of a catalog table or view; raise ``ValueError`` if any is missing."""
    return require_columns(spark.table(table))


def create_values_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Return one row per value, for reports that list fixed entries even if some have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites only this library's previous output at ``path``.

    Raises ``FileExistsError`` if ``path`` contains anything else, including hidden files, so a
    mistyped path cannot cause data loss.
    """
    spark = rows.sparkSession
    allowed_globs = {"*": f"{{{_OWNED_FILE_PATTERNS},{_COMMIT_FILE_PATTERNS}}}"}
    if partition_by is not None:
        partition_glob = f"{partition_by}=*"
        allowed_globs = {
            "*": f"{{{partition_glob},{_COMMIT_FILE_PATTERNS}}}",
            f"{partition_glob}/*": f"{partition_glob}/{{{_OWNED_FILE_PATTERNS}}}",
        }
    count_matches = partial(count_entries, spark, path)
    if is_file(spark, path) or any(
        count_matches(glob) > count_matches(allowed)
        for glob, allowed in allowed_globs.items()
    ):
        raise FileExistsError(f"{path} holds files that this library did not write")
    writer = rows.write.mode("overwrite").options(**_WRITE_OPTIONS)
    return writer if partition_by is None else writer.partitionBy(partition_by)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    create_overwrite_writer(rows, path, partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def require_table_ownership(spark: SparkSession, table: str) -> None:
    """Raise ``FileExistsError`` if ``table`` is a table or view without our ownership marker."""
    if spark.catalog.tableExists(table):
        existing = spark.catalog.getTable(table)
        if (existing.tableType, existing.description) != (
            "EXTERNAL",
            _TABLE_OWNERSHIP_MARKER,
        ):
            raise FileExistsError(
                f"{table} names a table or view that this library did not make"
            )


def write_named_table(rows: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``rows`` with :func:`write_table` and register the result in the catalog as ``table``.

    The table comment holds an ownership marker, and only tables with that marker are replaced.
    """
    spark = rows.sparkSession
    require_table_ownership(spark, table)
    written_df = write_table(rows, path)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
    location = qualified_path(spark, path)
    return spark.catalog.createTable(
        table, location, "parquet", written_df.schema, _TABLE_OWNERSHIP_MARKER
    )


def register_claims_view(
    spark: SparkSession, data_dir: str, view: str = "rxsieve_claims"
) -> str:
    """Register the claims table in ``data_dir`` as a temporary view and return the view name."""
    read_claims(spark, data_dir).createOrReplaceTempView(view)
    return view


def run_scan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims through a temporary view in the catalog."""
    return scan_claims(spark, register_claims_view(spark, data_dir))
