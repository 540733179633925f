"""Read and write claims as CSV with a header row, for export to databases and dashboards.

Use this module for files known to be well-formed. External files, which may contain malformed
lines, are handled by :mod:`rxsieve.sources.deliveries`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.csv_fields import FIELD_SCHEMA, QUOTE_OPTIONS, cast_field
from rxsieve.schema import CLAIM_COLUMNS, require_columns
from rxsieve.sources.long_csv import split_long_files
from rxsieve.sources.tables import read_claims, create_overwrite_writer
from rxsieve.workspace import new_scratch_path

# Splitting a file across tasks requires a second scan, so output files are kept near 200 MB.
ROWS_PER_FILE = 1_000_000
WHOLE_FILE_BYTES_SETTING = "spark.rxsieve.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 256 * 1024 * 1024


def conform_claims(raw_df: DataFrame) -> DataFrame:
    """Cast the claim columns from strings to dates, integers and decimals; codes remain strings.

    Empty and unparseable values become null, and no rows are dropped. Other columns pass through.
    Raises ``ValueError`` if a claim column is missing.
    """
    require_columns(raw_df)
    return raw_df.withColumns(
        {name: cast_field(F.col(name), name) for name in CLAIM_COLUMNS}
    )


def write_claims_csv(
    claims: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write UTF-8 CSV files with headers and ISO dates to ``path``, overwriting any prior export.

    Leading and trailing whitespace is preserved. Nulls and empty strings both become empty fields.
    """
    writer = create_overwrite_writer(require_columns(claims), path)
    writer.options(maxRecordsPerFile=rows_per_file, **QUOTE_OPTIONS).csv(
        path,
        header=True,
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_fields(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read CSV fields as strings, failing on a mismatched header or a malformed record."""
    reader = spark.read.options(multiLine=line_breaks, **QUOTE_OPTIONS)
    df = reader.csv(
        path, schema=FIELD_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
    max_file_bytes = int(
        spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    return split_long_files(spark, path, df, max_file_bytes) if line_breaks else df


def read_claims_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files with headers and cast them to the claim schema.

    Large files are read in parallel. With ``line_breaks``, files larger than
    ``spark.rxsieve.wholeFileBytes`` are first scanned for multiline records. Disable it for files
    with one claim per line to skip that scan.
    """
    return conform_claims(read_csv_fields(spark, path, line_breaks))


def export_claims_csv(claims: DataFrame, path: str) -> DataFrame:
    """Write the claims as CSV and read them back as a downstream consumer would see them."""
    write_claims_csv(claims, path)
    return read_claims_csv(claims.sparkSession, path)


def run_write_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims as CSV and return the written fields as raw strings."""
    path = new_scratch_path(spark, "claims-csv")
    write_claims_csv(read_claims(spark, data_dir), path)
    return read_csv_fields(spark, path)


def run_export_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims as CSV and read them back."""
    return export_claims_csv(
        read_claims(spark, data_dir), new_scratch_path(spark, "claims-csv")
    )
