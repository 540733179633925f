"""Data profiling: column statistics, conflicting member attributes and cast failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.csv_fields import cast_field
from rxsieve.functions.numbers import from_cents, to_cents
from rxsieve.functions.rules import all_not_null
from rxsieve.functions.text import is_blank
from rxsieve.schema import (
    AMOUNT_COLUMNS,
    CLAIM_COLUMNS,
    DATE_COLUMNS,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
)
from rxsieve.sources.deliveries import extract_claim_fields, classify_archive_lines
from rxsieve.sources.tables import read_claims, read_table, create_values_df

MEMBER_ATTRIBUTES = ("member_dob", "member_state", "plan_type")


def value_counts(
    claims: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``row_count`` of each value in ``columns``, including nulls, in a single scan.

    Strings are stored in ``text``. Dates, counts and amounts are encoded in ``number`` as
    order-preserving integers; :func:`format_value` renders either as a string. ``by`` lists
    additional grouping columns.
    """
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("long")
    stack_args = []
    for column_no, name in enumerate(columns):
        value = (
            (F.col(name), null_number)
            if name in TEXT_COLUMNS
            else (null_text, _encode_as_long(name))
        )
        stack_args += [F.lit(column_no), *value]
    names = F.array(*map(F.lit, columns))
    stacked = F.stack(F.lit(len(columns)), *stack_args).alias(
        "column_no", "text", "number"
    )
    return (
        claims.select(*by, stacked)
        .groupBy(*by, "column_no", "text", "number")
        .agg(F.count("*").alias("row_count"))
        .select(
            *by,
            names[F.col("column_no")].alias("column_name"),
            "text",
            "number",
            "row_count",
        )
    )


def _encode_as_long(name: str) -> Column:
    if name in AMOUNT_COLUMNS:
        return to_cents(name)
    return (F.unix_date(name) if name in DATE_COLUMNS else F.col(name)).cast("long")


def format_value(text: Column, number: Column) -> Column:
    """Format a :func:`value_counts` value as a string, based on the type of its ``column_name``."""
    name = F.col("column_name")
    return (
        F.when(
            name.isin(*DATE_COLUMNS),
            F.date_from_unix_date(number.cast("int")).cast("string"),
        )
        .when(name.isin(*AMOUNT_COLUMNS), from_cents(number).cast("string"))
        .otherwise(F.coalesce(text, number.cast("string")))
    )


def column_profile(claims: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, min, max and mode for each claim column."""
    text = F.col("text")
    number = F.col("number")
    row_count = F.col("row_count")
    has_value = text.isNotNull() | number.isNotNull()
    mode = F.min(
        F.when(has_value, F.struct((-row_count).alias("rarity"), text, number))
    )
    # Ensure every column appears in the output, even when the input is empty.
    all_columns = create_values_df(claims.sparkSession, "column_name", CLAIM_COLUMNS)
    return (
        value_counts(claims)
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum(F.when(~has_value, row_count))).alias("null_count"),
            F.zeroifnull(F.sum(F.when(is_blank(text), row_count))).alias("blank_count"),
            F.count_if(has_value).alias("distinct_count"),
            format_value(F.min(text), F.min(number)).alias("min_value"),
            format_value(F.max(text), F.max(number)).alias("max_value"),
            format_value(mode["text"], mode["number"]).alias("top_value"),
            F.zeroifnull(-mode["rarity"]).alias("top_count"),
        )
    )


def member_attribute_conflicts(claims: DataFrame) -> DataFrame:
    """Find members with conflicting birth dates, states or plans, and the most frequent value."""
    attributes = [
        F.struct(
            F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")
        )
        for name in MEMBER_ATTRIBUTES
    ]
    mode = F.min(F.struct((-F.col("rows")).alias("rarity"), "value"))
    return (
        claims.filter(all_not_null("member_id"))
        .groupBy("member_id", *MEMBER_ATTRIBUTES)
        .count()
        .select("member_id", "count", F.inline(F.array(*attributes)))
        .filter(all_not_null("value"))
        .groupBy("member_id", "attribute", "value")
        .agg(F.sum("count").alias("rows"))
        .groupBy("member_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("rows").alias("filled_rows"),
            mode["value"].alias("majority_value"),
            (-mode["rarity"]).alias("majority_rows"),
        )
        .filter(F.col("value_count") > 1)
    )


def csv_typing_losses(classified_lines: DataFrame) -> DataFrame:
    """Count empty fields, successful casts and failed casts per file and typed column.

    Empty and unparseable fields both load as null. This distinguishes them and includes an example
    of a failed value to report to the data provider.
    """
    fields = extract_claim_fields(classified_lines).select(
        "file_name",
        *TYPED_COLUMNS,
        *(
            cast_field(F.col(name), name).isNull().alias(f"{name}_null")
            for name in TYPED_COLUMNS
        ),
    )
    column_stats = []
    for name in TYPED_COLUMNS:
        raw_value = F.nullif(F.col(name), F.lit(""))
        is_null_after_cast = F.col(f"{name}_null")
        failed_value = F.when(is_null_after_cast, raw_value)
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(raw_value.isNull()).alias("empty_count"),
                F.count_if(~is_null_after_cast).alias("typed_count"),
                F.count(failed_value).alias("lost_count"),
                F.min(failed_value).alias("example_value"),
            )
        )
    per_file = fields.groupBy("file_name").agg(F.array(*column_stats).alias("tallies"))
    return per_file.select("file_name", F.inline("tallies"))


def run_csv_typing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures in the archived files."""
    return csv_typing_losses(
        classify_archive_lines(read_table(spark, data_dir, "claim_file_lines"))
    )


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of every claim column."""
    return column_profile(read_claims(spark, data_dir))


def run_member_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members whose attributes are inconsistent across claims."""
    return member_attribute_conflicts(read_claims(spark, data_dir))
