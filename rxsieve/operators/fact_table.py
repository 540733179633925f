"""Reporting model: the claims fact table with an error indicator, and a date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.dates import calendar_attributes
from rxsieve.functions.rules import is_flagged
from rxsieve.scaling.joins import lookup_join
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint


def with_is_error(claims: DataFrame) -> DataFrame:
    """Add ``is_error``: 0 for claims labelled clean and 1 for all others."""
    return claims.withColumn("is_error", is_flagged().cast("int"))


def date_table(claims: DataFrame) -> DataFrame:
    """Build a date dimension with every ``calendar_date`` in the dispensing date range."""
    date_range = claims.agg(
        F.sequence(F.min("dispensing_date"), F.max("dispensing_date")).alias("days")
    )
    days = date_range.select(F.explode("days").alias("calendar_date"))
    return days.withColumns(calendar_attributes("calendar_date"))


def with_calendar(claims: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Join calendar attributes on the dispensing date, keeping claims with a null date.

    ``dates`` may be any table with one row per ``calendar_date``, such as a fiscal calendar.
    """
    if dates is None:
        dates = checkpoint(date_table(claims))
    date_lookup = dates.withColumnRenamed("calendar_date", "dispensing_date")
    return lookup_join(claims, date_lookup, ["dispensing_date"])


def run_with_is_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the error indicator to each claim."""
    return with_is_error(read_claims(spark, data_dir))


def run_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar attributes for each claim's dispensing date."""
    return with_calendar(read_claims(spark, data_dir))
