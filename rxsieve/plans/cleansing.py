"""Cleansing jobs that publish valid claims and write rejected ones separately with the reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.rules import violates_any_rule
from rxsieve.operators.duplicates import mark_duplicates
from rxsieve.operators.violations import with_broken_rules
from rxsieve.plans.stored_results import store_results
from rxsieve.session import session_settings
from rxsieve.sources.tables import read_claims, write_table
from rxsieve.workspace import new_scratch_path

# Allow more concurrent writers than output partitions, or each task sorts its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def quarantine_split(claims: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/accepted`` and ``output/quarantined`` and return each claim's destination.

    A claim that violates any of the five defect rules is quarantined with the violated rule names.
    """
    destinations = {
        "accepted": lambda df: df.filter(~violates_any_rule()),
        "quarantined": lambda df: with_broken_rules(df.filter(violates_any_rule())),
    }
    results = store_results(claims, destinations, output)
    output_cols = ["claim_id", "member_id", "dispensing_date", "paid_amount"]
    quarantined = results["quarantined"].select(
        *output_cols,
        "broken_rules",
        "broken_count",
        F.lit("QUARANTINED").alias("destination")
    )
    accepted = results["accepted"].select(
        *output_cols, F.lit(""), F.lit(0), F.lit("ACCEPTED")
    )
    return quarantined.union(accepted)


def deduplicate_claims(claims: DataFrame, output: str) -> DataFrame:
    """Deduplicate claims by fill, and return the retained claims with the fill's ``occurrences``.

    Overwrites both ``output/outcome=kept`` and ``output/outcome=removed`` in a single pass.
    Each removed duplicate references the retained claim in ``kept_claim_id``.
    """
    outcome = F.when(F.col("is_duplicate"), "removed").otherwise("kept")
    with_outcome = (
        mark_duplicates(claims).withColumn("outcome", outcome).drop("is_duplicate")
    )
    with session_settings(claims.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        written_claims = write_table(with_outcome, output, partition_by="outcome")
    return written_claims.filter(F.col("outcome") == "kept").select(
        *claims.columns, "occurrences"
    )


def run_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the claims into accepted and quarantined tables using the defect rules."""
    return quarantine_split(
        read_claims(spark, data_dir), new_scratch_path(spark, "quarantine-split")
    )


def run_deduplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claims by fill and write the duplicates separately."""
    return deduplicate_claims(
        read_claims(spark, data_dir), new_scratch_path(spark, "deduplicated")
    )
