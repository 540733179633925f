"""Jobs that test data quality controls by injecting known defects into claims."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.operators import defects
from rxsieve.operators.findings import flag_counts
from rxsieve.schema import DEFECTS
from rxsieve.session import execute_concurrently
from rxsieve.sources.claims_csv import write_claims_csv
from rxsieve.sources.tables import read_claims, create_values_df, write_table
from rxsieve.workspace import checkpoint, new_scratch_path, materialize_result

log = logging.getLogger(__name__)


def plant_labelled_defects(
    claims: DataFrame,
    output: str,
    rate: float = defects.DEFAULT_RATE,
    weights: Mapping[str, float] | None = None,
    seed: int = defects.DEFAULT_SEED,
) -> DataFrame:
    """Inject defects into ``rate`` of the clean claims, and write and return the labelled test set.

    The claims are written to ``output/csv``. ``output/label_counts`` holds the row count per label,
    plus the total count, flagged count and flagged percentage, which are also logged. ``claims`` is
    scanned twice for its ids and once in full.
    """
    spark = claims.sparkSession
    test_set = materialize_result(
        spark,
        lambda: defects.generate_labelled_defects(
            defects.clean_claims(claims), rate, weights, seed
        ),
    )
    _, label_counts = execute_concurrently(
        spark,
        [
            partial(write_claims_csv, test_set, f"{output}/csv"),
            partial(write_table, flag_counts(test_set), f"{output}/label_counts"),
        ],
    )
    totals = label_counts.select("records", "flagged_records", "flagged_pct").first()
    log.info(
        "Wrote %s claims, %s of them (%s%%) with a defect", *(totals or (0, 0, 0.0))
    )
    return test_set


def planted_defect_recall(
    claims: DataFrame,
    missed_path: str,
    rate: float = defects.DEFAULT_RATE,
    weights: Mapping[str, float] | None = None,
    seed: int = defects.DEFAULT_SEED,
) -> DataFrame:
    """Count the injected defects of each type that the corresponding rule detects.

    False negatives are written to ``missed_path``.
    """
    with_sample_flag = defects.mark_exact_sample(
        defects.clean_claims(claims), rate, seed
    )
    assigned = defects.assign_defects(
        with_sample_flag.filter("selected"), weights, seed
    )
    corrupted = checkpoint(defects.inject_defects(assigned, seed))
    write_table(
        corrupted.filter(~defects.is_defect_detected()).select(*claims.columns),
        missed_path,
    )
    return (
        corrupted.select("defect", defects.is_defect_detected().alias("caught"))
        .unionByName(
            create_values_df(claims.sparkSession, "defect", DEFECTS),
            allowMissingColumns=True,
        )
        .groupBy("defect")
        .agg(
            F.count("caught").alias("planted"),
            F.count_if("caught").alias("caught"),
            F.count_if(~F.col("caught")).alias("missed"),
        )
    )


def run_plant_labelled_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a labelled test set from the clean claims and write it as CSV."""
    return plant_labelled_defects(
        read_claims(spark, data_dir), new_scratch_path(spark, "test-set")
    )


def run_planted_defect_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects and count how many the rules detect."""
    return planted_defect_recall(
        read_claims(spark, data_dir), new_scratch_path(spark, "missed-defects")
    )
