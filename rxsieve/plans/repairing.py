"""Repair quarantined claims from reference data and release those that pass validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions import rules
from rxsieve.functions.text import concat_matching_names
from rxsieve.operators.catalog import with_ndc_repair
from rxsieve.operators.entitlements import with_covering_auth
from rxsieve.operators.fill_history import impute_prescribers
from rxsieve.plans.stored_results import store_results
from rxsieve.scaling.joins import salted_join
from rxsieve.schema import CLAIM_COLUMNS, FILL_KEY
from rxsieve.sources.tables import read_claims, read_table
from rxsieve.workspace import new_scratch_path, materialize_result, scratch_table

REPAIRED_COLUMNS = ("ndc_code", "prescriber_npi", "prior_auth_flag")

_IDENTIFYING_COLUMNS = ("claim_id", "member_id", "dispensing_date")


def repair_claims(claims: DataFrame, catalog: DataFrame, auths: DataFrame) -> DataFrame:
    """Return the claims that violate a rule, with three repairs applied in sequence.

    A malformed NDC is replaced by its unambiguous catalog match. A missing prescriber is imputed
    from the member's latest fill of the drug. An off-formulary payment is flagged as authorized if
    a prior authorization covers it. Each repair uses the output of the previous one. All other
    columns, including the data quality label, are unchanged.

    Adds ``broken_before`` and ``broken_after``, plus the structs ``before`` and ``basis`` with each
    repaired column's original value and reason for change.
    """
    violated_rules = concat_matching_names(rules.broken_rules())
    quarantined = claims.filter(rules.violates_any_rule()).select(
        *CLAIM_COLUMNS,
        violated_rules.alias("broken_before"),
        F.struct(*REPAIRED_COLUMNS).alias("before")
    )
    ndc_repaired = with_ndc_repair(quarantined, catalog)
    ndc_repaired = scratch_table(
        ndc_repaired.withColumn("ndc_code", F.coalesce("repaired_ndc", "ndc_code"))
    )

    accepted = claims.filter(~rules.violates_any_rule())
    imputed = impute_prescribers(
        accepted.unionByName(ndc_repaired, allowMissingColumns=True)
    )
    npi = F.coalesce(
        F.when(rules.missing_npi(), F.col("borrowed_npi")), "prescriber_npi"
    )
    npi_repaired = salted_join(
        ndc_repaired, imputed.select(*FILL_KEY, "borrowed_npi"), FILL_KEY
    )
    npi_repaired = scratch_table(npi_repaired.withColumn("prescriber_npi", npi))

    is_covered = rules.formulary_conflict() & F.isnotnull("auth_id")
    repair_reasons = F.struct(
        F.col("repair_basis").alias("ndc_code"),
        F.lit("LATEST_FILL").alias("prescriber_npi"),
        F.concat(F.lit("AUTHORIZATION "), "auth_id").alias("prior_auth_flag"),
    )
    return (
        with_covering_auth(npi_repaired, auths)
        .withColumn(
            "prior_auth_flag",
            F.when(is_covered, "Y").otherwise(F.col("prior_auth_flag")),
        )
        .select(
            *quarantined.columns,
            repair_reasons.alias("basis"),
            violated_rules.alias("broken_after")
        )
    )


def _build_change_log(mended: DataFrame) -> DataFrame:
    changes = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
            F.col("basis")[name].alias("basis"),
        )
        for name in REPAIRED_COLUMNS
    ]
    unpivoted = mended.select(*_IDENTIFYING_COLUMNS, F.inline(F.array(*changes)))
    return unpivoted.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def repair_quarantined_claims(
    claims: DataFrame, catalog: DataFrame, auths: DataFrame, output: str
) -> DataFrame:
    """Repair and revalidate the quarantined claims, and return each marked RELEASED or HELD.

    Overwrites three tables under ``output``: ``published`` (accepted and released claims), ``held``
    (the remaining claims with their ``broken_rules``) and ``changes`` (every changed value).
    """
    repaired = materialize_result(
        claims.sparkSession, lambda: repair_claims(claims, catalog, auths)
    )
    accepted = claims.filter(~rules.violates_any_rule()).select(*CLAIM_COLUMNS)
    is_valid = F.col("broken_after") == ""
    remaining_violations = F.col("broken_after").alias("broken_rules")
    tables = {
        "published": lambda df: accepted.union(
            df.filter(is_valid).select(*CLAIM_COLUMNS)
        ),
        "held": lambda df: df.filter(~is_valid).select(
            *CLAIM_COLUMNS, remaining_violations
        ),
        "changes": _build_change_log,
    }
    store_results(repaired, tables, output)
    destination = F.when(is_valid, "RELEASED").otherwise("HELD").alias("destination")
    return repaired.select(
        *_IDENTIFYING_COLUMNS,
        *REPAIRED_COLUMNS,
        "broken_before",
        "broken_after",
        destination
    )


def run_repair_quarantined_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the claims that violate a rule and release those that pass revalidation."""
    reference_tables = (
        read_table(spark, data_dir, name) for name in ("drug_catalog", "prior_auths")
    )
    output = new_scratch_path(spark, "repairs")
    return repair_quarantined_claims(
        read_claims(spark, data_dir), *reference_tables, output
    )
