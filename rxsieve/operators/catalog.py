"""Validate claims against the drug catalog and use it to repair malformed NDCs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.rules import invalid_ndc
from rxsieve.functions.text import normalize_text, explode_matching_names
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import NDC_DIGITS
from rxsieve.sources.tables import read_claims, read_table


def catalog_mismatches(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per catalog mismatch (``problem``) for each claim with a well-formed NDC.

    A mismatch is an unknown NDC, a different drug name or tier, or a price outside the cost band.
    For price mismatches, ``band_gap`` is the distance to the band.
    """
    catalog_lookup = catalog.select(
        "ndc_code",
        F.col("drug_name").alias("listed_name"),
        F.col("drug_tier").alias("listed_tier"),
        "low_cost",
        "high_cost",
    )
    paid = F.col("paid_amount")
    mismatch_conditions = {
        "UNKNOWN_NDC": F.isnull("listed_name"),
        "NAME_DIFFERS": F.col("drug_name") != F.col("listed_name"),
        "TIER_DIFFERS": F.col("drug_tier") != F.col("listed_tier"),
        "BELOW_BAND": paid < F.col("low_cost"),
        "ABOVE_BAND": paid > F.col("high_cost"),
    }
    problem = F.col("problem")
    band_gap = F.when(problem == "BELOW_BAND", F.col("low_cost") - paid).when(
        problem == "ABOVE_BAND", paid - F.col("high_cost")
    )
    return (
        lookup_join(claims.filter(~invalid_ndc()), catalog_lookup, ["ndc_code"])
        .withColumn("problem", explode_matching_names(mismatch_conditions))
        .select("claim_id", "ndc_code", paid, problem, band_gap.alias("band_gap"))
    )


def ndc_repair(claims: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Suggest a catalog NDC and a ``repair_basis`` for each claim with a malformed NDC.

    DIGITS: the digits match a catalog NDC, possibly after restoring a dropped leading zero.
    NAME: exactly one catalog drug matches the claim's drug name.
    NEAREST: several match by name, and exactly one has the smallest NDC edit distance, which is at
    most ``max_edits``.
    NONE: there is no confident match.
    """
    invalid_claims = claims.filter(invalid_ndc()).select(
        "claim_id", "drug_name", "ndc_code"
    )
    return with_ndc_repair(invalid_claims, catalog, max_edits)


def with_ndc_repair(
    claims: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add ``repaired_ndc`` and ``repair_basis`` as in :func:`ndc_repair`; null for valid NDCs."""
    ndc = F.col("ndc_code")
    digits = F.regexp_replace(ndc, "[^0-9]", "")
    zero_padded = F.when(
        F.length(digits) == NDC_DIGITS - 1, F.concat(F.lit("0"), digits)
    )
    keyed_claims = claims.withColumns(
        {
            "digits": F.coalesce(zero_padded, digits),
            "name": normalize_text(F.col("drug_name")),
        }
    )
    ndc_lookup = catalog.select(ndc.alias("digits"), ndc.alias("listed_code"))
    name_lookup = catalog.groupBy(normalize_text(F.col("drug_name")).alias("name")).agg(
        F.collect_list(ndc).alias("namesakes")
    )
    joined = lookup_join(
        lookup_join(keyed_claims, ndc_lookup, ["digits"]), name_lookup, ["name"]
    )

    edit_distances = F.transform(
        "namesakes",
        lambda candidate_ndc: F.struct(
            F.levenshtein(ndc, candidate_ndc, max_edits).alias("edits"),
            candidate_ndc.alias("code"),
        ),
    )
    fuzzy_matches = F.sort_array(
        F.filter(edit_distances, lambda candidate: candidate["edits"] >= 0)
    )
    best_match = F.get("within_reach", 0)
    second_match = F.get("within_reach", 1)
    repairs_by_basis = {
        "DIGITS": F.col("listed_code"),
        "NAME": F.when(F.size("namesakes") == 1, F.get("namesakes", 0)),
        "NEAREST": F.when(
            ~best_match["edits"].eqNullSafe(second_match["edits"]), best_match["code"]
        ),
    }
    basis_exprs = [
        F.when(repair.isNotNull(), basis) for basis, repair in repairs_by_basis.items()
    ]
    needs_fuzzy_match = F.isnull("listed_code") & (F.size("namesakes") > 1)
    return joined.withColumn(
        "within_reach", F.when(needs_fuzzy_match, fuzzy_matches)
    ).select(
        *claims.columns,
        F.when(invalid_ndc(), F.coalesce(*repairs_by_basis.values())).alias(
            "repaired_ndc"
        ),
        F.when(invalid_ndc(), F.coalesce(*basis_exprs, F.lit("NONE"))).alias(
            "repair_basis"
        ),
    )


def run_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between claims and the drug catalog."""
    catalog = read_table(spark, data_dir, "drug_catalog")
    return catalog_mismatches(read_claims(spark, data_dir), catalog)


def run_ndc_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog NDC for each malformed NDC."""
    return ndc_repair(
        read_claims(spark, data_dir), read_table(spark, data_dir, "drug_catalog")
    )
