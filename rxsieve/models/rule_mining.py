"""Mine validation rules from the claims that are labelled clean.

Even clean claims contain noise, so a rule is suggested if at most a ``tolerance`` fraction fail it.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.rules import is_flagged
from rxsieve.models.dependencies import (
    count_dependency_violations,
    find_candidate_dependencies,
)
from rxsieve.models.rule_candidates import (
    CandidateRule,
    CleanProfile,
    format_mask,
    allowlist_condition,
)
from rxsieve.scaling.joins import lookup_join
from rxsieve.schema import TEXT_COLUMNS
from rxsieve.session import execute_concurrently
from rxsieve.sources.tables import read_claims, write_table
from rxsieve.workspace import checkpoint, new_scratch_path

_RULE_SCHEMA = """
    rule_kind STRING, column_name STRING, condition STRING, related_column STRING,
    clean_claims BIGINT, clean_failures BIGINT, flagged_claims BIGINT, flagged_failures BIGINT
"""
_ALLOWLIST_KEYS = ["rule_kind", "column_name"]


def suggested_validation_rules(
    claims: DataFrame,
    tolerance: float = 0.03,
    lists_path: str | None = None,
    inline_bytes: int = 20_000,
) -> DataFrame:
    """Suggest validation rules, each with its failure counts for clean and flagged claims.

    The rule kinds are NOT_NULL, VALUE_LIST, FORMAT, RANGE, ORDER (one column never exceeds
    another), SUM (one amount is the sum of two others), FILLED_WHEN (a column is non-null exactly
    when another has a given value) and DEPENDENCY (``related_column`` determines ``column_name``).
    A rule that flagged claims fail far more often than clean ones is a good addition to the suite.

    An allowlist of values or formats may have any number of ``listed_entries``. They are written,
    with their support, to ``lists_path`` for :func:`allowlist_failures`. Allowlists of up to
    ``inline_bytes``, and all other rules except dependencies, also include a ``condition`` for
    :func:`rule_failures`.
    """
    clean = claims.filter(~is_flagged())
    profile = CleanProfile(claims, tolerance)
    rules, entries, dependencies = execute_concurrently(
        claims.sparkSession,
        [
            lambda: _evaluate_candidates(claims, profile.candidates()),
            profile.list_entries,
            partial(_dependency_rules, clean, profile, tolerance),
        ],
    )
    claim_counts = rules.select("clean_claims", "flagged_claims").first().asDict()
    allowlists = _allowlist_rules(entries, tolerance * claim_counts["clean_claims"])
    allowed_entries = entries.filter("listed").join(
        F.broadcast(allowlists.select(*_ALLOWLIST_KEYS)), _ALLOWLIST_KEYS
    )
    if lists_path is not None:
        allowed_entries = write_table(
            allowed_entries.select(*_ALLOWLIST_KEYS, "entry", *claim_counts), lists_path
        )
    allowlists = _with_conditions(allowlists, allowed_entries, inline_bytes)
    allowlists = allowlists.withColumns(
        {name: F.lit(count) for name, count in claim_counts.items()}
    )
    rules = rules.unionByName(allowlists, allowMissingColumns=True)
    for dependency_rules in dependencies:
        rules = rules.unionByName(dependency_rules, allowMissingColumns=True)
    clean_failure_rate = F.try_divide("clean_failures", "clean_claims")
    return rules.filter(clean_failure_rate <= tolerance).withColumns(
        {
            "clean_failure_rate": clean_failure_rate,
            "flagged_failure_rate": F.try_divide("flagged_failures", "flagged_claims"),
        }
    )


def rule_failures(claims: DataFrame, conditions: Iterable[str]) -> DataFrame:
    """Return one row per claim and failed ``condition``."""
    failure_flags = {
        condition: F.expr(condition).eqNullSafe(False) for condition in conditions
    }
    failed_conditions = F.array_compact(
        F.array(*(F.when(has_failed, sql) for sql, has_failed in failure_flags.items()))
    )
    return claims.select("claim_id", F.explode(failed_conditions).alias("condition"))


def allowlist_failures(claims: DataFrame, allowed_entries: DataFrame) -> DataFrame:
    """Return one row per claim and stored allowlist (``rule_kind``, ``column_name``) it fails."""
    value_by_column = F.create_map(
        *(item for name in TEXT_COLUMNS for item in (F.lit(name), name))
    )
    text = F.col("text")
    entry = F.when(F.col("rule_kind") == "FORMAT", format_mask(text)).otherwise(text)
    claim_entries = (
        claims.select(
            "claim_id", F.explode(value_by_column).alias("column_name", "text")
        )
        .filter(F.isnotnull("text"))
        .join(
            F.broadcast(allowed_entries.select(*_ALLOWLIST_KEYS).distinct()),
            "column_name",
        )
        .select("claim_id", *_ALLOWLIST_KEYS, entry.alias("entry"))
    )
    return lookup_join(
        claim_entries, allowed_entries, [*_ALLOWLIST_KEYS, "entry"], "left_anti"
    )


def _dependency_rules(
    clean: DataFrame, profile: CleanProfile, tolerance: float
) -> list[DataFrame]:
    """Compute exact claim and violation counts for each candidate functional dependency.

    A claim with a unique key value contributes to neither count. A nearly unique key, which would
    appear to determine every column, is therefore tested only on claims with duplicate key values.
    """
    keys = profile.key_columns()
    dependents = profile.varying_columns()
    nearly_unique_keys = list(filter(profile.is_nearly_unique, keys))
    search_inputs = [(clean, [key for key in keys if key not in nearly_unique_keys])]
    search_inputs += [
        (profile.claims_that_share(key), [key]) for key in nearly_unique_keys
    ]
    return [
        count_dependency_violations(df, pairs)
        for df, determinants in search_inputs
        if (
            pairs := find_candidate_dependencies(
                df, determinants, dependents, tolerance
            )
        )
    ]


def _allowlist_rules(entries: DataFrame, max_failures: float) -> DataFrame:
    """Return the allowlists that at most ``max_failures`` clean claims fail.

    A format allowlist is kept only if it covers more distinct values than it has formats.
    """
    is_allowed = F.col("listed")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    generalizes = F.col("listed_values") > F.col("listed_entries")
    return checkpoint(
        entries.groupBy(*_ALLOWLIST_KEYS)
        .agg(
            sum_if(F.col("clean_claims"), ~is_allowed).alias("clean_failures"),
            sum_if(F.col("flagged_claims"), ~is_allowed).alias("flagged_failures"),
            F.count_if(is_allowed).alias("listed_entries"),
            sum_if(F.col("clean_values"), is_allowed).alias("listed_values"),
            sum_if(F.octet_length("entry") + 1, is_allowed).alias("listed_bytes"),
        )
        .filter(
            (F.col("listed_entries") > 0) & (F.col("clean_failures") <= max_failures)
        )
        .filter((F.col("rule_kind") == "VALUE_LIST") | generalizes)
        .drop("listed_values")
    )


def _with_conditions(
    allowlists: DataFrame, allowed_entries: DataFrame, inline_bytes: int
) -> DataFrame:
    inline_keys = allowlists.filter(F.col("listed_bytes") <= inline_bytes).select(
        *_ALLOWLIST_KEYS
    )
    inline_entries = (
        allowed_entries.join(F.broadcast(inline_keys), _ALLOWLIST_KEYS)
        .groupBy(*_ALLOWLIST_KEYS)
        .agg(F.collect_list("entry"))
    )
    conditions = [
        F.when(
            (F.col("rule_kind") == kind) & (F.col("column_name") == name),
            allowlist_condition(kind, name, sorted(entries)),
        )
        for kind, name, entries in inline_entries.collect()
    ]
    condition = F.coalesce(*conditions, F.lit(None).cast("string"))
    return allowlists.withColumn("condition", condition).drop("listed_bytes")


def _evaluate_candidates(
    claims: DataFrame, candidates: Sequence[CandidateRule]
) -> DataFrame:
    """Count the clean and flagged claims that fail each candidate rule, in a single scan."""
    failures = F.array(
        *(F.count_if(~F.expr(candidate.condition)) for candidate in candidates)
    )
    aggregated = claims.groupBy(is_flagged()).agg(F.count("*"), failures)
    counts_by_flag = {flagged: counts for flagged, *counts in aggregated.collect()}

    rules = [asdict(candidate) for candidate in candidates]
    for group, flagged in {"clean": False, "flagged": True}.items():
        claim_count, failure_counts = counts_by_flag.get(flagged, (0, [0] * len(rules)))
        for rule, failure_count in zip(rules, failure_counts):
            rule |= {f"{group}_claims": claim_count, f"{group}_failures": failure_count}
    return claims.sparkSession.createDataFrame(
        pa.Table.from_pylist(rules), _RULE_SCHEMA
    )


def run_suggested_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate validation rules from the clean claims."""
    lists_path = new_scratch_path(spark, "value-lists")
    return suggested_validation_rules(
        read_claims(spark, data_dir), lists_path=lists_path
    )
