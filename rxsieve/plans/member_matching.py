"""Entity resolution for claims with a missing or placeholder member id.

The *candidates* for such a claim are the members who have a claim with the same blocking key (birth
date and state). A candidate scores one point for each of the claim's match features (pharmacy,
prescriber and drug) that appears in their claim history.

Pairwise comparison is avoided, since many claims and candidates can share a default birth date. A
*match key* (the ``clue`` column) is a blocking key plus a subset of the three features. Candidates
are counted once per match key, and each claim looks up the counts for its own match keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.operators.spellings import standardize_claims
from rxsieve.plans.stored_results import store_results
from rxsieve.scaling.joins import lookup_join, salted_join
from rxsieve.scaling.subsets import (
    GROUPING_SET,
    expand_grouping_sets,
    grouping_set_masks,
)
from rxsieve.schema import CLAIM_COLUMNS, PLACEHOLDER_MEMBERS
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import new_scratch_path, scratch_scope, scratch_table

_BLOCKING_KEY = ["member_dob", "member_state"]
_MATCH_FEATURES = ["pharmacy_id", "prescriber_npi", "ndc_code"]
_CANDIDATE_KEY = [*_BLOCKING_KEY, "member_id"]
_FEATURE_JOIN_KEY = [*_BLOCKING_KEY, "habit_no", "habit"]


def _explode_features(df: DataFrame, *columns: str) -> DataFrame:
    feature = F.posexplode(F.array(*_MATCH_FEATURES)).alias("habit_no", "habit")
    return df.select(*columns, feature).filter(F.col("habit") != "").distinct()


def _build_match_keys(unmatched: DataFrame) -> DataFrame:
    """Build up to seven match keys per ``profile``, each with the ``score`` for matching it."""
    profiles = unmatched.select("profile", *_BLOCKING_KEY, *_MATCH_FEATURES).distinct()
    expanded = expand_grouping_sets(
        profiles, _MATCH_FEATURES, grouping_set_masks(_MATCH_FEATURES)[1:]
    )
    score = F.size(F.filter(F.array(*_MATCH_FEATURES), lambda feature: feature != ""))
    return expanded.filter(score == F.bit_count(GROUPING_SET)).select(
        "profile",
        F.struct(*_BLOCKING_KEY, *_MATCH_FEATURES).alias("clue"),
        score.alias("score"),
    )


def _filter_candidate_features(
    unmatched: DataFrame, identified: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidate features that occur on an unmatched claim with the same blocking key."""
    members = candidates.select("member_id").distinct()
    features = _explode_features(identified, "member_id").join(
        members, "member_id", "left_semi"
    )
    candidate_features = salted_join(
        scratch_table(features), candidates, ["member_id"], "inner"
    )
    unmatched_features = _explode_features(unmatched, *_BLOCKING_KEY)
    return salted_join(
        scratch_table(candidate_features),
        unmatched_features,
        _FEATURE_JOIN_KEY,
        "left_semi",
    )


def _match_candidates(
    features: DataFrame, match_keys: DataFrame, listed_clues: int
) -> DataFrame:
    """Pair each match key (``clue``) with every ``member_id`` that matches it.

    Each candidate's features are exploded into all possible match keys. Candidates who would
    produce more than ``listed_clues`` keys are joined on individual features instead.
    """
    distinct_keys = match_keys.select("clue", "score").distinct()
    feature_filters = {
        name: F.col("habit_no") == index for index, name in enumerate(_MATCH_FEATURES)
    }
    combinations = math.prod(
        F.count_if(is_feature) + 1.0 for is_feature in feature_filters.values()
    )
    key_counts = features.groupBy(*_CANDIDATE_KEY).agg(combinations.alias("clues"))
    high_cardinality = scratch_table(
        key_counts.filter(F.col("clues") > listed_clues).select(*_CANDIDATE_KEY)
    )

    values_with_null = [
        F.array_append(F.collect_list(F.when(is_feature, F.col("habit"))), None).alias(
            name
        )
        for name, is_feature in feature_filters.items()
    ]
    low_cardinality_features = lookup_join(
        features, high_cardinality, _CANDIDATE_KEY, "left_anti"
    )
    enumerated = low_cardinality_features.groupBy(*_CANDIDATE_KEY).agg(
        *values_with_null
    )
    for name in _MATCH_FEATURES:
        enumerated = enumerated.withColumn(name, F.explode(name))
    enumerated = enumerated.select(
        F.struct(*_BLOCKING_KEY, *_MATCH_FEATURES).alias("clue"), "member_id"
    )
    matches = salted_join(
        scratch_table(enumerated), distinct_keys, ["clue"], "left_semi"
    )
    if high_cardinality.isEmpty():
        return matches

    key_features = _explode_features(
        distinct_keys.select("*", "clue.*"), "clue", "score", *_BLOCKING_KEY
    )
    high_cardinality_features = lookup_join(
        features, high_cardinality, _CANDIDATE_KEY, "left_semi"
    )
    feature_matches = salted_join(
        scratch_table(key_features),
        high_cardinality_features,
        _FEATURE_JOIN_KEY,
        "inner",
    )
    scored = feature_matches.groupBy("clue", "member_id", "score").count()
    return matches.union(
        scored.filter(F.col("count") == F.col("score")).select("clue", "member_id")
    )


def _select_best_matches(match_keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each profile's ``best_score``, ``tied`` count, one top candidate and best match keys.

    Counts are additive across the best match keys: a candidate matching two would score higher.
    """
    match_counts = matches.groupBy("clue").agg(
        F.count("*").alias("fit"), F.min("member_id").alias("first")
    )
    return (
        salted_join(match_keys, match_counts, ["clue"], "inner")
        .groupBy("profile", F.col("score").alias("best_score"))
        .agg(
            F.sum("fit").alias("tied"),
            F.min("first").alias("leader"),
            F.sort_array(F.collect_list("clue")).alias("clues"),
        )
        .groupBy("profile")
        .agg(F.max(F.struct("best_score", "tied", "leader", "clues")).alias("best"))
        .select("profile", "best.*")
    )


def _is_unmatched(placeholders: Sequence[str]) -> Column:
    return F.coalesce("member_id", F.lit("")).isin("", *placeholders)


def resolve_unmatched_members(
    claims: DataFrame,
    output: str,
    placeholders: Sequence[str] = PLACEHOLDER_MEMBERS,
    listed_clues: int = 1024,
) -> DataFrame:
    """Standardize ``claims`` and assign a match ``outcome`` to those without a real member id.

    The outcome is MATCHED if one candidate has the top score, AMBIGUOUS if several tie, and
    NO_MATCH if none scores. Null and empty values never match. Overwrites four tables under
    ``output``: ``claims`` with the matched ids filled in alongside ``former_member_id``, the
    ``ambiguous`` claims and their ``tied_candidates`` (see :func:`with_tied_candidates`), and
    ``outcomes``, which is returned. ``listed_clues`` is the threshold between two join strategies
    and does not affect the result.
    """
    standardized = standardize_claims(claims.select(*CLAIM_COLUMNS)).select(
        *CLAIM_COLUMNS
    )
    identified = standardized.filter(~_is_unmatched(placeholders))
    unmatched = standardized.filter(_is_unmatched(placeholders))
    matched_id = F.when(F.col("tied") == 1, F.col("leader"))
    outcome = F.when(F.isnull("tied"), "NO_MATCH").when(F.col("tied") > 1, "AMBIGUOUS")

    def fill_member_ids(resolved: DataFrame) -> DataFrame:
        all_claims = resolved.unionByName(identified, allowMissingColumns=True)
        all_claims = all_claims.withColumn("former_member_id", F.col("member_id"))
        all_claims = all_claims.withColumn(
            "member_id", F.coalesce(matched_id, "member_id")
        )
        return all_claims.select(*CLAIM_COLUMNS, "former_member_id")

    def select_ambiguous(resolved: DataFrame) -> DataFrame:
        ties = resolved.filter(F.col("tied") > 1)
        return ties.select(*CLAIM_COLUMNS, "best_score", "tied", "clues")

    def select_tied_candidates(resolved: DataFrame) -> DataFrame:
        ambiguous_keys = (
            select_ambiguous(resolved)
            .select(F.explode("clues").alias("clue"))
            .distinct()
        )
        return salted_join(matches, ambiguous_keys, ["clue"], "left_semi").toDF(
            "clue", "candidate_id"
        )

    def select_outcomes(resolved: DataFrame) -> DataFrame:
        return resolved.select(
            "claim_id",
            "member_id",
            "dispensing_date",
            F.zeroifnull("count").alias("candidate_count"),
            F.when(F.isnotnull("count"), F.zeroifnull("best_score")).alias(
                "best_score"
            ),
            outcome.otherwise("MATCHED").alias("outcome"),
            matched_id.alias("matched_member_id"),
        )

    with scratch_scope(claims.sparkSession):
        unmatched = scratch_table(
            unmatched.withColumn("profile", F.struct(*_BLOCKING_KEY, *_MATCH_FEATURES))
        )
        members = identified.filter(F.col("member_state") != "").select(
            *_BLOCKING_KEY, "member_id"
        )
        blocking_keys = unmatched.select(*_BLOCKING_KEY).distinct()
        candidates = scratch_table(
            members.distinct().join(blocking_keys, _BLOCKING_KEY, "left_semi")
        )
        features = scratch_table(
            _filter_candidate_features(unmatched, identified, candidates)
        )
        match_keys = scratch_table(_build_match_keys(unmatched))
        matches = scratch_table(_match_candidates(features, match_keys, listed_clues))
        with_counts = salted_join(
            unmatched, candidates.groupBy(*_BLOCKING_KEY).count(), _BLOCKING_KEY
        )
        resolved = salted_join(
            scratch_table(with_counts),
            _select_best_matches(match_keys, matches),
            ["profile"],
        )
        tables = {
            "claims": fill_member_ids,
            "ambiguous": select_ambiguous,
            "tied_candidates": select_tied_candidates,
            "outcomes": select_outcomes,
        }
        return store_results(scratch_table(resolved), tables, output)["outcomes"]


def with_tied_candidates(ambiguous: DataFrame, tied_candidates: DataFrame) -> DataFrame:
    """Expand the stored ``ambiguous`` claims to one row per tied ``candidate_id`` for review."""
    exploded = ambiguous.withColumn("clue", F.explode("clues")).drop("clues")
    return salted_join(exploded, tied_candidates, ["clue"], "inner")


def run_resolve_unmatched_members(
    spark: SparkSession,
    data_dir: str,
    placeholders: Sequence[str] = PLACEHOLDER_MEMBERS,
) -> DataFrame:
    """Resolve the member for each claim with a missing or placeholder member id."""
    output = new_scratch_path(spark, "member-matches")
    return resolve_unmatched_members(read_claims(spark, data_dir), output, placeholders)
