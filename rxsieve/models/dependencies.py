"""Discover functional dependencies between columns, such as member id -> birth date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_candidate_dependencies(
    clean_df: DataFrame,
    keys: Sequence[str],
    dependents: Sequence[str],
    tolerance: float,
) -> list[tuple[str, str]]:
    """Return the (key, dependent) column pairs that are candidates for an exact check.

    Equal values have equal hash bits. A pair can therefore be pruned using only sums when too many
    rows differ from their key's majority value for a single hash bit.
    """
    if not keys or not dependents:
        return []
    hashes = [
        F.when(F.isnotnull(name), F.hash(name)).alias(name) for name in dependents
    ]
    counts_by_key = (
        clean_df.select(*hashes, F.array(*keys).alias("keys"))
        .select(*dependents, F.posexplode("keys").alias("key_no", "key"))
        .filter(F.isnotnull("key"))
        .groupBy("key_no", "key")
        .agg(
            *(F.count(name).alias(name) for name in dependents),
            *(
                F.sum(F.getbit(name, F.lit(0))).alias(f"{name}_odd")
                for name in dependents
            ),
        )
    )
    minority_rates = []
    for name in dependents:
        total, odd = F.col(name), F.col(f"{name}_odd")
        minority_rates.append(
            F.try_divide(F.sum(F.least(odd, total - odd)), F.sum(total)).alias(name)
        )
    return [
        (keys[row.key_no], name)
        for row in counts_by_key.groupBy("key_no").agg(*minority_rates).collect()
        for name in dependents
        if name != keys[row.key_no] and row[name] is not None and row[name] <= tolerance
    ]


def count_dependency_violations(
    clean_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each pair, count the claims that differ from the most frequent value for their key.

    One claim per key matches trivially, so it is excluded from the ``clean_claims`` count.
    """
    key_value_structs = [
        F.struct(F.col(key).alias("key"), F.col(name).cast("string").alias("value"))
        for key, name in pairs
    ]
    key_names, dependent_names = (F.lit(list(names)) for names in zip(*pairs))
    return (
        clean_df.select(
            F.posexplode(F.array(*key_value_structs)).alias("pair_no", "cell")
        )
        .select("pair_no", "cell.*")
        .filter(F.isnotnull("key") & F.isnotnull("value"))
        .groupBy("pair_no", "key", "value")
        .count()
        .groupBy("pair_no", "key")
        .agg(
            (F.sum("count") - 1).alias("claims"), (F.max("count") - 1).alias("agreeing")
        )
        .groupBy("pair_no")
        .agg(F.sum("claims").alias("clean_claims"), F.sum("agreeing").alias("agreeing"))
        .select(
            F.lit("DEPENDENCY").alias("rule_kind"),
            dependent_names[F.col("pair_no")].alias("column_name"),
            key_names[F.col("pair_no")].alias("related_column"),
            "clean_claims",
            (F.col("clean_claims") - F.col("agreeing")).alias("clean_failures"),
        )
    )
