"""Skew-resistant operators match their native Spark equivalents and balance partition sizes."""

import random
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxsieve.scaling import ordered, sampling
from rxsieve.scaling.graphs import connected_components, find_roots
from rxsieve.scaling.hot_keys import HOT_KEY_ROWS_SETTING, find_hot_keys, split_hot_keys
from rxsieve.scaling.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
    salted_join,
    standing_join,
)
from rxsieve.scaling.quantiles import step_quantiles
from rxsieve.scaling.ranges import explode_range
from rxsieve.scaling.sampling import mark_sample
from rxsieve.session import session_settings
from rxsieve.workspace import scratch_table
from tests.compare import column_values, sorted_rows

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame: a third of the rows have a null key and a third are identical."""
    bucket = F.col("id") % 3
    id_hash = F.abs(F.hash("id"))
    df = spark.range(ROWS, numPartitions=32).select(
        F.when(bucket == 1, "copies")
        .when(bucket == 2, (id_hash % 500).cast("string"))
        .alias("key"),
        F.when(bucket == 1, 7)
        .otherwise(F.nullif(id_hash % 90, F.lit(0)))
        .alias("value"),
    )
    settings = {
        HOT_KEY_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield df


def _max_partition_size(df) -> int:
    return max(
        column_values(df.checkpoint().groupBy(F.spark_partition_id()).count(), "count")
    )


def test_only_keys_above_threshold_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert {row[0].key for row in hot_keys.table.collect()} == {None, "copies"}
    assert not find_hot_keys(skewed.filter("key != 'copies'"), ["key"])


def test_split_hot_keys_preserves_rows_and_balances_partitions(skewed):
    regular_df, hot_df = split_hot_keys(skewed, ["key"])
    assert sorted_rows(hot_df.select("key").distinct()) == [(None,), ("copies",)]
    assert sorted_rows(regular_df.union(hot_df)) == sorted_rows(skewed)
    assert max(_max_partition_size(regular_df), _max_partition_size(hot_df)) < 1000


def test_split_hot_keys_scales_partitions_with_row_count(spark):
    def count_partitions(row_count):
        regular_df, hot_df = split_hot_keys(spark.range(row_count), ["id"])
        assert hot_df.isEmpty()
        return regular_df.rdd.getNumPartitions()

    assert (
        count_partitions(0)
        == count_partitions(100)
        == 1
        < count_partitions(50_000)
        < count_partitions(500_000)
    )


def test_default_threshold_isolates_key_with_ten_percent_of_small_table(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 10 > 0, F.col("id")).alias("key")
    )
    assert split_hot_keys(df, ["key"])[1].count() == 20_000


def test_default_threshold_flags_only_keys_larger_than_a_partition(spark):
    bucket = F.col("id") % 12
    key = F.when(bucket < 4, -1).when(bucket == 4, -2).otherwise(F.col("id"))
    df = spark.range(1_200_000).select(key.alias("key"))
    assert [row[0].key for row in find_hot_keys(df, ["key"]).table.collect()] == [-1]
    assert not find_hot_keys(df.limit(30_000), ["key"])


def _sliced_and_plain_functions(keys):
    value = F.col("value")
    amount = F.zeroifnull("value")
    window = Window.partitionBy(*keys).orderBy("value", "key")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    pairs = {
        "position": (ordered.position(), F.row_number().over(window)),
        "running": (ordered.running_sum(amount), F.sum(amount).over(running_window)),
        "whole": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy(*keys)),
        ),
        "first": (ordered.first("value"), F.first(value).over(running_window)),
        "previous": (
            ordered.previous("key", "value"),
            F.lag(F.struct("key", value)).over(window),
        ),
        "following": (ordered.following("value"), F.lead(F.struct(value)).over(window)),
    }
    return ({name: pair[index] for name, pair in pairs.items()} for index in range(2))


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_windows_match_native_window(skewed, keys):
    functions, native = _sliced_and_plain_functions(keys)
    result = ordered.with_group_windows(skewed, keys, ["value", "key"], functions)
    assert Counter(result.collect()) == Counter(skewed.withColumns(native).collect())
    assert _max_partition_size(result) < ROWS / 8


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_sparse_group_windows_match_native_window(spark, skewed, broadcast_bytes):
    df = skewed.union(
        spark.range(1000, 3000).selectExpr("string(id)", "nullif(id, 1001)")
    )
    functions, native = _sliced_and_plain_functions(["key"])
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result = ordered.with_sparse_group_windows(
            df, ["key"], ["value", "key"], functions
        )
    assert Counter(result.collect()) == Counter(df.withColumns(native).collect())
    assert _max_partition_size(result) < ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["copies", "1", "1", None, "unused"], "note": list("abcde")})
    )
    result = salted_join(skewed, lookup_df, ["key"], how)
    assert sorted_rows(result) == sorted_rows(skewed.join(lookup_df, "key", how))
    assert _max_partition_size(result) < ROWS / 8


def test_salted_join_splits_hot_key_from_single_partition(spark, skewed):
    df = (
        skewed.coalesce(1)
        .withColumn("row_no", F.monotonically_increasing_id())
        .checkpoint()
    )
    lookup_df = spark.createDataFrame([("copies", 1)], "key STRING, found INT")
    assert _max_partition_size(salted_join(df, lookup_df, ["key"])) < ROWS / 6


def test_standing_join_shuffles_only_lookup_side(spark, skewed):
    with standing_join(skewed, ["key"]) as join:
        for key in ("copies", "7"):
            lookup_df = spark.createDataFrame([(key, 1)], "key STRING, found INT")
            assert sorted_rows(join(lookup_df)) == sorted_rows(
                skewed.join(lookup_df, "key")
            )
        plan = join(lookup_df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryRelation")]


def test_explode_range_distributes_long_range_across_partitions(spark, skewed):
    ranges = spark.createDataFrame(
        [(1, 0), (5, 5), (1, 1000), (1, 1001), (7, ROWS)], ["a", "b"]
    )
    result = explode_range(ranges, "n", F.col("a"), F.col("b"))
    assert sorted_rows(result) == [
        (a, b, n) for a, b in sorted_rows(ranges) for n in range(a, b + 1)
    ]
    assert _max_partition_size(result) < ROWS / 4


def test_step_quantiles_return_lowest_step_reaching_cumulative_fraction(spark):
    rows = [(None, 1, 1), (None, 2, 1), (None, 1, 1), (None, 9, 1), ("one", -4, 1)]
    histogram_df = spark.createDataFrame(rows, "key STRING, step INT, count INT")
    quantiles = step_quantiles(
        histogram_df, ["key"], {"half": 0.5, "most": 0.75, "all": 1}
    )
    assert sorted_rows(quantiles) == [(None, 4, 1, 2, 9), ("one", 1, -4, -4, -4)]


def test_sampling_prunes_candidates_before_sorting(spark, as_if_huge):
    row_counts = []

    def materialize_and_count(df):
        table = scratch_table(df)
        row_counts.append(table.count())
        return table

    with patch.object(sampling, "scratch_table", materialize_and_count):
        marked_df = mark_sample(
            spark.range(200_000), [], ["id"], lambda n: n / 8, seed=1
        )
    assert marked_df.filter("selected").count() == 25_000
    assert len(row_counts) == 3 and row_counts[-1] <= 12


def test_balanced_sort_distributes_ties_across_partitions(skewed):
    result = ordered.balanced_sort(skewed.fillna(0), "value")
    values = column_values(result, "value")
    assert values == sorted(values)
    assert _max_partition_size(result) < ROWS / 8


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(2).select(F.repeat(F.lit("x"), 6000).alias("text"))
        )


def test_reused_lookup_join_shuffles_only_once(spark, skewed, capsys):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["copies", "1"], "note": ["a", "b"]})
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        result = lookup_join(skewed, lookup_df, ["key"], reused=True)
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted_rows(result) == sorted_rows(skewed.join(lookup_df, "key", "left"))


def test_stratified_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(50_000).withColumn("stratum", F.floor(F.log10("id")))

    def sample(input_df, seed=1):
        marked_df = mark_sample(
            input_df, ["stratum"], ["id"], lambda n: F.floor(n / 3), seed
        )
        assert marked_df.count() == 50_000
        return marked_df.filter("selected")

    sizes = dict(sorted_rows(sample(df).groupBy("stratum").count()))
    assert sizes == {0: 3, 1: 30, 2: 300, 3: 3000, 4: 13333}
    assert sorted_rows(sample(df)) == sorted_rows(
        sample(df.repartition(5).sortWithinPartitions(-df.id))
    )
    assert sorted_rows(sample(df)) != sorted_rows(sample(df, seed=2))


def test_connected_components_match_reference_implementation(spark, as_if_huge):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)]
    edges += [(1000, n) for n in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)
    ]
    edges = [(str(a), str(b)) for a, b in edges if a != b]

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    labelled_df = connected_components(
        spark.createDataFrame(edges, "node string, hub string")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.collect_list("node").alias("nodes")
    )
    expected = sorted(map(sorted, set(component_by_node.values())))
    assert sorted(map(sorted, column_values(components_df, "nodes"))) == expected


def test_find_roots_handles_long_chains_branches_and_cycles(spark, as_if_huge):
    parents = {n: n - 1 for n in range(1, 131)}
    parents |= {n: 64 for n in range(200, 400)}
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 503}
    edges_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    expected = [(n, 0, n) for n in range(1, 131)] + [
        (n, 0, 65) for n in range(200, 400)
    ]
    assert sorted_rows(find_roots(edges_df)) == expected
