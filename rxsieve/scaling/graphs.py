"""Graph algorithms that traverse claim links to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor reruns one task rather than
the whole loop.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsieve.scaling.hot_keys import find_hot_keys
from rxsieve.scaling.joins import salted_join
from rxsieve.workspace import scratch_table


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node by following ``edges`` (node, parent; one row per node).

    Returns node, root and depth. Nodes whose path leads into a cycle are excluded.

    Uses pointer jumping: each iteration points an unresolved node at its ancestor's ancestor,
    doubling the distance covered. Depths are contiguous, so if an iteration resolves no nodes,
    only cycles remain.
    """
    state = scratch_table(
        edges.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("settled"),
        )
    )
    resolved = state.limit(0)
    unresolved = state
    unresolved_count = state.count()
    while unresolved_count:
        next_hops = unresolved.unionByName(resolved).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "settled").alias("next"),
        )
        hot_keys = find_hot_keys(unresolved, ["ancestor"], unresolved_count)
        state = scratch_table(
            salted_join(unresolved, next_hops, ["ancestor"], hot=hot_keys).select(
                "node",
                F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
                (F.col("depth") + F.zeroifnull("next.depth")).alias("depth"),
                F.coalesce("next.settled", F.lit(True)).alias("settled"),
            )
        )
        resolved = resolved.unionByName(state.filter("settled"))
        unresolved = state.filter(~F.col("settled"))
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count == previous_count:
            break
    return resolved.select("node", F.col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (node, hub) with its connected ``component``.

    The label is one of the component's nodes. Edge direction does not change the result, but the
    first iteration merges each node into its hub, so stars whose edges point at their centre
    converge immediately.

    Later iterations merge each node into the neighbour with the lowest random priority and continue
    on the contracted graph, which shrinks by a constant factor on average (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges = scratch_table(edges.filter(F.col("node") != F.col("hub")))
    edge_count = edges.count()
    contractions = []
    while edge_count or not contractions:
        mapping = (
            _contract_randomly(edges, len(contractions))
            if contractions
            else _contract_to_hubs(edges)
        )
        mapping = scratch_table(mapping)
        contractions.append((mapping, 2 * edge_count))
        for endpoint in ("node", "hub"):
            edges = _relabel_nodes(edges, endpoint, mapping, edge_count)
        endpoints = F.greatest("node", "hub").alias("node"), F.least(
            "node", "hub"
        ).alias("hub")
        edges = scratch_table(
            edges.filter(F.col("node") != F.col("hub")).select(*endpoints).distinct()
        )
        edge_count = edges.count()

    def compose_mappings(
        acc: DataFrame, contraction: tuple[DataFrame, int]
    ) -> DataFrame:
        mapping, max_nodes = contraction
        return _relabel_nodes(mapping, "component", acc, max_nodes)

    return reduce(compose_mappings, reversed(contractions[:-1]), contractions[-1][0])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(
        "node", F.col("hub").alias("neighbour"), F.lit(True).alias("to_hub")
    )
    reverse = F.struct(
        F.col("hub").alias("node"),
        F.col("node").alias("neighbour"),
        F.lit(False).alias("to_hub"),
    )
    return edges.select(F.inline(F.array(forward, reverse)))


def _contract_to_hubs(edges: DataFrame) -> DataFrame:
    hub = F.min(F.when(F.col("to_hub"), F.col("neighbour")))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.coalesce(hub, "node").alias("component"))
    )


def _contract_randomly(edges: DataFrame, iteration: int) -> DataFrame:
    # Reuse priorities for two iterations, the number needed to contract a star of any size.
    seed = F.lit((iteration + 1) // 2)
    node, neighbour = (
        F.struct(F.xxhash64(seed, name).alias("priority"), F.col(name).alias("id"))
        for name in ("node", "neighbour")
    )
    representative = F.min(F.least(node, neighbour))["id"]
    return (
        _symmetrize_edges(edges).groupBy("node").agg(representative.alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_rows: int
) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, if it has one."""
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    hot_keys = find_hot_keys(df, [column], max_rows)
    joined = salted_join(df, new_labels, [column], hot=hot_keys)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
