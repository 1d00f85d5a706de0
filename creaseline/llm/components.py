"""Compute the connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creaseline.llm.batches import map_partitions
from creaseline.operators.hot_groups import skew_aware_join
from creaseline.runtime.scratch import materialize

EDGES_PER_TASK = 500_000


def _find_local_roots(
    edges: Iterable[tuple[int, int]], seed: int
) -> Iterator[tuple[int, int]]:
    """Return ``(node, root)`` pairs by union-find. Each root has its set's lowest seeded hash."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    def hash_node(node: int) -> int:
        return xxh3_64_intdigest(node.to_bytes(8, signed=True), seed)

    for edge in edges:
        if len(roots := set(map(find, edge))) == 2:
            first, second = sorted(roots, key=hash_node)
            parents[second] = first
    return ((node, find(node)) for node in parents)


def relabelled(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its component id, leaving unmatched ids unchanged.

    Skewed join keys, such as a very large component, are salted by the ``node`` column of ``df``.
    """
    return (
        skew_aware_join(
            df, components.toDF(column, "relabelled"), column, salt_by="node"
        )
        .withColumn(column, F.coalesce("relabelled", column))
        .select(*df.columns)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``.

    A component is identified by one of its nodes. Edges are partitioned evenly regardless of node
    degree, and each task contracts its partition. Local roots that share a node are then
    connected, producing a smaller graph that is processed recursively.
    """
    edges = materialize(edges.distinct(), "links")
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    roots = map_partitions(
        edges.repartition(num_partitions),
        lambda partition: _find_local_roots(partition, seed),
        "node bigint, root bigint",
    )
    roots = materialize(roots, "roots")
    if num_partitions == 1:
        return roots.toDF("node", "component")
    min_roots = materialize(
        roots.groupBy("node").agg(F.min("root").alias("component")), "roots"
    )
    root_edges = roots.join(min_roots, "node").where("root != component")
    root_components = connected_components(
        root_edges.selectExpr("root AS a", "component AS b"), edges_per_task, seed + 1
    )
    return materialize(
        relabelled(min_roots, "component", root_components), "components"
    )
