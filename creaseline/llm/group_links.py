"""Cluster the members of arbitrarily large groups by a pairwise test, without materializing pairs.

Each group is split into blocks of bounded weight. A task tests pairs only until they are connected,
and emits a spanning forest. A few anchors per group are replicated to every block, so a huge group
of similar members collapses into one component in a single linear pass. Members left outside their
group's main component are then compared against every block of that group, so no edge is missed
regardless of group size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_groups
from creaseline.llm.components import connected_components, relabelled
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize

NUM_ANCHORS = 8

# Takes a member's index and other indices; returns its candidate matches, most likely first.
CandidateFilter = Callable[[int, np.ndarray], np.ndarray]
# Takes the members' columns; returns a candidate filter and a predicate that verifies an index pair.
PairTest = Callable[..., tuple[CandidateFilter, Callable[[int, int], bool]]]


def _find_spanning_edges(
    members: list[tuple], pair_test: PairTest
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges between the components of ``(component, side, *columns)`` rows.

    Pairs on the same non-zero side are skipped because another task compares them.
    """
    components, sides, *columns = zip(*members)
    filter_candidates, is_match = pair_test(*columns)
    labels = np.array(components)
    sides = np.array(sides)
    for member in range(1, len(members)):
        is_eligible = labels[:member] != labels[member]
        if sides[member]:
            is_eligible &= sides[:member] != sides[member]
        candidates = filter_candidates(member, np.flatnonzero(is_eligible))
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if is_match(member, candidate):
                low, high = sorted(labels[[member, candidate]].tolist())
                labels[labels == high] = low
                candidates = candidates[labels[candidates] != low]
                yield low, high


def _assign_blocks(members: DataFrame) -> DataFrame:
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.expr("int(least(ceil(sum(weight)), count(*))) AS blocks"),
    )
    return with_summary(
        members, group_sizes, ["group"], size="size", salt_by="node"
    ).withColumns(
        {
            "block": F.expr("int(pmod(xxhash64(node), blocks))"),
            "is_anchor": F.expr(f"pmod(xxhash64(group, node), size) < {NUM_ANCHORS}"),
            "component": F.col("node"),
        }
    )


def _tile_unmatched_members(members: DataFrame) -> DataFrame:
    """Replicate members into tiles that pair each unmatched member with the rest of its group once.

    Unmatched members, those outside the main component, get their own blocks. Tile (i, j) holds
    unmatched block i plus unmatched block j <= i or, for negative j, a block of the main component.
    """
    component_stats = members.groupBy("group", "component").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    unresolved_groups = component_stats.groupBy("group").agg(
        F.sum("rows").alias("rows"),
        F.expr("max(struct(rows, component)).component AS main"),
        F.expr(
            "int(ceil(sum(weight) - max(struct(rows, component, weight)).weight)) AS strays"
        ),
    )
    unresolved_groups = materialize(unresolved_groups.where("strays > 0"), "unsettled")
    tiles_sql = """if(component = main,
        transform(sequence(0, strays - 1), i -> named_struct('i', i, 'j', -1 - block, 'side', 2)),
        transform(sequence(-blocks, strays - 1), other -> named_struct(
            'i', greatest(own, other), 'j', least(own, other), 'side', int(sign(own - other)))))"""
    return (
        with_summary(members, unresolved_groups, ["group"], size="rows", salt_by="node")
        .withColumn("own", F.expr("int(pmod(xxhash64(node), strays))"))
        .select("*", F.inline(F.expr(tiles_sql)))
    )


def cluster_within_groups(
    members: DataFrame, pair_test: PairTest, input_cols: Sequence[str]
) -> DataFrame:
    """Return ``node, component`` for each node that ``pair_test`` matches within one of its groups.

    ``members`` needs ``group``, ``node``, ``weight`` (the fraction of a block the row fills) and the
    test's ``input_cols``. A node may belong to many groups. The input is scanned several times.
    """

    def find_components(tiles: DataFrame, *tile_keys: str) -> DataFrame:
        edges = map_groups(
            tiles,
            lambda tile: _find_spanning_edges(tile, pair_test),
            by=["group", *tile_keys],
            reads=["component", "side", *input_cols],
            returns="a bigint, b bigint",
        )
        return connected_components(edges)

    blocked = _assign_blocks(members)
    replicate_sql = "explode(if(is_anchor, sequence(0, blocks - 1), array(block))) AS i"
    first_pass = find_components(
        blocked.selectExpr("*", replicate_sql, "0 AS side"), "i"
    )
    multi_block = blocked.where("blocks > 1")
    if multi_block.isEmpty():
        return first_pass
    multi_block = materialize(
        relabelled(multi_block, "component", first_pass), "divided"
    )
    second_pass = find_components(_tile_unmatched_members(multi_block), "i", "j")
    newly_matched = second_pass.join(first_pass, "node", "left_anti")
    return materialize(
        relabelled(first_pass, "component", second_pass).union(newly_matched),
        "components",
    )
