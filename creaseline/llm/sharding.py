"""Assign documents to equal-sized shards, co-locating linked ones. No Python runs on executors.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first
spread evenly across shards, grouped by their smallest neighbour id. In each iteration, a document
requests a move to the shard holding most of its neighbours. Moves are granted in order of gain,
limited by the target shard's outgoing moves and free capacity. Unlinked documents fill the
remaining capacity, so shard row counts differ by at most one.

Move quotas are computed from one count per pair of shards, which scales to a few hundred shards.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.documents import text_or_empty
from creaseline.llm.numbering import add_row_numbers
from creaseline.llm.ordering import add_global_rank
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize

MAX_ITERATIONS = 12
# Moves that gain at least this many edges have equal priority.
MAX_GAIN_BUCKET = 32

Route = tuple[int, int]


def text_fingerprint_columns() -> list[Column]:
    """Return the ``size`` and ``text_crc32`` columns used in a shard assignment."""
    text = text_or_empty().cast("binary")
    size = F.octet_length(text).cast("bigint") + 1
    return [size.alias("size"), F.crc32(text).alias("text_crc32")]


def _link_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Link duplicate texts in a star graph around their smallest id, avoiding all-pairs edges."""
    groups = docs.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("copies")
    )
    groups = materialize(groups.where("copies > 1"), "copies")
    duplicates = with_summary(docs, groups, ["digest"], size="copies", salt_by="doc_id")
    return duplicates.selectExpr("doc_id AS a", "b")


def _assign_initial_shards(
    docs: DataFrame, edges: DataFrame, num_shards: int
) -> DataFrame:
    """Return the initial ``doc_id, degree, shard`` for linked ids that occur in exactly one row.

    Nodes are sorted by the hash of their smallest neighbour id and split into near-equal ranges,
    larger ranges first. This starts each star together: once shards are at capacity, a scattered
    star could never converge on one shard.
    """
    nodes = (
        docs.selectExpr("doc_id", "1 AS n_rows", "0 AS degree", "doc_id AS neighbour")
        .union(edges.selectExpr("doc_id", "0", "1", "neighbour"))
        .groupBy("doc_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("degree").alias("degree"),
            F.xxhash64(F.min("neighbour")).alias("star"),
        )
        .where("n_rows = 1 AND degree > 0")
    )
    ranked = add_global_rank(nodes, ["star", "doc_id"])
    base_size, remainder = divmod(ranked.count(), num_shards)
    shard_expr = f"greatest((rank - 1) div {base_size + 1}, (rank - 1 - {remainder}) div {max(base_size, 1)})"
    return materialize(
        ranked.selectExpr("doc_id", "degree", f"int({shard_expr}) AS shard"), "placed"
    )


def _add_candidate_moves(placement: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the same-shard neighbour count (``at_home``) and the best ``down`` and ``up`` moves.

    A ``down`` move targets the shard of a neighbour with a smaller id, and an ``up`` move that of
    one with a larger id. Iterations alternate direction so that two neighbours don't simply swap
    shards. ``either`` is the fallback when neither direction gets a quota on its own.
    """
    neighbour_shards = placement.selectExpr(
        "doc_id AS neighbour", "degree", "shard AS target"
    )
    neighbour_counts = (
        with_summary(
            edges, neighbour_shards, ["neighbour"], size="degree", salt_by="doc_id"
        )
        .groupBy("doc_id", "target")
        .agg(
            F.count("*").alias("votes"),
            F.min("neighbour").alias("first"),
            F.max("neighbour").alias("last"),
        )
    )
    move_expr = "named_struct('votes', votes, 'rank', ~first, 'target', target)"
    candidates = (
        placement.join(neighbour_counts, "doc_id", "left")
        .groupBy(*placement.columns)
        .agg(
            F.expr("coalesce(max(votes) FILTER (WHERE target = shard), 0) AS at_home"),
            F.expr(
                f"max({move_expr}) FILTER (WHERE target != shard AND first < doc_id) AS down"
            ),
            F.expr(
                f"max({move_expr}) FILTER (WHERE target != shard AND last > doc_id) AS up"
            ),
        )
    )
    improving_moves = {
        direction: F.expr(f"if({direction}.votes > at_home, {direction}, NULL)")
        for direction in ("down", "up")
    }
    candidates = materialize(candidates.withColumns(improving_moves), "wishes")
    return candidates.withColumn("either", F.coalesce("up", "down"))


def _find_shortest_cycle(pending: Counter[Route], route: Route) -> list[Route] | None:
    """Return the shortest cycle of routes with pending moves that includes ``route``, or None."""
    source, target = route
    paths, frontier = {target: [route]}, [target]
    for shard in frontier:
        for (start, end), count in pending.items():
            if start == shard and count and end not in paths:
                paths[end] = [*paths[shard], (start, end)]
                frontier.append(end)
        if source in paths:
            break
    return paths.get(source)


def compute_move_quotas(
    requested: Mapping[Route, int], free_capacity: Sequence[int]
) -> Counter[Route]:
    """Return the number of moves allowed per route without exceeding any shard's free capacity.

    Moves that form a cycle of shards need no free capacity. Capacity is then allocated to the
    routes with the fewest pending moves first, so that one large group can't starve the others.
    """
    pending = Counter(dict(sorted(requested.items())))
    free_capacity = list(free_capacity)
    for route in pending:
        while pending[route] and (cycle := _find_shortest_cycle(pending, route)):
            pending.subtract(dict.fromkeys(cycle, min(pending[edge] for edge in cycle)))
    for (source, target), count in reversed(pending.most_common()):
        granted = min(count, free_capacity[target])
        pending[source, target] -= granted
        free_capacity[target] -= granted
        free_capacity[source] += granted
    return Counter(requested) - pending


def _apply_moves(
    candidates: DataFrame, direction: str, quotas: Mapping[Route, int], max_rows: int
) -> DataFrame:
    """Apply the highest-gain moves in ``direction``, up to each route's quota."""
    # At most one row per route. Built in SQL, since ``createDataFrame`` would start Python workers.
    quotas_df = candidates.sparkSession.sql(
        "SELECT inline(from_json(?, 'array<struct<shard: int, target: int, quota: bigint>>'))",
        [
            json.dumps(
                [{"shard": s, "target": t, "quota": n} for (s, t), n in quotas.items()]
            )
        ],
    )
    unchanged = candidates.where(f"{direction} IS NULL").select(
        "doc_id", "degree", "shard"
    )
    requests = candidates.where(f"{direction} IS NOT NULL").selectExpr(
        *unchanged.columns,
        f"{direction}.target",
        f"-least({direction}.votes - at_home, {MAX_GAIN_BUCKET}) AS loss",
    )
    numbered = add_row_numbers(
        requests,
        within=["shard", "target"],
        first_by=["loss"],
        shuffled_by=["doc_id"],
        at_most=max_rows,
    )
    with_quotas = numbered.join(F.broadcast(quotas_df), ["shard", "target"], "left")
    return unchanged.union(
        with_quotas.selectExpr(
            "doc_id", "degree", "if(number < quota, target, shard) AS shard"
        )
    )


def _collect_placement_stats(
    candidates: DataFrame, num_shards: int
) -> tuple[int, list[int], dict[str, dict[Route, int]]]:
    """Count uncut directed edges, rows per shard, and requested moves by direction and route."""
    stack_args = ", ".join(
        f"'{direction}', {direction}.target" for direction in ("down", "up", "either")
    )
    routes_expr = f"stack(4, 'home', shard, {stack_args}) AS (way, target)"
    counts = (
        candidates.selectExpr("shard", "at_home", routes_expr)
        .where("target IS NOT NULL")
        .groupBy("way", "shard", "target")
        .agg(F.count("*"), F.sum("at_home"))
    )
    uncut_edges = 0
    loads = [0] * num_shards
    requested = defaultdict(dict)
    for direction, shard, target, count, local_edges in counts.collect():
        if direction == "home":
            uncut_edges, loads[shard] = uncut_edges + local_edges, count
        else:
            requested[direction][shard, target] = count
    return uncut_edges, loads, requested


def _run_label_propagation(
    placement: DataFrame,
    edges: DataFrame,
    capacities: Sequence[int],
    max_iterations: int,
) -> tuple[DataFrame, list[int]]:
    """Return the placement with the smallest edge cut found, and its row count per shard."""
    max_uncut_edges = -1
    best_iteration = 0
    directions = ["down", "up"]
    for iteration in range(max_iterations + 1):
        candidates = _add_candidate_moves(placement, edges)
        uncut_edges, loads, requested = _collect_placement_stats(
            candidates, len(capacities)
        )
        if uncut_edges > max_uncut_edges:
            max_uncut_edges = uncut_edges
            best_iteration = iteration
            best_result = (placement, loads)
        free_capacity = [capacity - load for capacity, load in zip(capacities, loads)]
        direction = next(
            (
                direction
                for direction in (*directions, "either")
                if compute_move_quotas(requested[direction], free_capacity)
            ),
            None,
        )
        if not direction or iteration in (
            max_iterations,
            best_iteration + len(directions),
        ):
            break
        placement = materialize(
            _apply_moves(
                candidates,
                direction,
                compute_move_quotas(requested[direction], free_capacity),
                max(loads),
            ),
            "placed",
        )
        directions.sort(key=direction.__eq__)
    return best_result


def _fill_slots(
    docs: DataFrame,
    placement: DataFrame,
    capacities: Sequence[int],
    loads: Sequence[int],
) -> DataFrame:
    """Assign slots to the rows in ``placement``, and fill the remaining slots with the others."""
    joined = materialize(
        docs.join(placement.drop("degree"), "doc_id", "left"), "located"
    )
    numbered = add_row_numbers(
        joined, within=["shard"], shuffled_by=docs.columns, at_most=sum(capacities)
    )
    range_ends = list(
        accumulate(capacity - load for capacity, load in zip(capacities, loads))
    )
    fallback_shard = F.size(
        F.filter(F.lit(range_ends), lambda end: end <= F.col("number"))
    )
    slot_offset = F.get(
        F.lit([capacity - end for capacity, end in zip(capacities, range_ends)]),
        fallback_shard,
    )
    return numbered.select(
        *docs.columns,
        F.coalesce("shard", fallback_shard).alias("shard"),
        (F.col("number") + F.when(F.isnull("shard"), slot_offset).otherwise(0)).alias(
            "slot"
        ),
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each row a shard and slot, returning ``doc_id, size, text_crc32, shard, slot``.

    ``links`` holds id pairs ``a, b``, such as hyperlinks; by default duplicate texts are linked.
    Shard row counts differ by at most one, so a group larger than a shard is split. Slots are
    contiguous from 0. ``size`` is the text's length in UTF-8 bytes plus one for a separator.

    Null text is treated as empty. Only text digests are shuffled, regardless of text length. Ties
    are broken by id and hash, so the result doesn't depend on partitioning. Rows with a null or
    duplicate id are treated as unlinked, and links to unknown ids are ignored. Other columns are
    ignored, and empty input gives an empty result.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    fingerprints = materialize(
        docs.select("doc_id", *text_fingerprint_columns(), digest), "sizes"
    )
    num_rows = fingerprints.count()
    capacities = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]

    links = _link_duplicate_texts(fingerprints) if links is None else links
    edges = links.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges = materialize(edges.distinct(), "edges")
    initial_placement = _assign_initial_shards(fingerprints, edges, num_shards)
    placement, loads = _run_label_propagation(
        initial_placement, edges, capacities, max_iterations
    )
    return _fill_slots(fingerprints.drop("digest"), placement, capacities, loads)
