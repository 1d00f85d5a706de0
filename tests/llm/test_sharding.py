"""Tests that shards are balanced, have contiguous slots and cut few edges of the link graph."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

from creaseline.llm import numbering, queries
from creaseline.llm.corpus import read_table
from creaseline.llm.sharding import assign_shards, compute_move_quotas
from tests.builders import values
from tests.llm.corpora import documents


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    sizes = [len(shard_slots) for shard_slots in slots]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]


def test_shard_assignment_colocates_duplicates_in_sample_corpus(spark, sample_dir):
    texts = dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    rows = queries.shard_assignment(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards_by_text[text].add(row.shard)
    assert not texts and {len(shards) for shards in shards_by_text.values()} == {1}


def test_finds_communities_by_swapping_when_all_shards_are_full(spark):
    rng = random.Random(1)
    pairs = combinations(range(120), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.4 if a % 3 == b % 3 else 0.004)
    ]
    docs = documents(spark, [(n, str(n)) for n in range(120)])
    rows = assign_shards(
        docs, 3, spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert_balanced_and_contiguous(rows, 3)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    # A random balanced assignment would cut two thirds of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.3 * len(edges)


def test_oversized_group_is_concentrated_and_result_is_independent_of_partitioning(
    spark,
):
    docs = documents(spark, [(n, "hot" if n < 30 else str(n // 2)) for n in range(62)])
    rows = assign_shards(docs, 4).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert (
        max(sum(r.doc_id < 30 and r.shard == shard for r in rows) for shard in range(4))
        >= 10
    )
    assert sorted(assign_shards(docs.repartition(5), 4).collect()) == sorted(rows)


def test_groups_that_exactly_fill_shards_are_not_split(spark):
    rows = assign_shards(
        documents(spark, [(n, str(n % 160)) for n in range(3200)]), 16
    ).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert len({(row.doc_id % 160, row.shard) for row in rows}) == 160


def test_finds_minimum_bisection_of_small_graph(spark):
    edges = [
        (a, b) for a, b in combinations(range(12), 2) if a % 2 == b % 2 and b - a < 8
    ]
    edges += [(0, 1), (0, 3), (4, 9)]
    docs = documents(spark, [(n, str(n)) for n in range(12)])
    rows = assign_shards(
        docs, 2, spark.createDataFrame(edges, "a long, b long")
    ).collect()

    def count_cut_edges(nodes) -> int:
        return sum((a in nodes) != (b in nodes) for a, b in edges)

    min_cut = min(map(count_cut_edges, combinations(range(12), 6)))
    assert count_cut_edges({row.doc_id for row in rows if row.shard}) == min_cut


def test_move_quotas_never_exceed_shard_capacity():
    rng = random.Random(1)
    for _ in range(300):
        free_capacity = [rng.randrange(4) for _ in range(4)]
        requested_moves = {
            tuple(rng.sample(range(4), 2)): rng.randrange(1, 9) for _ in range(7)
        }
        for (source, target), count in compute_move_quotas(
            requested_moves, free_capacity
        ).items():
            assert count <= requested_moves[source, target]
            free_capacity[source] += count
            free_capacity[target] -= count
        assert min(free_capacity) >= 0


def test_move_quotas_allow_cyclic_moves_between_full_shards():
    requested_moves = {(0, 1): 5, (1, 2): 3, (2, 0): 4, (3, 0): 1}
    assert compute_move_quotas(requested_moves, [0] * 4) == {
        (0, 1): 3,
        (1, 2): 3,
        (2, 0): 3,
    }


def test_row_numbers_are_contiguous_across_sorted_runs(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_RUN", 5)
    df = spark.range(60).selectExpr("id", "nullif(id % 2, 1) AS side", "id % 3 AS rank")
    numbered_df = numbering.add_row_numbers(
        df, within=["side"], first_by=["rank"], shuffled_by=["id"], at_most=60
    )
    assert values(numbered_df, "side", "number", "rank") == [
        (side, number, number // 10) for side in (0, None) for number in range(30)
    ]


def test_assigns_shards_to_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (None, "a"),
        (5, "é" * 1_000_000),
    ]
    assignment = assign_shards(documents(spark, edge_cases), 3)
    assert_balanced_and_contiguous(assignment.collect(), 3)
    sizes = values(assignment, "doc_id", "size")
    assert sizes == [(1, 1), (2, 1), (3, 2), (3, 2), (4, 2), (5, 2_000_001), (None, 2)]
    assert len(set(values(assignment.where("size = 1"), "shard"))) == 1
    assert assign_shards(documents(spark, []), 3).isEmpty()
