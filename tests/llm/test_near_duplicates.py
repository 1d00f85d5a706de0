"""Test that near-duplicate clusters match an all-pairs comparison regardless of block size."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.llm.components import connected_components
from creaseline.llm.group_links import cluster_within_groups
from creaseline.llm.minmax_hash import MinMaxHasher
from creaseline.llm.near_duplicates import find_near_duplicates
from creaseline.llm.prefix_filter import group_by_rare_shingles
from tests.builders import values
from tests.llm.corpora import documents, replace_words, prose


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def brute_force_deduplicate(texts: list[str], width: int) -> list[tuple]:
    words = [text.split() for text in texts]
    shingles = [
        {tuple(w[n : n + width]) for n in range(len(w) - width + 1)} for w in words
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    clusters = reference_components(range(len(shingles)), edges)
    return sorted(
        (n, len(shingles[n]), min(cluster), n == min(cluster))
        for cluster in clusters
        for n in cluster
    )


@pytest.mark.parametrize(("width", "block_rows"), [(2, 1024), (5, 12), (3, 3)])
def test_dense_sparse_and_chained_clusters_match_brute_force(spark, width, block_rows):
    rng = random.Random(width)
    texts = [prose(seed, 100) for seed in range(20)]
    texts += [replace_words(texts[0], rng.randrange(100), mark=n) for n in range(60)]
    texts += [
        replace_words(texts[1], *rng.sample(range(100), n % 8), mark=n)
        for n in range(60)
    ]
    texts += [replace_words(texts[2], *range(0, 7 * n, 7)) for n in range(14)]
    texts += [f"{texts[3]} {prose(100 + n, 10 + n)}" for n in range(30)]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    result = find_near_duplicates(docs, MinMaxHasher(width), block_rows=block_rows)
    assert values(result.drop("row_key")) == brute_force_deduplicate(texts, width)


def test_templated_documents_just_below_threshold_match_brute_force(spark):
    rng, template = random.Random(5), prose(9, 200)
    edits = [rng.sample(range(200), 9 if n % 20 else 4) for n in range(600)]
    texts = [
        replace_words(template, *positions, mark=n) for n, positions in enumerate(edits)
    ]
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), MinMaxHasher(2), block_rows=256
    )
    assert values(result.drop("row_key")) == (
        expected := brute_force_deduplicate(texts, 2)
    )
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 590


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "One"),
        (4, "One"),
        (None, "one\n"),
        (None, "two"),
    ]
    rows += [(5, "a b c d e"), (6, "A b c d e f"), (7, "b c d e"), (8, "É"), (9, "é")]
    rows += [
        (10, long_text),
        (11, replace_words(long_text, 99_999)),
        (12, prose(1, 70_000)),
    ]
    result = find_near_duplicates(documents(spark, rows), MinMaxHasher(2))
    assert values(result, "doc_id", "component_id", "kept") == [
        *(
            (1, 1, True),
            (2, 2, True),
            (3, 3, True),
            (4, 4, True),
            (4, 4, True),
            (5, 5, True),
        ),
        *((6, 5, False), (7, 7, True), (8, 8, True), (9, 9, True), (10, 10, True)),
        *((11, 10, False), (12, 12, True), (None, 4, False), (None, None, True)),
    ]
    assert values(result.where("doc_id < 7"), "n_shingles") == [0, 0, 0, 1, 1, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_similarity_estimate_is_unbiased_and_bands_collide_at_expected_rate():
    hasher = MinMaxHasher(shingle_words=1)
    estimates = []
    band_collisions = []
    for trial in range(400):
        words = [f"w{trial}x{n}" for n in range(50)]
        _, _, bits, bands = hasher.sketch(" ".join(words[:45]))
        _, _, other_bits, other_bands = hasher.sketch(" ".join(words[5:]))
        hamming_distance = (
            int.from_bytes(bits) ^ int.from_bytes(other_bits)
        ).bit_count()
        assert hamming_distance <= hasher.most_differing_bits(0.8)
        estimates.append(1 - 2 * hamming_distance / 512)
        band_collisions.append(np.count_nonzero(bands == other_bands))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert (
        np.mean(band_collisions) == pytest.approx(64 * 0.8**8, rel=0.05)
        and min(band_collisions) > 0
    )


def test_prefix_filter_groups_only_texts_dominated_by_common_passage(spark):
    passage = " ".join(f"p{n}" for n in range(8))
    texts = [
        passage,
        f"{passage} a b",
        *(f"{passage} x{n} y{n} z{n}" for n in range(50)),
    ]
    nodes = spark.createDataFrame(enumerate(texts), "node bigint, text string")
    groups = group_by_rare_shingles(nodes, MinMaxHasher(1), 80).groupBy("group")
    assert values(groups.agg(F.sort_array(F.collect_list("node"))).drop("group")) == [
        [0],
        [0, 1],
    ]


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 140)]
    edges += [(rng.randrange(200, 280), rng.randrange(280, 340)) for _ in range(60)]
    actual = values(
        connected_components(spark.createDataFrame(edges, "a long, b long"), 25)
    )
    assert reference_components(dict(actual), actual) == reference_components(
        set().union(*edges), edges
    )
    assert len(actual) == len(dict(actual))
    assert len({component for _, component in actual}) == len(
        reference_components(dict(actual), edges)
    )


def test_clustering_preserves_edges_across_blocks_of_a_group(spark):
    def make_residue_matcher(residues):
        return lambda member, others: others, lambda a, b: residues[a] == residues[b]

    members = spark.range(120).selectExpr(
        "0L AS group",
        "id AS node",
        "0.1D AS weight",
        "if(id < 40, -1, id % 40) AS residue",
    )
    edges = values(cluster_within_groups(members, make_residue_matcher, ["residue"]))
    pairs = {frozenset([n, n + 40]) for n in range(40, 80)}
    assert reference_components(range(120), edges) == {frozenset(range(40)), *pairs}
