"""Near-duplicate detection with min-max hashing, verified by exact Jaccard similarity.

1. Every text is sketched, and texts with identical shingle sets are deduplicated into one node.
2. Nodes that share an LSH band and have similar signatures are grouped into candidate clusters.
3. Each candidate's text is shuffled to its cluster once, and the matches are verified there.

No step materializes the pairs of a bucket or cluster, or caps its size; see ``group_links``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.documents import row_key, text_or_empty
from creaseline.llm.group_links import CandidateFilter, cluster_within_groups
from creaseline.llm.minmax_hash import MinMaxHasher
from creaseline.llm.prefix_filter import group_by_rare_shingles
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import BROADCAST_IDS, broadcast_if_small

# Capacity of one block of a bucket or cluster. A task processes at most two blocks.
BLOCK_ROWS = 1024
BLOCK_TEXT_BYTES = 3 * 1024 * 1024
# A bucket with more blocks than this is oversized and falls back to prefix filtering.
CROWD_BLOCKS = 8


class _OverlapCounter:
    """Vectorized counter of the shingles that one text in a tile shares with many others.

    Each text is a bitset with one bit per shingle that occurs in more than one text of the tile.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self._sizes = np.array(list(map(len, shingle_sets)))
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        cells, bits = np.divmod(
            np.cumsum(counts > 1, dtype=np.uint64)[shingle_ids[is_shared]], 64
        )
        row_indices = np.repeat(np.arange(len(shingle_sets)), self._sizes)[is_shared]
        self._rows = np.zeros((len(shingle_sets), cells.max(initial=0) + 1), np.uint64)
        np.bitwise_or.at(self._rows, (row_indices, cells), np.uint64(1) << bits)

    def reaching(self, percent: int, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``member`` is at least ``percent``."""
        intersection = np.bitwise_count(
            self._rows[candidates] & self._rows[member]
        ).sum(axis=1, dtype=int)
        union = self._sizes[member] + self._sizes[candidates] - intersection
        return candidates[100 * intersection >= percent * union]


@dataclass(frozen=True)
class _JaccardComparator:
    """Approximate and exact pair tests for a Jaccard similarity threshold of ``percent``."""

    hasher: MinMaxHasher
    percent: int

    def _shortlist(self, signatures: Sequence[bytes]) -> CandidateFilter:
        bits = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        max_distance = self.hasher.most_differing_bits(self.percent / 100)

        def filter_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            distances = np.bitwise_count(bits[candidates] ^ bits[member]).sum(axis=1)
            is_close = distances <= max_distance
            return candidates[is_close][distances[is_close].argsort()]

        return filter_candidates

    def by_signature(self, signatures: Sequence[bytes]) -> tuple:
        return self._shortlist(signatures), lambda i, j: True

    def by_full_set(self, signatures: Sequence[bytes], texts: Sequence[str]) -> tuple:
        """Build the exact pair test, which prefilters in bulk once rejected pairs outnumber texts."""
        get_shingles = cache(lambda member: self.hasher.shingles(texts[member]))
        get_overlap_counter = cache(
            lambda: _OverlapCounter(list(map(self.hasher.shingle_hashes, texts)))
        )
        filter_by_signature, num_rejected = self._shortlist(signatures), 0

        def filter_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            similar = filter_by_signature(member, candidates)
            use_bulk_filter = num_rejected > len(texts)
            return (
                get_overlap_counter().reaching(self.percent, member, similar)
                if use_bulk_filter
                else similar
            )

        def verify_pair(i: int, j: int) -> bool:
            nonlocal num_rejected
            left, right = get_shingles(int(i)), get_shingles(int(j))
            intersection = len(left & right)
            is_match = 100 * intersection >= self.percent * (
                len(left) + len(right) - intersection
            )
            num_rejected += not is_match
            return is_match

        return filter_candidates, verify_pair


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its smallest ``row_key`` and row count."""
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
            F.first("bands").alias("bands"),
        )
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _join_texts(selected_nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each node's ``row_key`` with the corresponding document ``text``."""
    selected_nodes = broadcast_if_small(materialize(selected_nodes, "wanted"))
    texts = docs.select(row_key(), text_or_empty()).join(selected_nodes, "row_key")
    return texts.dropDuplicates(["row_key"]).drop("row_key")


def _select_bucket_members(
    band_keys: DataFrame, bucket_sizes: DataFrame, size_filter: Column
) -> DataFrame:
    """Keep the keys of buckets whose ``count`` passes the filter, salting huge buckets if shuffled."""
    selected_buckets = bucket_sizes.where(size_filter).select("group")
    if selected_buckets.count() <= BROADCAST_IDS:
        return band_keys.join(F.broadcast(selected_buckets), "group", "left_semi")
    keys_with_sizes = with_summary(
        band_keys, bucket_sizes, ["group"], size="count", salt_by="node"
    )
    return keys_with_sizes.where(size_filter).select(*band_keys.columns)


def _buckets(
    docs: DataFrame,
    nodes: DataFrame,
    comparator: _JaccardComparator,
    max_bucket_size: int,
) -> DataFrame:
    """Return ``group, node, signature`` for the LSH buckets with more than one node.

    A bucket over ``max_bucket_size`` nodes may hold dissimilar texts with a common passage, which
    would need an all-pairs comparison. Its nodes are grouped by their rarest shingles instead.
    """
    band_keys = nodes.select(F.explode("bands").alias("group"), "node")
    bucket_sizes = materialize(
        band_keys.groupBy("group").count().where("count > 1"), "buckets"
    )
    is_oversized = F.col("count") > max_bucket_size
    members = _select_bucket_members(band_keys, bucket_sizes, ~is_oversized)
    if not bucket_sizes.where(is_oversized).isEmpty():
        oversized_members = _select_bucket_members(
            band_keys, bucket_sizes, is_oversized
        )
        selected_nodes = nodes.join(oversized_members, "node", "left_semi").select(
            "node", "row_key"
        )
        texts = _join_texts(selected_nodes, docs)
        members = members.union(
            group_by_rare_shingles(texts, comparator.hasher, comparator.percent)
        )
    return materialize(
        members.join(nodes.select("node", "signature"), "node"), "buckets"
    )


def _select_candidates(
    docs: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return ``group, node, signature, text`` for the nodes in a candidate cluster."""
    clustered_nodes = nodes.join(clusters, "node").selectExpr(
        "row_key", "component AS group", "node", "signature"
    )
    return materialize(_join_texts(clustered_nodes, docs), "suspects")


def _assign_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``keeper``, the smallest ``row_key`` in each row's component."""
    shingle_sets = nodes.join(components, "node", "left").selectExpr(
        "digest", "copies", "row_key", "coalesce(component, node) AS component"
    )
    shingle_sets = materialize(shingle_sets, "sets")
    representatives = shingle_sets.groupBy("component").agg(
        F.min("row_key").alias("keeper"), F.count("*").alias("sets")
    )
    assigned_sets = with_summary(
        shingle_sets, representatives, ["component"], size="sets", salt_by="digest"
    )
    assigned_sets = materialize(
        assigned_sets.select("digest", "copies", "keeper"), "sets"
    )
    rows = sketches.select("row_key", "n_shingles", "digest")
    blank_rows = rows.where("n_shingles = 0").withColumn("keeper", F.col("row_key"))
    assigned_rows = with_summary(
        rows, assigned_sets, ["digest"], size="copies", salt_by="row_key"
    )
    return assigned_rows.drop("copies").unionByName(blank_rows)


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    percent: int = 80,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return a deduplication decision per row: ``doc_id, n_shingles, component_id, kept, row_key``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A null or blank text has no shingles and no matches, so it is kept; other texts are processed in
    full. Matching uses only the text, regardless of id. ``component_id`` is null only if every id in
    the component is null. Duplicate rows get the same decision, and
    ``filter_by_decisions(..., once=True)`` keeps one of them. Other columns are ignored, and empty
    input yields empty output.
    """
    comparator = _JaccardComparator(hasher, percent)
    sketches = map_columns(
        docs.select(row_key(), text_or_empty()),
        vectorize_row_function(hasher.sketch),
        reads=["text"],
        keeps=["row_key"],
        adds="n_shingles bigint, digest binary, signature binary, bands array<bigint>",
    )
    sketches = materialize(sketches, "sketches")
    nodes = _deduplicate_shingle_sets(sketches)

    row_weight = F.lit(1 / block_rows)
    buckets = _buckets(docs, nodes, comparator, CROWD_BLOCKS * block_rows)
    buckets = buckets.withColumn("weight", row_weight)
    clusters = cluster_within_groups(buckets, comparator.by_signature, ["signature"])

    text_weight = F.greatest(row_weight, F.octet_length("text") / BLOCK_TEXT_BYTES)
    candidates = _select_candidates(docs, nodes, clusters).withColumn(
        "weight", text_weight
    )
    components = cluster_within_groups(
        candidates, comparator.by_full_set, ["signature", "text"]
    )

    return _assign_representatives(sketches, nodes, components).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row_key = keeper AS kept",
        "row_key",
    )
