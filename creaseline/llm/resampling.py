"""Sample documents that resemble a target dataset, using importance resampling on hashed n-grams.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. Both
datasets are modelled as bags of hashed n-grams, so the model is one small array of log ratios.
The Gumbel top-k trick (add Gumbel noise to the log weights and take the highest scores) samples
without replacement, in proportion to the weights. Logarithms are stored as fixed-point integers
(thousandths), so the sample is reproducible on any cluster.

The texts are scanned twice, to count features and to compute weights, and are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, map_partitions, vectorize_row_function
from creaseline.llm.bracketing import flag_top_k
from creaseline.llm.documents import row_key, text_or_empty
from creaseline.llm.ordering import add_global_rank
from creaseline.runtime.scratch import materialize

UNITS_PER_NAT = 1000

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that buckets space-joined n-grams of 1 to ``longest`` words by their CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket index of each of its n-grams."""
        words = text.translate(_NORMALISATION_TABLE).split()
        all_hashes = ngram_hashes = list(map(crc32, words))
        for offset in range(1, self.longest):
            # CRC-32 can be computed incrementally, which avoids building the n-gram strings.
            ngram_hashes = list(
                map(crc32, words[offset:], map(crc32, repeat(b" "), ngram_hashes))
            )
            all_hashes = all_hashes + ngram_hashes
        return len(words), np.array(all_hashes, np.int64) % self.buckets


def _text_as_binary() -> Column:
    return text_or_empty().cast("binary").alias("text")


def count_features_by_bucket(docs: DataFrame, featurizer: HashedNgrams) -> list[int]:
    """Count the features per hash bucket, pre-aggregating each partition into a single array."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(featurizer.buckets, np.int64)
        for (text,) in rows:
            np.add.at(counts, featurizer.of(text)[1], 1)
        yield (counts,)

    partition_counts = map_partitions(
        docs.select(_text_as_binary()), count_partition, "counts array<bigint>"
    )
    totals = dict(
        partition_counts.select(F.posexplode("counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    return [totals.get(bucket, 0) for bucket in range(featurizer.buckets)]


def compute_bucket_log_ratios(
    source_counts: list[int], target_counts: list[int]
) -> np.ndarray:
    """Return each bucket's log ratio of target to source frequency, with add-one smoothing."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source_counts, target_counts)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source_counts, target_counts)
    )
    return np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, featurizer: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Weight each document by the mean log ratio of its features, rounded down.

    Returns ``row_key, n_words, n_features, weight``.
    """
    log_ratios = compute_bucket_log_ratios(
        count_features_by_bucket(docs, featurizer),
        count_features_by_bucket(target, featurizer),
    )

    def compute_weight(text: bytes) -> tuple[int, int, int]:
        n_words, buckets = featurizer.of(text)
        return (
            n_words,
            len(buckets),
            int(log_ratios[buckets].sum()) // max(len(buckets), 1),
        )

    return map_columns(
        docs.select(row_key(), _text_as_binary()),
        vectorize_row_function(compute_weight),
        reads=["text"],
        keeps=["row_key"],
        adds="n_words bigint, n_features bigint, weight bigint",
    )


def _gumbel_noise(seed: int) -> Column:
    hash_key = F.concat(F.lit(f"{seed}:"), F.concat_ws("", "row_key.doc_id"))
    uniform = (
        F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    featurizer: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample ``percent`` of the eligible documents, weighted by similarity to ``target``.

    Documents with at least ``min_words`` words are eligible, and the sample size is rounded down.

    Returns ``doc_id, n_features, weight, score, rank, kept, row_key`` for every row. Sampled rows
    are flagged ``kept`` and ranked from 1; the rest have a null rank. Ties are broken by ascending
    id, nulls last. Duplicate rows are counted and ranked separately.

    A text that is null or has no words has no features and a weight of 0. Texts are never
    truncated, and other columns are ignored. An empty target is treated as a uniform distribution,
    and empty input gives an empty result.
    """
    weights = compute_importance_weights(docs, target, featurizer)
    scored = weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    scored = materialize(scored, "scores")
    is_eligible = F.col("n_words") >= min_words
    eligible = scored.where(is_eligible)
    flagged = flag_top_k(eligible, percent * eligible.count() // 100, ties=["row_key"])
    sampled = add_global_rank(flagged.where("chosen"), [F.desc("score"), "row_key"])
    unsampled = scored.where(~is_eligible).unionByName(
        flagged.where("NOT chosen").drop("chosen")
    )
    return sampled.unionByName(unsampled, allowMissingColumns=True).select(
        "row_key.doc_id",
        *("n_features", "weight", "score", "rank"),
        F.isnotnull("rank").alias("kept"),
        "row_key",
    )
