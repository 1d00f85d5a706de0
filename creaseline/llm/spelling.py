"""Detect gibberish using hashed character trigrams learned from known-good texts.

Only letters seen in the training texts are scored, so text in an unseen script scores as neutral.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from creaseline.llm.batches import map_partitions
from creaseline.llm.text_features import encode_letters

BUCKET_BITS = 19
# Typical fraction of unseen trigrams in out-of-domain prose and in gibberish.
UNFAMILIAR_IN_PROSE = 0.2
UNFAMILIAR_IN_GIBBERISH = 0.85
# Trigrams within a text aren't independent, so cap the effective sample size.
OBSERVATIONS = 40
# Minimum training size in letters. Below this, most valid trigrams would still be unseen.
MIN_LETTERS = 10_000


def _buckets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each code point and of each trigram."""
    trigrams = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]) | np.uint64(1 << 63)
    hashes = (keys * np.uint64(0x9E3779B97F4A7C15) for keys in (codes, trigrams))
    return tuple((keys >> (64 - BUCKET_BITS)).view(np.int64) for keys in hashes)


@dataclass(frozen=True)
class SpellingModel:
    """A mask of the hash buckets that contain a letter or trigram from the training texts."""

    is_familiar: np.ndarray

    def gibberish(self, text: str) -> float:
        """Return the log-likelihood ratio of gibberish to prose, or 0 if nothing can be scored."""
        codes = encode_letters(text)
        letter_seen, trigram_seen = map(self.is_familiar.take, _buckets(codes))
        is_scored = (
            letter_seen[:-2] & letter_seen[1:-1] & letter_seen[2:] & (codes[1:-1] > 0)
        )
        n_scored = np.count_nonzero(is_scored)
        n_unseen = np.count_nonzero(is_scored & ~trigram_seen)
        unseen_weight = math.log(UNFAMILIAR_IN_GIBBERISH / UNFAMILIAR_IN_PROSE)
        seen_weight = math.log(
            (1 - UNFAMILIAR_IN_PROSE) / (1 - UNFAMILIAR_IN_GIBBERISH)
        )
        log_ratio = n_unseen * unseen_weight - (n_scored - n_unseen) * seen_weight
        return log_ratio * OBSERVATIONS / max(n_scored, OBSERVATIONS)


def fit_spelling_model(training_df: DataFrame) -> SpellingModel:
    """Fit a model on the ``text`` column. Each task emits one count per non-empty bucket."""

    def count_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for (text,) in rows:
            np.add.at(counts, np.concatenate(_buckets(encode_letters(text))), 1)
        return zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())

    partition_counts = map_partitions(
        training_df.select("text"), count_buckets, "bucket int, times bigint"
    )
    totals = partition_counts.groupBy("bucket").sum("times").toArrow()
    buckets, bucket_counts = (column.to_numpy() for column in totals.columns)
    is_familiar = np.zeros(2**BUCKET_BITS, bool)
    is_familiar[buckets] = bucket_counts.sum() >= 2 * MIN_LETTERS
    return SpellingModel(is_familiar)
