"""Min-max hashing of word shingles (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two values per hash evaluation,
and their negative correlation slightly reduces the variance of the estimate.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Odd multipliers from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)
# Number of shingles permuted at a time, sized to fit in the CPU cache.
_CHUNK_SIZE = 256


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _SCRAMBLER
    return values ^ (values >> 31)


def _words(text: str) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.encode().lower().split()


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes sketches of a text's set of shingles, each ``shingle_words`` words long.

    A shorter text forms a single shingle. The ``2 * permutations`` values are split into LSH bands
    of ``band_rows``. Each band holds only minima or only maxima, so its rows are independent. With
    the defaults, two sets with similarity 0.8 share no band with probability below 1 in 100,000.
    """

    shingle_words: int = 5
    permutations: int = 256
    band_rows: int = 8

    def __post_init__(self):
        if self.permutations % 32 or self.permutations % self.band_rows:
            raise ValueError("permutations must be a multiple of 32 and of band_rows.")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        seeds = np.arange(1, self.permutations + 1, dtype=np.uint64) * _GOLDEN
        return _mix_hash(seeds).astype(np.uint32) | 1

    @cached_property
    def _row_factors(self) -> np.ndarray:
        return _mix_hash(np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)) | 1

    def shingles(self, text: str) -> set[bytes]:
        """Return the full shingle set as space-joined words."""
        words = _words(text)
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(width)))))

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the full shingle set as sorted, distinct 64-bit hashes."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, _words(text)), np.uint64)
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * _GOLDEN + word_hashes[offset:]
        hashes = np.sort(_mix_hash(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _extremes(self, hashes: np.ndarray) -> np.ndarray:
        odd_hashes = hashes.astype(np.uint32)[:, None] | 1
        extremes = np.tile(odd_hashes[0] * self._multipliers, (2, 1))
        for start in range(0, len(odd_hashes), _CHUNK_SIZE):
            permuted = odd_hashes[start : start + _CHUNK_SIZE] * self._multipliers
            np.minimum(extremes[0], permuted.min(axis=0), out=extremes[0])
            np.maximum(extremes[1], permuted.max(axis=0), out=extremes[1])
        return extremes.ravel()

    def sketch(
        self, text: str
    ) -> tuple[int, bytes | None, bytes | None, np.ndarray | None]:
        """Return the shingle count, set digest, signature (one bit per min and max) and band keys."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None, None
        values = _mix_hash(self._extremes(hashes) * self._row_factors)
        signature = np.packbits(values.view(np.int64) < 0).tobytes()
        band_keys = values.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return len(hashes), xxh3_128_digest(hashes), signature, band_keys

    def most_differing_bits(self, similarity: float) -> float:
        """Return the Hamming distance cutoff for a similarity: the mean plus six standard deviations."""
        num_bits = 2 * self.permutations
        mismatch_prob = (1 - similarity) / 2
        return (
            num_bits * mismatch_prob
            + 6 * (num_bits * mismatch_prob * (1 - mismatch_prob)) ** 0.5
        )
