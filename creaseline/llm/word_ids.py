"""Tokenize a batch of texts into a flat array of word ids, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Reserved ids: BOUNDARY ends each text and starts the next; NO_WORD is never assigned to a word.
BOUNDARY, NO_WORD = 0, 1
ID_BITS = 31
# The arrays built from a batch use about 50 times as much memory as its texts.
BATCH_BYTES = 2 * 1024 * 1024

_SEPARATORS = r"[^\pL\pM\pN ]+"
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class TokenizedBatch(NamedTuple):
    """The ids of all words and boundaries, each with the index of its text in the batch."""

    ids: np.ndarray
    text_no: np.ndarray

    def back(self, lag: int) -> np.ndarray:
        """Return the id ``lag`` positions earlier in the same text, or ``BOUNDARY`` if none."""
        lagged = np.roll(self.ids, 1)
        for _ in range(lag - 1):
            lagged = np.where(
                np.roll(self.ids, 1) == BOUNDARY, BOUNDARY, np.roll(lagged, 1)
            )
        return lagged


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase alphanumeric words in any script and hash each to a 31-bit id."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATORS, " ")
    word_lists = pc.split_pattern(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 "), " "
    )
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    ids = (hashes % (2**ID_BITS - 2) + 2).astype(np.int32)[encoded.indices.to_numpy()]
    parent_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    lengths = np.bincount(parent_indices, minlength=len(texts))
    text_indices = np.repeat(np.arange(len(texts)), lengths + 1)
    return TokenizedBatch(np.insert(ids, lengths.cumsum(), BOUNDARY), text_indices)


def pack_pair_keys(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a single int64 key."""
    return (np.asarray(first, np.int64) << ID_BITS) + second
