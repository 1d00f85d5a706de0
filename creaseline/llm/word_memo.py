"""Encode texts word by word, caching the expensive computation for each distinct word."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_BYTES = 48 * 1024 * 1024


class CachedWordEncoder:
    """Encodes texts as integer lists by concatenating the ``encode_word`` result for each word.

    ``boundaries[a, b]`` is true if a word ends between the UTF-8 bytes a and b. Results are cached
    in Arrow arrays, which use a fifth of the memory of a dict. The cache is cleared when full.
    """

    def __init__(
        self,
        encode_word: Callable[[str], Sequence[int]],
        boundaries: np.ndarray,
        kind: pa.DataType,
    ):
        self._work_out = encode_word
        self._borders = boundaries.ravel()
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(kind))

    def _split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words, and each text's start offset in it plus the end offset."""
        encoded = [text.encode() for text in texts]
        utf8_bytes = np.frombuffer(b"".join(encoded), np.uint8)
        text_starts = np.cumsum([0, *map(len, encoded)])
        is_start = np.ones(len(utf8_bytes) + 1, bool)
        is_start[1:-1] = self._borders[
            utf8_bytes[:-1].astype(np.uint16) << 8 | utf8_bytes[1:]
        ]
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = pa.py_buffer(word_starts), pa.py_buffer(utf8_bytes)
        words = pa.StringArray.from_buffers(len(word_starts) - 1, *buffers)
        return words, np.searchsorted(word_starts, text_starts)

    def _places(self, distinct: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if self._words.nbytes + self._results.nbytes > REMEMBERED_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        batch_indices = pc.index_in(self._words, distinct)
        cache_indices = np.full(len(distinct), -1, np.int32)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        new_results = pa.array(
            map(self._work_out, new_words.to_pylist()), self._results.type
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, new_results])
        return cache_indices

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        words, text_offsets = self._split(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._places(encoded.dictionary)
        word_results = self._results.take(cache_indices).take(encoded.indices)
        return pa.ListArray.from_arrays(
            word_results.offsets.take(text_offsets), word_results.values
        )
