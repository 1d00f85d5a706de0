"""Pre-screen texts in one pass for n-gram overlap with a benchmark of any size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.key_filter import KeyFilter
from creaseline.runtime.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(
    words: Sequence[bytes], max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width up to ``max_width`` with the hash of the n-gram at each start position."""
    word_hashes = ngram_hashes = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for width in range(1, max_width + 1):
        yield width, (ngram_hashes >> 1).view(np.int64)
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[width:]


def screened(
    docs: DataFrame,
    items: DataFrame,
    tokenize: Callable[[str], list[bytes]],
    get_window_width: Callable[[int], int],
) -> DataFrame:
    """Add ``n_words`` and ``is_suspect``, which flags texts that may contain an item's window.

    False positives are possible, but false negatives are not. ``get_window_width`` maps an item's
    word count to its window width.
    """

    def hash_windows(text: str | None) -> tuple[int, np.ndarray]:
        words = tokenize(text or "")
        return list(_hash_ngrams(words, get_window_width(len(words))))[-1]

    schema = "width int, keys array<bigint>"
    item_windows = map_columns(
        items,
        vectorize_row_function(hash_windows),
        reads=["text"],
        keeps=[],
        adds=schema,
    )
    item_windows = materialize(item_windows.where("size(keys) > 0"), "windows")
    widths = {width for (width,) in item_windows.select("width").distinct().collect()}
    key_filter = KeyFilter.of(item_windows.selectExpr("explode(keys) AS key"))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(key_filter)

    def screen_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # An n-gram spanning two texts can at worst cause a false positive for the first.
        tokenized = [tokenize(text or "") for text in texts.to_pylist()]
        lengths = np.array(list(map(len, tokenized)))
        is_suspect = np.zeros(len(tokenized), bool)
        for width, keys in _hash_ngrams(
            list(chain(*tokenized)), max(widths, default=0)
        ):
            if width in widths:
                starts = broadcast_filter.value.passing(keys)
                is_suspect[np.searchsorted(lengths.cumsum(), starts, side="right")] = (
                    True
                )
        return lengths, is_suspect

    schema = "n_words bigint, is_suspect boolean"
    return map_columns(
        docs, screen_batch, reads=["text"], keeps=docs.columns, adds=schema
    )
