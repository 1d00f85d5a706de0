"""Compute exact token counts for every prefix of a text, for a byte-level BPE tokenizer.

Removing the last token from an encoding gives the encoding of a shorter prefix. So within a chunk
``count[end] = count[end - length of the last token] + 1``, and one pass computes all the counts.
Truncation and token budget queries are then Spark expressions on that array, with no re-encoding.

Counts are not monotonic: "th" + "e" can be fewer tokens than "th". Truncating an encoding to n
tokens therefore may not give the longest prefix that fits in n tokens, but the prefix counts do.
"""

import json
import re
import string
from collections.abc import Sequence
from itertools import accumulate
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from creaseline.errors import ConfigurationError
from creaseline.llm.batches import map_columns
from creaseline.llm.documents import text_or_empty
from creaseline.llm.lattice import Lattice, MergeRules
from creaseline.llm.word_memo import CachedWordEncoder

# ASCII-only version of the ByteLevel pre-tokenizer regex; see _AsciiProxyMap.
_PRETOKENIZER_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class _AsciiProxyMap(dict):
    """Maps a code point to an ASCII character that the pre-tokenizer splits the same way.

    Probes the tokenizer library directly, since regex engines differ in their Unicode versions.
    """

    def __missing__(self, code: int) -> str:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        matching_probes = (
            probe for probe in "a0\t" if len(pre_tokenize(probe + chr(code))) == 1
        )
        self[code] = chr(code) if code < 128 else next(matching_probes, "!")
        return self[code]


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up back to the unprintable bytes they represent in ByteLevel."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))


def _borders() -> np.ndarray:
    """Return a mask of the byte pairs that are a chunk boundary in every text and its prefixes."""
    boundaries = np.zeros((256, 256), bool)
    boundaries[:, list(string.whitespace.encode())] = True
    space_last_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    boundaries[space_last_bytes] = False
    alphanumeric = (string.ascii_letters + string.digits).encode()
    boundaries[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
    return boundaries


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ConfigurationError("Prefix counts need a plain byte-level BPE tokenizer.")


class PrefixTokenCounter:
    """Counts prefix tokens from a ``tokenizer.json``. Its size depends only on the vocabulary."""

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_bytes())
        _check_supported(spec)
        alphabet, model = _byte_alphabet(), spec["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {
            (left.translate(alphabet), right.translate(alphabet)): rank
            for rank, (left, right) in enumerate(merges)
        }
        tokens = {token.translate(alphabet): 0.0 for token in model["vocab"]}
        self._lattice = Lattice(tokens, rules=MergeRules(ranks))
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._stand_ins = _AsciiProxyMap()
        self._memo = CachedWordEncoder(self._word_steps, _borders(), pa.int16())

    def _chunk_counts(self, chunk: str, base_count: int) -> list[int]:
        """Return the token count after each character of a chunk, starting from ``base_count``."""
        byte_chars = chunk.encode().decode("latin-1")
        counts = [base_count]
        for last_token in self._lattice.compose(byte_chars):
            counts.append(counts[-len(last_token)] + 1)
        if len(byte_chars) == len(chunk):
            return counts[1:]
        return [counts[end] for end in accumulate(map(len, map(str.encode, chunk)))]

    def _word_steps(self, word: str) -> list[int]:
        """Return the token count delta at each character of a sequence of complete chunks."""
        counts, running_total, n_spaces = [0], 0, 0
        for chunk in _PRETOKENIZER_PATTERN.findall(
            word if word.isascii() else word.translate(self._stand_ins)
        ):
            start = len(counts) - 1
            counts += self._chunk_counts(
                word[start : start + len(chunk)], running_total
            )
            base_count = running_total
            running_total = counts[-1]
            if chunk in _LONG_CONTRACTIONS:
                # A truncated contraction is two tokens: an apostrophe and a letter.
                counts[start + 2] = base_count + 2
            if n_spaces and chunk[0] in string.whitespace:
                # The last character of a whitespace run only splits off once non-whitespace follows.
                space_run = word[start - n_spaces : start + 1]
                counts[start + 1] = self._chunk_counts(
                    space_run, counts[start - n_spaces]
                )[-1]
            n_spaces = len(chunk) if chunk[-1] in string.whitespace else 0
        return list(map(sub, counts[1:], counts))

    def _around_specials(self, text: str) -> list[tuple[str, int]]:
        """Split a text into segments, each with the length of the special token that ends it.

        A special token is treated as ordinary text until its last character.
        """
        segments, start = [], 0
        for match in self._special.finditer(text):
            segments.append((text[start : match.end() - 1], len(match[0])))
            start = match.end()
        return [*segments, (text[start:], 0)]

    def counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return, for each text, the token count of ``text[:n]`` for n from 0 to its length."""
        segments_by_text = [self._around_specials(text) for text in texts]
        deltas = iter(
            self._memo(
                [segment for segments in segments_by_text for segment, _ in segments]
            )
        )
        counts_by_text = [np.zeros(len(text) + 1, np.int32) for text in texts]
        for counts, segments in zip(counts_by_text, segments_by_text):
            start = 0
            for segment, special_length in segments:
                end = start + len(segment) + 1
                counts[start + 1 : end] = counts[start] + np.cumsum(next(deltas).values)
                if special_length:
                    counts[end], start = counts[end - special_length] + 1, end
        return counts_by_text


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, text, prefix_tokens``, where entry n counts tokens in the first n code points.

    Special tokens in a text count as one token each, and none are added. A null text becomes empty,
    with counts ``[0]``. Time and memory are linear in text length. Each input row produces one
    output row, including null ids and duplicates. Other columns are ignored, and empty input gives
    empty output.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PrefixTokenCounter(tokenizer_path)
    )
    return map_columns(
        docs.select("doc_id", text_or_empty()),
        lambda texts: [counter.value.counts(texts.to_pylist())],
        reads=["text"],
        keeps=["doc_id", "text"],
        adds="prefix_tokens array<int>",
    )


def total_tokens() -> Column:
    """Return the token count of the full text from the ``prefix_tokens`` column."""
    return F.element_at("prefix_tokens", -1).cast("bigint")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or the full text if shorter."""
    position = F.least(F.lit(n_chars), F.size("prefix_tokens") - 1)
    return F.get("prefix_tokens", position.cast("int")).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix that has at most ``budget`` tokens."""
    valid_lengths = F.transform(
        "prefix_tokens", lambda n_tokens, length: F.when(n_tokens <= budget, length)
    )
    return F.array_max(valid_lengths).cast("bigint")


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of the text that has at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget).cast("int"))
