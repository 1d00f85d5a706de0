"""Language-agnostic text statistics for distinguishing prose from low-quality text."""

import math
import re
import sys
import unicodedata
from collections import Counter
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np

_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
# Lexical diversity is measured per window, since any long text repeats most of its words.
DIVERSITY_WINDOW_WORDS = 100
# Punctuation used in ordinary sentences.
_SENTENCE_PUNCTUATION = ".,;:?'\"()-’“”«»。、，"
# Thai, Lao, Burmese, Khmer, kana and Han have no spaces, so treat up to five characters as a word.
_UNSPACED_WORD = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{1,5}[。、，]?"
)


class TextFeatures(NamedTuple):
    """Input features for the quality classifier. All remain stable for very long texts."""

    brevity: float
    log_word_length: float
    capitals: float
    digits: float
    punctuation: float
    symbols: float
    words_ending_in_symbols: float
    distinct_words: float
    repeats_of_top_word: float
    repeated_lines: float


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if character.isnumeric():
        return _DIGIT
    return _PUNCTUATION if character in _SENTENCE_PUNCTUATION else _SYMBOL


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup from code point to class. Only the first four Unicode planes have letters."""
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    classes[:0x40000] = [_classify_character(chr(code)) for code in range(0x40000)]
    return classes


def encode_letters(text: str) -> np.ndarray:
    """Return the lowercased code points, zero-padded at both ends, with non-letters set to zero."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    return np.where(_build_character_classes().take(codes) == _LETTER, codes, 0).astype(
        np.uint64
    )


def extract_text_features(text: str) -> TextFeatures | None:
    """Compute features over the full text, or return None if it has no words."""
    text = text if text.isascii() else _UNSPACED_WORD.sub(r"\g<0> ", text)
    words = text.split()
    if not words:
        return None
    classes = _build_character_classes().take(
        np.frombuffer(f"{text} ".encode("utf-32-le"), np.uint32)
    )
    counts = np.bincount(classes, minlength=len(_CLASSES)).tolist()
    n_non_space = len(classes) - counts[_SPACE]
    symbol_endings = np.count_nonzero(
        (classes[:-1] == _SYMBOL) & (classes[1:] == _SPACE)
    )
    lines = [line for line in text.splitlines() if line]
    return TextFeatures(
        brevity=len(words) ** -0.5,
        log_word_length=math.log(n_non_space / len(words)),
        capitals=counts[_CAPITAL] / n_non_space,
        digits=counts[_DIGIT] / n_non_space,
        punctuation=counts[_PUNCTUATION] / n_non_space,
        symbols=counts[_SYMBOL] / n_non_space,
        words_ending_in_symbols=symbol_endings / len(words),
        distinct_words=sum(
            len(set(window)) for window in batched(words, DIVERSITY_WINDOW_WORDS)
        )
        / len(words),
        repeats_of_top_word=(max(Counter(words).values()) - 1) / len(words),
        repeated_lines=1 - len(set(lines)) / len(lines),
    )
