"""The first transducer of a SentencePiece cascade: rewrite rules, then whitespace handling.

It has exactly one path per text, so it is applied directly without a search.
"""

import re
from collections.abc import Iterable

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

# The symbol that represents a space in SentencePiece models.
SPACE_MARK = "▁"
# Bit masks for the fields of a 32-bit unit in the model's double-array trie.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_ENDS_RULE = 1 << 8
_WIDE_OFFSET = 1 << 9


def build_alternation_pattern(strings: Iterable[str]) -> str:
    """Build a longest-match regex for the given strings. It never matches if there are none."""
    return "|".join(map(re.escape, sorted(strings, reverse=True))) or "(?!)"


def _decode_trie_offset(unit: int) -> int:
    return (unit >> 10) << (8 if unit & _WIDE_OFFSET else 0)


class CharacterMap:
    """Applies rewrite rules such as NFKC by leftmost-longest match, skipping ``spared`` strings.

    The model stores the rules as an automaton over UTF-8 bytes. It is traversed directly, since
    expanding its hundreds of thousands of rules would take a hundred times the memory.
    """

    def __init__(self, charsmap: bytes, spared: Iterable[str] = ()):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).tolist()
        self._outputs, self._start = charsmap[4 + trie_size :], _decode_trie_offset(
            self._units[0]
        )
        ascii_triggers = re.escape(
            "".join(filter(self._acts_within_ascii, map(chr, range(128))))
        )
        self._openings = re.compile(
            rf"(?P<spared>{build_alternation_pattern(spared)})|[{ascii_triggers}\x80-\U0010ffff]|.(?=[^\0-\x7f])",
            re.DOTALL,
        )

    def _follow(self, state: int, character: str) -> tuple[int, bool] | None:
        """Return the next state and whether a rule ends there, or None if there is no arc."""
        for byte in character.encode():
            unit = self._units[state ^ byte]
            if unit & _LABEL != byte:
                return None
            state ^= byte ^ _decode_trie_offset(unit)
        return state, bool(unit & _ENDS_RULE)

    def _acts_within_ascii(self, character: str) -> bool:
        """Return whether a rule can start at this character when ASCII or the end of text follows."""
        if not (arc := self._follow(self._start, character)):
            return False
        state, ends_rule = arc
        return ends_rule or any(self._follow(state, chr(code)) for code in range(128))

    def _longest_rule(self, text: str, start: int) -> tuple[int, str]:
        """Return the end offset and output of the longest rule matching at ``start``.

        If no rule matches, one character passes through unchanged.
        """
        state = self._start
        longest_match = (start + 1, text[start])
        for pos in range(start, len(text)):
            if not (arc := self._follow(state, text[pos])):
                break
            state, ends_rule = arc
            if ends_rule:
                output_start = self._units[state] & _VALUE
                longest_match = (
                    pos + 1,
                    self._outputs[
                        output_start : self._outputs.index(0, output_start)
                    ].decode(),
                )
        return longest_match

    def __call__(self, text: str) -> str:
        parts, pos = [], 0
        while match := self._openings.search(text, pos):
            parts.append(text[pos : match.start()])
            if match["spared"]:
                pos, output = match.end(), match["spared"]
            else:
                pos, output = self._longest_rule(text, match.start())
            parts.append(output)
        return "".join([*parts, text[pos:]])


class Normaliser:
    """A model's normaliser or denormaliser. ``spared`` strings are exempt from its rewrite rules."""

    def __init__(self, spec: NormalizerSpec, spared: Iterable[str] = ()):
        self.leading_space = spec.add_dummy_prefix
        self.squeeze_spaces = spec.remove_extra_whitespaces
        self._space = SPACE_MARK if spec.escape_whitespaces else " "
        charsmap = spec.precompiled_charsmap
        self._rewrite = CharacterMap(charsmap, spared) if charsmap else str

    def __call__(self, text: str) -> str:
        prefix = " " if text and self.leading_space else ""
        text = self._rewrite(text)
        if self.squeeze_spaces:
            text = re.sub(" +", " ", text).lstrip(" ")
        escaped = (prefix + text).replace(" ", self._space)
        return escaped.rstrip(self._space) if self.squeeze_spaces else escaped
