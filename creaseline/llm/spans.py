"""Utilities for half-open ``(start, end)`` ranges of words or code points."""

from collections.abc import Iterable

Span = tuple[int, int]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def replaced(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace each span of ``text``. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(replacements):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
