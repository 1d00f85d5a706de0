"""A word-level generalised suffix automaton that accepts every n-gram of the indexed items."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

from creaseline.llm.spans import Span

Word = bytes


class Occurrence(NamedTuple):
    """A matched window: its span, its item ids, and the length of the longest match ending there."""

    start: int
    end: int
    item_ids: set
    matched: int


class SuffixAutomaton:
    """Matches the word windows of many items against a text in a single linear-time pass.

    Each item is a tuple of its id, its words, and its window width in words. The automaton has
    fewer than two states per indexed word.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[Word], int]]):
        self._arcs: list[dict[Word, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._mark_windows(items)
        self._narrowest = min((width for _, words, width in items if words), default=1)
        self.widest = max((width for _, _, width in items), default=1)

    def _add_state(
        self, max_length: int, transitions: dict[Word, int], suffix_link: int
    ) -> int:
        self._arcs.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._arcs) - 1

    def _solid_target(self, state: int, word: Word) -> int:
        """Follow a transition, cloning its target first if that also represents longer n-grams."""
        target = self._arcs[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, dict(self._arcs[target]), self._link[target]
        )
        self._link[target] = clone
        while state >= 0 and self._arcs[state].get(word) == target:
            self._arcs[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: Word) -> int:
        if word in self._arcs[state]:
            return self._solid_target(state, word)
        new_state = self._add_state(self._longest[state] + 1, {}, 0)
        while state >= 0 and word not in self._arcs[state]:
            self._arcs[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _mark_windows(
        self, items: Sequence[tuple]
    ) -> list[tuple[tuple[int, set], ...]]:
        """Return, for each state, the width and item ids of every window that can end there."""
        direct_windows: dict[int, dict[int, set]] = {}
        for item_id, words, width in items:
            state = 0
            for prefix_length, word in enumerate(words, start=1):
                state = self._arcs[state][word]
                while self._longest[self._link[state]] >= width:
                    state = self._link[state]
                if prefix_length >= width:
                    direct_windows.setdefault(state, {}).setdefault(width, set()).add(
                        item_id
                    )
        windows = [()] * len(self._arcs)
        for state in sorted(range(1, len(self._arcs)), key=self._longest.__getitem__):
            windows[state] = windows[self._link[state]] + tuple(
                direct_windows.get(state, {}).items()
            )
        return windows

    def occurrences(self, words: Iterable[Word]) -> Iterator[Occurrence]:
        """Yield every item window found in ``words``, ordered by end position."""
        arcs = self._arcs
        links = self._link
        max_lengths = self._longest
        min_width = self._narrowest
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in arcs[state]:
                state = links[state]
                match_length = max_lengths[state]
            state = arcs[state].get(word, 0)
            if state:
                match_length += 1
                if match_length >= min_width:
                    for width, item_ids in self._windows[state]:
                        if width <= match_length:
                            yield Occurrence(end - width, end, item_ids, match_length)

    def exposed(self, words: Sequence[Word], spans: Sequence[Span]) -> Iterator[Span]:
        """Yield the new matches formed by removing ``spans``, removing those too until none remain.

        Only the words around each new gap are rescanned, so time is linear at any nesting depth.
        """
        prev_pos, next_pos = {}, {}

        def iter_neighbours(
            pos: int, skips: dict[int, int], step: int
        ) -> Iterator[int]:
            for _ in range(self.widest - 1):
                if 0 <= pos < len(words):
                    yield pos
                    pos = skips.get(pos, pos + step)

        while spans:
            gaps = [
                (prev_pos.get(start, start - 1), next_pos.get(end - 1, end))
                for start, end in spans
            ]
            next_pos.update(gaps)
            prev_pos.update((right, left) for left, right in gaps)
            matched, spans = set(), []
            for left, right in gaps:
                context = sorted(
                    [
                        *iter_neighbours(left, prev_pos, -1),
                        *iter_neighbours(right, next_pos, 1),
                    ]
                )
                for window in self.occurrences(words[pos] for pos in context):
                    matched.update(context[window.start : window.end])
            for pos in sorted(matched):
                start = spans.pop()[0] if prev_pos.get(pos, pos - 1) in matched else pos
                spans.append((start, pos + 1))
            yield from spans
