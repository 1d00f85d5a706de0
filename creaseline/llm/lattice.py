"""Shortest-path search over the lattice of a text's segmentations into vocabulary pieces."""

from itertools import pairwise
from math import inf

# Maximum number of arcs and weights cached per worker: about 50 MB.
REMEMBERED_ARCS = 700_000


class MergeRules:
    """BPE merge rules as an acceptor of piece sequences, whose state is the previous piece.

    A sequence is a valid BPE output if and only if every adjacent pair, encoded in isolation, yields
    the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, ranks: dict[tuple[str, str], float]):
        self._ranks = ranks
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return ``(first part, last part, next merge rank)`` for each step of merging a piece.

        The list is empty if the merge rules never produce the piece.
        """
        if piece not in self._histories:
            parts, steps, rank = list(piece), [], 0.0
            while rank < inf:
                ranks = [self._ranks.get(pair, inf) for pair in pairwise(parts)]
                rank = min(ranks, default=inf)
                steps.append((parts[0], parts[-1], rank))
                if rank < inf:
                    index = ranks.index(rank)
                    parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece] = steps if len(parts) == 1 else []
        return self._histories[piece]

    def accepts(self, before: str, piece: str) -> bool:
        """Return whether both pieces are fully merged before any merge across their boundary applies."""
        right = self._history(piece)
        if not before or not right:
            return bool(right)
        left, i, j = self._history(before), 0, 0
        while True:
            (_, last, left_rank), (first, _, right_rank) = left[i], right[j]
            boundary_rank = self._ranks.get((last, first), inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


class _LazyArcWeights(dict):
    """An arc's weights keyed by the previous piece, computed and cached on first access."""

    __slots__ = ("_lattice", "_piece")

    def __init__(self, lattice: "Lattice", piece: str):
        self._lattice, self._piece = lattice, piece

    def __missing__(self, before: str) -> float:
        weight = self[before] = self._lattice.weigh(before, self._piece)
        return weight


class Lattice:
    """A transducer from symbols to pieces, weighted in the tropical semiring.

    Costs are summed along a path and minimized across paths. Each piece is an arc with a cost, and
    an out-of-vocabulary symbol gets an arc with ``fallback_cost``. States are expanded lazily as the
    input reaches them. When composed with ``rules``, all costs must be non-negative.
    """

    def __init__(
        self,
        costs: dict[str, float],
        fallback_cost: float = 0.0,
        rules: MergeRules | None = None,
    ):
        self._costs = costs
        self._fallback_cost = fallback_cost
        self._rules = rules
        self._unfinished = {
            piece[:end] for piece in costs for end in range(1, len(piece))
        }
        self._forget()

    def _forget(self) -> None:
        self._steps: dict[str, tuple[str, list]] = {}
        self._arcs: dict[str, tuple[str, int, _LazyArcWeights]] = {}
        self._remembered = 0

    def weigh(self, before: str, piece: str) -> float:
        """Return the cost of ``piece`` following ``before``, which is ``""`` at the start of a text."""
        self._remembered += 1
        if self._remembered > REMEMBERED_ARCS:
            self._forget()
        allowed = not self._rules or self._rules.accepts(before, piece)
        return self._costs.get(piece, self._fallback_cost) if allowed else inf

    def _expand(self, consumed: str) -> tuple[str, list]:
        """Return the longest suffix that is a proper prefix of a piece, and the arcs ending here."""
        suffixes = [consumed[start:] for start in range(len(consumed))]
        state = next((suffix for suffix in suffixes if suffix in self._unfinished), "")
        arcs = [
            self._arcs.setdefault(
                piece, (piece, -len(piece), _LazyArcWeights(self, piece))
            )
            for piece in suffixes
            if piece in self._costs or len(piece) == 1
        ]
        self._remembered += 1 + len(arcs)
        self._steps[consumed] = state, arcs
        return state, arcs

    def compose(self, symbols: str) -> list[str]:
        """Return the last piece on the shortest path for each non-empty prefix of ``symbols``."""
        transitions = self._steps
        state = ""
        last_pieces = [""]
        distances = [0.0]
        lower_bound = 0.0 if self._rules else -inf
        for symbol in symbols:
            state, arcs = transitions.get(state + symbol) or self._expand(
                state + symbol
            )
            best_cost, best_piece = inf, symbol
            for piece, offset, weights in arcs:
                cost = distances[offset] + weights[last_pieces[offset]]
                if cost < best_cost:
                    best_cost, best_piece = cost, piece
                    if cost == lower_bound:
                        break
            last_pieces.append(best_piece)
            distances.append(best_cost)
        return last_pieces[1:]

    def shortest_path(self, symbols: str) -> list[str]:
        """Return the pieces on the lowest-cost path that consumes all of ``symbols``."""
        last_pieces = self.compose(symbols)
        end = len(symbols)
        pieces = []
        while end:
            pieces.append(last_pieces[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]
