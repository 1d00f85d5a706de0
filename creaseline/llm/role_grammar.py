"""Repair a sequence of chat roles with an error-correcting generalised LR parser (Tomita, 1985).

The parser explores every shift and reduction of the LR(0) automaton, and may also delete a turn,
change its role or insert one. Parses are stored in a graph-structured stack: stacks share common
prefixes, and those with the same top state share that node. Parses that reach the same edge of a
top node have identical continuations, so only the one with the lowest ``(cost, audit)`` is kept.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

# Terminals are role initials. A chat is either empty, or an optional system turn followed by one
# or more complete user/assistant exchanges.
GRAMMAR_RULES = (
    ("Accepted", ("Chat",)),
    ("Chat", ()),
    ("Chat", ("Opening", "Exchanges")),
    ("Opening", ()),
    ("Opening", ("s",)),
    ("Exchanges", ("Exchange",)),
    ("Exchanges", ("Exchanges", "Exchange")),
    ("Exchange", ("u", "a")),
)
ROLE_INITIALS = "sua"
# Roles that an edit may assign to a turn.
SPEAKER_ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Penalty for keeping a turn, keyed by its error's initial. Turns with other errors are deleted.
NO_ERROR = "-"
ERROR_PENALTIES = {NO_ERROR: 0, "t": 5}

Item = tuple[str, tuple[str, ...], int]


def _closure(items: set[Item]) -> frozenset[Item]:
    next_symbols = {body[dot] for _, body, dot in items if dot < len(body)}
    predicted_items = {
        (head, body, 0) for head, body in GRAMMAR_RULES if head in next_symbols
    }
    return (
        frozenset(items)
        if predicted_items <= items
        else _closure(items | predicted_items)
    )


def _build_lr0_automaton() -> tuple[list[dict[str, int]], list[list[tuple[str, int]]]]:
    """Return each LR(0) state's transitions by symbol and its ``(head, length)`` reductions."""
    states = [_closure({(*GRAMMAR_RULES[0], 0)})]
    transitions = []
    for state in states:
        transitions.append({})
        for symbol in sorted({body[dot] for _, body, dot in state if dot < len(body)}):
            kernel = {
                (h, body, dot + 1)
                for h, body, dot in state
                if symbol in body[dot : dot + 1]
            }
            if _closure(kernel) not in states:
                states.append(_closure(kernel))
            transitions[-1][symbol] = states.index(_closure(kernel))
    return transitions, [
        [(h, dot) for h, body, dot in sorted(s) if dot == len(body)] for s in states
    ]


_MOVES, _REDUCTIONS = _build_lr0_automaton()
_EXPECTS_TURN = [
    not transitions.keys().isdisjoint(ROLE_INITIALS) for transitions in _MOVES
]


class Stack(NamedTuple):
    """An immutable parser stack: the top automaton state and a link to the stack below it."""

    state: int
    below: "Stack | None"


class Repair(NamedTuple):
    """An edit sequence: its total cost, its edit codes (``audit``) and resulting role initials."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, edit: str, role: str = "", penalty: int = 0) -> "Repair":
        """Return a copy of this repair with ``edit`` appended."""
        return Repair(
            self.cost + EDIT_COSTS[edit] + penalty, self.audit + edit, self.roles + role
        )


class StackGraph:
    """Graph-structured stack at one input position: top states, their edges and their repairs."""

    def __init__(
        self,
        parses: Iterable[tuple[Stack, Repair]] = (),
        insertable_roles: Iterable[str] = (),
    ):
        self.tops: dict[int, dict[Stack | None, Repair]] = defaultdict(dict)
        self._insertable = insertable_roles
        for stack, repair in parses:
            self._merge(stack, repair)

    def _merge(self, stack: Stack, repair: Repair) -> None:
        """Add a parse if it is the best for its edge, then apply all reductions and insertions."""
        edges = self.tops[stack.state]
        if stack.below in edges and edges[stack.below] <= repair:
            return
        edges[stack.below] = repair
        for head, length in _REDUCTIONS[stack.state]:
            base = stack
            for _ in range(length):
                base = base.below
            if head in _MOVES[base.state]:
                self._merge(Stack(_MOVES[base.state][head], base), repair)
        for role in self._insertable:
            self._shift(stack, repair, INSERT, role)

    def _shift(
        self, stack: Stack, repair: Repair, edit: str, role: str, penalty: int = 0
    ) -> None:
        if role in _MOVES[stack.state]:
            self._merge(
                Stack(_MOVES[stack.state][role], stack),
                repair.then(edit, role, penalty),
            )

    def waiting(self) -> Iterator[tuple[Stack, Repair]]:
        """Yield the parses that can shift another turn."""
        for state, edges in self.tops.items():
            if _EXPECTS_TURN[state]:
                yield from (
                    (Stack(state, below), repair) for below, repair in edges.items()
                )

    def after(self, role_initial: str, error_code: str) -> "StackGraph":
        """Return the graph after consuming one turn, allowing insertions before it."""
        next_graph = StackGraph()
        for stack, repair in StackGraph(self.waiting(), SPEAKER_ROLES).waiting():
            if error_code in ERROR_PENALTIES:
                next_graph._shift(
                    stack, repair, KEEP, role_initial, ERROR_PENALTIES[error_code]
                )
                for role in SPEAKER_ROLES:
                    next_graph._shift(
                        stack, repair, REROLE, role, ERROR_PENALTIES[error_code]
                    )
            next_graph._merge(stack, repair.then(DELETE))
        return next_graph

    def accepted(self) -> Repair:
        """Return the best repair for a conversation that ends at this position."""
        return StackGraph(self.waiting(), SPEAKER_ROLES).tops[_MOVES[0]["Chat"]][
            _INITIAL_STACK
        ]


_INITIAL_STACK = Stack(0, None)
# The grammar is only left-recursive, so just these few stacks can occur between two turns.
# A boundary state is an index into this list, or END for the end of the conversation.
_BOUNDARY_STATES = [
    stack
    for stack, _ in StackGraph([(_INITIAL_STACK, Repair())], ROLE_INITIALS).waiting()
]
START = _BOUNDARY_STATES.index(_INITIAL_STACK)
END = len(_BOUNDARY_STATES)


@lru_cache(maxsize=4096)
def repairs(initials: str, faults: str, entry: int = START) -> dict[int, Repair]:
    """Return a chunk of turns' best repair for each boundary state reachable from ``entry``."""
    graph = StackGraph([(_BOUNDARY_STATES[entry], Repair())])
    for role_initial, error_code in zip(initials, faults, strict=True):
        graph = graph.after(role_initial, error_code)
    repairs_by_exit = {
        _BOUNDARY_STATES.index(stack): repair for stack, repair in graph.waiting()
    }
    return repairs_by_exit | {END: graph.accepted()}


class BoundaryTransition(NamedTuple):
    """The best path through a chunk of turns between two boundary states.

    ``order`` is the sort rank of the path's audit string.
    """

    entry: int
    exit: int
    cost: int
    order: int


def _to_transitions(paths: dict[tuple[int, int], tuple]) -> list[BoundaryTransition]:
    audits = sorted({path[1] for path in paths.values()})
    return [
        BoundaryTransition(*states, path[0], audits.index(path[1]))
        for states, path in paths.items()
    ]


def crossings(initials: str, faults: str) -> list[BoundaryTransition]:
    """Summarise a chunk of turns as boundary transitions, enough to combine it with others."""
    repairs_by_entry = {entry: repairs(initials, faults, entry) for entry in range(END)}
    return _to_transitions(
        {
            (a, b): path
            for a, paths in repairs_by_entry.items()
            for b, path in paths.items()
        }
    )


def _find_best_paths(
    chunks: Sequence[Sequence[BoundaryTransition]], entry: int
) -> dict[int, tuple[int, tuple, tuple]]:
    """Map each exit state to the cost, audit ranks and states of the best path through the chunks.

    Every audit except the last ends with its chunk's final turn, so none can be a prefix of
    another. Comparing audits chunk by chunk is therefore the same as comparing them concatenated.
    """
    best_paths = {entry: (0, (), (entry,))}
    for chunk in chunks:
        prev_paths, best_paths = best_paths, {}
        for from_state, to_state, cost, order in chunk:
            if from_state in prev_paths:
                prev_cost, orders, states = prev_paths[from_state]
                path = (prev_cost + cost, (*orders, order), (*states, to_state))
                best_paths[to_state] = min(best_paths.get(to_state, path), path)
    return best_paths


def compose_transitions(
    chunks: Sequence[Sequence[BoundaryTransition]],
) -> list[BoundaryTransition]:
    """Compose the transitions of consecutive chunks into those of the combined chunk."""
    return _to_transitions(
        {
            (a, b): path
            for a in range(END)
            for b, path in _find_best_paths(chunks, a).items()
        }
    )


def find_best_boundary_states(
    chunks: Sequence[Sequence[BoundaryTransition]], entry: int, exit_state: int
) -> tuple[int, ...]:
    """Return the boundary states on the best path from ``entry`` to ``exit_state``, inclusive."""
    return _find_best_paths(chunks, entry)[exit_state][2]
