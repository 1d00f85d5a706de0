"""Parser-free reference implementations of conversation repair: brute force and dynamic programming."""

import hashlib
import re
from itertools import pairwise, product

ROLE_NAMES = {"u": "user", "a": "assistant"}


def label_faults(rows: list[tuple]) -> list[tuple]:
    """Sort ``(turn, role, text)`` rows and return them as ``(turn, role, text, fault)``."""
    normalized = [(turn, role or "", text or "") for turn, role, text in rows]
    labeled, seen = [], set()
    for turn, role, text in sorted(
        normalized, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    ):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
        fault_flags["truncated"] = last_char not in ".!?"
        labeled.append(
            (
                turn,
                role,
                text,
                next((name for name in fault_flags if fault_flags[name]), None),
            )
        )
        seen.add((role, text))
    return labeled


def _candidate_edits(role: str, text: str, fault: str | None) -> list[tuple]:
    penalty = 5 * (fault == "truncated")
    retaining_edits = [(penalty, "K", [(role, text)])]
    retaining_edits += [
        (1 + penalty, "R", [(name, text)]) for name in ROLE_NAMES.values()
    ]
    return [(2, "D", []), *(retaining_edits if fault in (None, "truncated") else [])]


def repair_by_brute_force(turns: list[tuple]) -> tuple[int, str, list]:
    """Find the minimum-cost repair by enumerating edit scripts.

    Two consecutive insertions could both be dropped, so at most one is tried per gap.
    """
    gap_edits = [(0, "", []), *((5, "I", [(name, "")]) for name in ROLE_NAMES.values())]
    valid_repairs = []
    for script in product(
        gap_edits,
        *(step for t in turns for step in (_candidate_edits(*t[1:]), gap_edits)),
    ):
        costs, edit_codes, outputs = zip(*script)
        messages = sum(outputs, [])
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in messages)):
            valid_repairs.append((sum(costs), "".join(edit_codes), messages))
    return min(valid_repairs)


def repair_by_dynamic_programming(turns: list[tuple]) -> tuple[int, str, list]:
    """Find the minimum-cost repair by iterating backwards, keeping the best suffix per previous role."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def prepend_edits(edits: list[tuple], suffixes: dict, state: str) -> list[tuple]:
        candidates = []
        for cost, edit_code, output in edits:
            next_state = (output[0][0][:1] or " ") if output else state
            if next_state in suffixes and (
                not output or next_state in transitions[state]
            ):
                candidates.append(
                    tuple(
                        a + b
                        for a, b in zip((cost, edit_code, output), suffixes[next_state])
                    )
                )
        return candidates

    def with_insertion(suffixes: dict) -> dict:
        gap_edits = [
            (0, "", []),
            *((5, "I", [(name, "")]) for name in ROLE_NAMES.values()),
        ]
        return {
            state: min(candidates)
            for state in transitions
            if (candidates := prepend_edits(gap_edits, suffixes, state))
        }

    suffixes = with_insertion(with_insertion({"": (0, "", []), "a": (0, "", [])}))
    for turn in reversed(turns):
        suffixes = {
            state: min(prepend_edits(_candidate_edits(*turn[1:]), suffixes, state))
            for state in transitions
        }
        suffixes = with_insertion(with_insertion(suffixes))
    return suffixes[""]


def reference_report_row(rows: list[tuple]) -> tuple:
    """Return the expected repair report row for a conversation, excluding its id."""
    turns = label_faults(rows)
    cost, audit, messages = repair_by_dynamic_programming(turns)
    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    faults = [fault for *_, fault in turns]
    transcript = "\n".join(f"{role}:{text}" for role, text in messages)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
