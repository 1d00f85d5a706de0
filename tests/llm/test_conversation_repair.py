"""Tests that repairs have minimum cost however conversations are split. All turns are synthetic."""

import random
from itertools import product

import pytest

from creaseline.llm import conversation_repair, role_grammar
from creaseline.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tests.builders import values
from tests.llm import plain_repair
from tests.llm.corpora import table

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "usher", "", None, "😀"]


def random_turns(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_text(index: int) -> str | None:
        edge_cases = [
            "Again.",
            "cut off",
            "",
            " \t\n",
            None,
            "Spaced! \r\n",
            "No-break.\xa0",
        ]
        return rng.choice(edge_cases) if rng.random() < 0.4 else f"Sentence {index}."

    turn_numbers = [None, *range(-2, length + 2)]
    return [
        (rng.choice(turn_numbers), rng.choice(ROLES), random_text(n))
        for n in range(length)
    ]


def conversations(spark, turns_by_id: dict):
    rows = [(conv_id, *row) for conv_id, turns in turns_by_id.items() for row in turns]
    random.Random(1).shuffle(rows)
    return table(spark, "conversations", rows).repartition(3)


def test_parser_and_dynamic_programming_match_brute_force():
    role_fault_pairs = list(
        product(["system", "user", "assistant", "tool"], [None, "truncated"])
    )
    role_fault_pairs.append(("user", "blank"))
    sequences = [
        sequence
        for length in range(3)
        for sequence in product(role_fault_pairs, repeat=length)
    ]
    for sequence in sequences + random.Random(0).sample(
        list(product(role_fault_pairs, repeat=3)), 60
    ):
        turns = [(0, role, "text", fault) for role, fault in sequence]
        role_codes = "".join(role[0] for role, _ in sequence)
        fault_codes = "".join((fault or "-")[0] for _, fault in sequence)
        expected = plain_repair.repair_by_brute_force(turns)
        assert (
            role_grammar.repairs(role_codes, fault_codes)[role_grammar.END][:2]
            == expected[:2]
        )
        assert plain_repair.repair_by_dynamic_programming(turns) == expected


def test_applies_minimum_cost_edits(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
    ]
    turns += [("user", "And"), ("assistant", " ")]
    input_df = conversations(spark, {1: [(n, *turn) for n, turn in enumerate(turns)]})
    (repaired,) = repair_conversations(input_df).collect()
    expected_faults = [None, None, "duplicate", None, "truncated", "blank"]
    assert [turn.fault for turn in repaired.turns] == expected_faults
    assert (repaired.cost, repaired.audit) == (7, "KKDRDD")
    assert repaired.messages == [*turns[:2], ("assistant", "Hello!")]


@pytest.mark.parametrize("turns_per_part", [1024, 7, 1])
def test_repair_matches_reference_for_any_part_size(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(conversation_repair, "PARTS_PER_GROUP", 16)
    turns_by_id = {seed: random_turns(seed, 1 + seed % 12) for seed in range(120)}
    turns_by_id[None] = random_turns(500, 9)
    turns_by_id[501] = random_turns(501, 700)
    turns_by_id[502] = [(None, "user", "Same.")] * 40 + [
        (1, "assistant", "Long. " * 50_000)
    ]
    repaired_df = repair_conversations(
        conversations(spark, turns_by_id), turns_per_part
    )

    messages = {conv_id: [] for conv_id in turns_by_id}
    for part in sorted(repaired_df.collect(), key=lambda row: row.part):
        assert len(part.turns) <= turns_per_part
        messages[part.conv_id] += map(tuple, part.messages)
    for conv_id, rows in turns_by_id.items():
        assert (
            messages[conv_id]
            == plain_repair.repair_by_dynamic_programming(
                plain_repair.label_faults(rows)
            )[2]
        )
    report_rows = build_repair_report(repaired_df).collect()
    assert len(report_rows) == len(turns_by_id)
    assert {row[0]: row[1:] for row in report_rows} == {
        conv_id: plain_repair.reference_report_row(rows)
        for conv_id, rows in turns_by_id.items()
    }


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(repair_conversations(conversations(spark, {}))).collect()
        == []
    )


def test_repaired_turn_numbers_are_independent_of_part_size(spark):
    turns_by_id = {
        1: random_turns(1, 40),
        None: random_turns(2, 25),
        3: random_turns(3, 5),
        4: [(0, "user", None)],
    }
    input_df = conversations(spark, turns_by_id)
    unsplit_df = repair_conversations(input_df)
    expected = [
        (conv_id, turn, *message)
        for conv_id, messages in values(unsplit_df, "conv_id", "messages")
        for turn, message in enumerate(messages)
    ]
    assert {row[0] for row in expected} == {1, None, 3}
    for repaired_df in (unsplit_df, repair_conversations(input_df, turns_per_part=7)):
        assert values(explode_repaired_turns(repaired_df)) == expected
