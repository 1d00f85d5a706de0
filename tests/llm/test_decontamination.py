"""Test that suffix automaton matching agrees with a brute-force sliding-window search."""

import pickle
import random
import re

import pytest

from creaseline.llm.decontamination import (
    MatchThresholds,
    find_contamination,
    remove_contamination,
)
from creaseline.llm.key_filter import KeyFilter
from creaseline.llm.spans import merged
from creaseline.llm.suffix_automaton import SuffixAutomaton
from tests.builders import values
from tests.llm.corpora import documents, prose, table

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [
    (10, BENCHMARK_ITEM),
    (9, f"so {BENCHMARK_ITEM}"),
    (9, "Red fox"),
    (None, "é1"),
    (3, None),
    (4, "?!"),
]


def test_occurrences_match_brute_force_on_repetitive_words():
    rng = random.Random(1)
    for _ in range(300):
        texts = [rng.choices("abc", k=rng.randrange(12)) for _ in range(5)]
        items = [(n, words, rng.randint(1, 5)) for n, words in enumerate(texts)]
        text = rng.choices("abcd", [5, 5, 5, 1], k=60)
        matches = SuffixAutomaton(items).occurrences(text)
        assert {
            (start, end, n) for start, end, item_ids, _ in matches for n in item_ids
        } == {
            (start, start + width, n)
            for n, words, width in items
            for offset in range(len(words) - width + 1)
            for start in range(len(text))
            if text[start : start + width] == words[offset : offset + width]
        }


@pytest.mark.parametrize("bytes_per_automaton", [10_000, 50])
def test_edge_case_matches_are_independent_of_automaton_count(
    spark, bytes_per_automaton
):
    rows = [
        (1, None),
        (2, ""),
        (3, "RED-fox, red_fox"),
        (3, "RED-fox, red_fox"),
        (None, "É1 é1"),
    ]
    rows += [
        (4, BENCHMARK_ITEM.replace("ten", "x")),
        (5, f"{prose(1, 100_000)} {BENCHMARK_ITEM[4:].upper()}"),
    ]
    docs = documents(spark, rows)
    benchmark = table(spark, "benchmark", BENCHMARK)
    result = find_contamination(
        docs, benchmark, bytes_per_automaton=bytes_per_automaton
    )
    assert values(result) == [
        (1, 0, 0, 0, [], []),
        (2, 0, 0, 0, [], []),
        (3, 4, 4, 2, ["9"], [(0, 4)]),
        (3, 4, 4, 2, ["9"], [(0, 4)]),
        (4, 12, 0, 0, [], []),
        (5, 100_011, 11, 11, ["10", "9"], [(100_000, 100_011)]),
        (None, 2, 1, 1, [], [(1, 2)]),
    ]


def test_match_must_meet_coverage_threshold(spark):
    docs = documents(spark, [(1, "two three four"), (2, "two three")])
    result = find_contamination(
        docs,
        table(spark, "benchmark", [(1, BENCHMARK_ITEM)]),
        MatchThresholds(coverage=0.25),
    )
    assert values(result, "doc_id", "n_hit") == [(1, 3), (2, 0)]


@pytest.mark.parametrize("bytes_per_automaton", [10_000, 50])
def test_removes_all_matches_and_preserves_other_content(spark, bytes_per_automaton):
    rows = [
        (1, None),
        (2, ""),
        (3, f"Ça va: {BENCHMARK_ITEM}. Bye", "fr"),
        (4, f"a red {BENCHMARK_ITEM} fox b"),
    ]
    docs = documents(
        spark, [*rows, (5, f"({BENCHMARK_ITEM})"), (None, "red hen"), (None, "red hen")]
    )
    benchmark = table(spark, "benchmark", BENCHMARK)
    cleaned = remove_contamination(
        docs, benchmark, bytes_per_automaton=bytes_per_automaton
    )
    assert cleaned.dtypes == docs.dtypes
    assert values(cleaned, "doc_id", "text", "lang", "was_cut") == [
        (1, None, None, "extra"),
        (2, "", None, "extra"),
        (3, "Ça va: . Bye", "fr", "extra"),
        (4, "a  b", None, "extra"),
        (None, "red hen", None, "extra"),
        (None, "red hen", None, "extra"),
    ]


@pytest.mark.parametrize("bytes_per_automaton", [10_000, 300])
def test_overlapping_item_removal_is_independent_of_automaton_count(
    spark, bytes_per_automaton
):
    # Synthetic benchmark items: each pair shares a passage, and one of the two appends a question.
    passages = [" ".join(f"p{pair}w{n}" for n in range(10)) for pair in range(6)]
    qa_items = [
        f"{passage} what is it? It is number {n}" for n, passage in enumerate(passages)
    ]
    benchmark = table(spark, "benchmark", enumerate([*passages, *qa_items, "red fox"]))
    texts = [*qa_items, *(f"Hi {item}. Bye" for item in qa_items)]
    texts += [f"a {item.replace('w7 ', 'w7 red fox ')} b" for item in qa_items]
    texts += [f"c {'; '.join(passages)} d"]
    docs = documents(spark, [(None, text) for text in texts])
    cleaned = remove_contamination(
        docs, benchmark, bytes_per_automaton=bytes_per_automaton
    )
    assert values(cleaned, "text") == ["Hi . Bye"] * 6 + ["a  b"] * 6 + ["c  d"]


def test_benchmark_items_are_not_collected_or_broadcast(spark, monkeypatch):
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    benchmark = table(spark, "benchmark", BENCHMARK)
    original_collect = type(docs).collect
    collected_rows = []

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(docs), "collect", spy_collect)
    original_broadcast = spark.sparkContext.broadcast
    broadcast_values = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: broadcast_values.append(v) or original_broadcast(v),
    )
    assert values(
        find_contamination(docs, benchmark, bytes_per_automaton=50), "n_hit"
    ) == [12]
    assert BENCHMARK_ITEM not in str(collected_rows)
    assert [type(value) for value in broadcast_values] == [
        KeyFilter
    ] and b"eleven" not in pickle.dumps(broadcast_values)


def reference_matches(text: str, items: list[tuple], width: int) -> list[tuple]:
    """Return ``(start, end, item_id)`` for each matching n-gram, found by brute force."""
    words, matches = text.split(), []
    for item_id, item in items:
        size = min(width, len(item_words := item.split()))
        ngrams = {
            tuple(item_words[n : n + size]) for n in range(len(item_words) - size + 1)
        }
        starts = [n for n in range(len(words)) if tuple(words[n : n + size]) in ngrams]
        matches += [(start, start + size, item_id) for start in starts]
    return matches


def reference_decontaminate(text: str, items: list[tuple], width: int) -> str:
    while spans := merged(match[:2] for match in reference_matches(text, items, width)):
        word_offsets = [word.span() for word in re.finditer(r"\S+", text)]
        for start, end in reversed(spans):
            text = text[: word_offsets[start][0]] + text[word_offsets[end - 1][1] :]
    return text


@pytest.mark.parametrize("bytes_per_automaton", [10_000, 30])
def test_detection_and_removal_match_reference_with_one_scan_each(
    spark, bytes_per_automaton
):
    rng = random.Random(4)
    rows_scanned = spark.sparkContext.accumulator(0)
    items = [(n, " ".join(rng.choices("abcde", k=2 + n % 5))) for n in range(7)]
    texts = [" ".join(rng.choices("abcde", k=n % 40)) + " z" for n in range(200)]

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    docs = documents(spark, enumerate(texts))
    args = (
        docs.mapInArrow(count_scanned_rows, docs.schema),
        table(spark, "benchmark", items),
        MatchThresholds(3),
    )
    actual = values(
        find_contamination(*args, bytes_per_automaton), "doc_id", "n_hit", "item_ids"
    )
    assert actual == [
        (
            n,
            len({pos for start, end, _ in matches for pos in range(start, end)}),
            sorted({str(m[2]) for m in matches}),
        )
        for n, matches in enumerate(reference_matches(text, items, 3) for text in texts)
    ]
    cleaned = values(remove_contamination(*args, bytes_per_automaton), "doc_id", "text")
    assert cleaned == list(
        enumerate(reference_decontaminate(text, items, 3) for text in texts)
    )
    assert rows_scanned.value == 2 * len(texts)


def test_removes_nested_matches_from_large_document(spark):
    docs = documents(spark, [(1, f"a {'red ' * 130_000}{'fox ' * 130_000}b")])
    cleaned = remove_contamination(docs, table(spark, "benchmark", BENCHMARK))
    assert values(cleaned, "text") == ["a  b"]


def test_automata_load_via_spark_when_pyarrow_cannot_open_directory(spark, monkeypatch):
    monkeypatch.setattr("creaseline.llm.stored_automata.is_reachable", lambda _: False)
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    benchmark = table(spark, "benchmark", BENCHMARK)
    assert values(find_contamination(docs, benchmark), "n_hit") == [12]


def test_empty_tables(spark):
    empty_benchmark = table(spark, "benchmark", [])
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    assert values(find_contamination(docs, empty_benchmark), "n_words", "n_hit") == [
        (12, 0)
    ]
    assert values(remove_contamination(docs, empty_benchmark)) == values(docs)
    assert find_contamination(
        documents(spark, []), table(spark, "benchmark", BENCHMARK)
    ).isEmpty()
