"""Test that the digest index deduplicates texts across loads, sessions and reruns."""

import hashlib
import random
import re
from pathlib import Path

import pytest

from creaseline.llm.documents import filter_by_decisions, row_key
from creaseline.llm.exact_duplicates import DigestIndex
from creaseline.runtime.filesystem import Folder
from tests.builders import values
from tests.llm.corpora import documents

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_indexed_documents_take_precedence_and_reruns_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "owner's index")
    with DigestIndex(spark, path, buckets=2) as index:
        index.deduplicate(documents(spark, [(1, "a"), (2, "a")]))
    for _ in range(2):
        with DigestIndex(spark, path, buckets=5) as reopened:
            decisions = reopened.deduplicate(
                documents(spark, [(7, "a"), (5, "b"), (6, "b")])
            )
            assert values(reopened.entries(), "keep_id") == [2, 6]
        assert values(decisions, *DECISION_COLUMNS) == [
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 2, 1, False),
        ]


def numbered_documents(spark, start: int, stop: int, id_shift: int = 0):
    return documents(spark, [(n + id_shift, str(n)) for n in range(start, stop)])


@pytest.mark.parametrize(("texts_per_bucket", "files"), [(1000, 2), (20, 3)])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, texts_per_bucket, files
):
    with DigestIndex(spark, str(tmp_path), buckets=2) as index:
        initial_decisions = index.deduplicate(numbered_documents(spark, 0, 60), loads=3)
        assert len(index.entries().inputFiles()) == 6
        superseded_path = index.compact(texts_per_bucket)
        assert len(index.entries().inputFiles()) == files
    assert (tmp_path / Path(superseded_path).name).is_dir() and initial_decisions.where(
        "kept"
    ).count() == 60
    with DigestIndex(spark, str(tmp_path)) as reopened:
        assert len(reopened.entries().inputFiles()) == files
        new_decisions = reopened.deduplicate(
            numbered_documents(spark, 0, 62, id_shift=100)
        )
    assert values(new_decisions, "keep_id") == [*range(60), 160, 161]


def test_failed_compaction_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def raise_os_error(*args):
        raise OSError("stopped")

    with DigestIndex(spark, str(tmp_path), buckets=2) as index:
        index.deduplicate(numbered_documents(spark, 0, 9))
        files = sorted(index.entries().inputFiles())
        monkeypatch.setattr(Folder, "add_json", raise_os_error)
        with pytest.raises(OSError, match="stopped"):
            index.compact()
        assert sorted(index.entries().inputFiles()) == files
    with DigestIndex(spark, str(tmp_path)) as reopened:
        assert sorted(reopened.entries().inputFiles()) == files


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.deduplicate(documents(spark, [(1, "a")]))
    unseen = index.unseen(
        spark.range(9).selectExpr("binary(string(id)) digest", "id keep_id")
    )
    plan = unseen._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any(re.search("SortMergeJoin.*LeftAnti", line) for line in plan)
    assert "Bucketed: true" in plan[-1] and "Exchange" not in "".join(plan[-3:])


def test_decisions_match_pairwise_comparison(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", " ", "a", "A", "a ", "\xe9", "e\u0301", *map(str, range(60))]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(-500, 500), 200)]
    expected = []
    for doc_id, text in sorted(rows):
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        expected.append(
            (doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids))
        )
    with DigestIndex(spark, str(tmp_path), buckets=3) as index:
        assert (
            values(
                index.deduplicate(documents(spark, rows), loads=3), *DECISION_COLUMNS
            )
            == expected
        )


def test_filter_by_decisions_does_not_shuffle_text(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(spark, [(1, "a"), (2, "a")])
    filtered = filter_by_decisions(
        docs, docs.select(row_key(), (docs.doc_id == 2).alias("kept")), once=True
    )
    assert (
        "hashpartitioning"
        not in filtered._jdf.queryExecution().executedPlan().toString()
    )
    assert values(filtered, "doc_id") == [2]


@pytest.mark.parametrize("loads", [1, 3])
def test_edge_case_decisions_are_independent_of_load_count(spark, tmp_path, loads):
    long_text = "é" * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (4, "a "),
        (None, "b"),
    ]
    docs = documents(
        spark, [*rows, (0, long_text), (8, long_text + "."), (9, long_text)]
    )
    decisions = DigestIndex(spark, str(tmp_path)).deduplicate(docs, loads)
    assert values(decisions, *DECISION_COLUMNS) == [
        *(
            (0, 9, 2, False),
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 3, True),
            (3, 3, 3, True),
        ),
        *((4, 4, 1, True), (4, 4, 1, True), (8, 8, 1, True), (9, 9, 2, True)),
        *((None, 3, 3, False), (None, None, 1, True)),
    ]
    assert values(decisions.where("doc_id = 1"), "text_sha256") == [
        hashlib.sha256().hexdigest()
    ]
    assert values(filter_by_decisions(docs, decisions, once=True), "doc_id") == [
        2,
        3,
        4,
        4,
        8,
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .deduplicate(documents(spark, []), loads=2)
        .isEmpty()
    )
