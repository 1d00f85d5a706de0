"""Test that each pipeline stage applies its decisions and leaves clean documents unchanged."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from creaseline.llm import pieces, queries
from tests.builders import values
from tests.llm.corpora import arrow_table, documents, replace_words, prose

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = prose(900, 15)
CLEAN_DOCS = {n: prose(n, 100 + 10 * n) for n in range(30)}
# Deliberately corrupted test documents.
JUNK_DOCS = {n: prose(n, 100).replace(" ", "$$$ ") for n in range(30, 40)}
INJECTED_DOCS = {
    50: CLEAN_DOCS[1],
    51: replace_words(CLEAN_DOCS[2], 40),
    52: f"{prose(52, 90)} {BENCHMARK_ITEM} {prose(53, 90)}",
    53: prose(54, 100).replace(" ", "### "),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items(),
        "labels": [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | JUNK_DOCS],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_removes_injected_defects_and_round_trips_remaining_text(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir)
    decoded = pieces.decode(
        encoded, queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = CLEAN_DOCS | {50: CLEAN_DOCS[1], 52: f"{prose(52, 90)}  {prose(53, 90)}"}
    del expected[1]
    assert values(decoded) == sorted(expected.items())


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality", [103, 103, 104, 105, None]),
        ("exact_dedup", [102, 104, 105]),
        ("near_dedup", [101, 102, 103, 105]),
        ("decontamination", [101, 102, 103, 103, 104, 105, None]),
        ("sentencepiece", [101, 102, 103, 103, 104, 105, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, survivors
):
    duplicates = [(doc_id, prose(1)) for doc_id in (103, 103, 104, None)]
    docs = documents(
        spark, [(101, None), (102, ""), *duplicates, (105, prose(2, 50_000))]
    )
    result = STAGES[name](spark, docs, corpus_dir)
    assert values(result, "doc_id") == survivors
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert set(values(result, "row", "row_key", "kept")) == {("extra",) * 3}
    assert STAGES[name](spark, documents(spark, []), corpus_dir).isEmpty()
