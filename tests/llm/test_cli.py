"""Tests that each CLI command writes its operator's output to disk.

All addresses, pages and chat turns are synthetic.
"""

from itertools import count

import pyarrow.parquet as pq
import pytest

from creaseline.llm import queries
from creaseline.llm.cli import main
from tests.builders import values
from tests.llm.corpora import arrow_table, replace_words, prose


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes rows as a corpus table and returns its path."""
    file_counter = count()

    def write_table(rows, name: str = "documents") -> str:
        path = str(tmp_path / f"{name}-{next(file_counter)}.parquet")
        pq.write_table(arrow_table(name, rows), path)
        return path

    return write_table


@pytest.fixture
def run(spark):
    """Return a function that runs a command on a table and reads its output."""

    def run_command(command: str, input_path: str, *options: str):
        assert main([command, input_path, f"{input_path}.out", *options]) == 0
        return spark.read.parquet(f"{input_path}.out")

    return run_command


def test_incremental_dedup_drops_seen_texts_and_does_not_index_rejected_loads(
    run, stored, tmp_path
):
    index_args = "--index", str(tmp_path / "index")
    assert values(
        run("dedup", stored([(1, "a"), (2, "a")]), *index_args, "--compact"), "doc_id"
    ) == [2]
    assert main(["dedup", stored([(9, "b")]), str(tmp_path), *index_args]) == 1
    assert values(
        run("dedup", stored([(3, "a"), (4, "b")]), *index_args), "doc_id"
    ) == [4]


def test_near_dedup_and_filter_drop_rows(run, stored):
    docs = [(1, prose(1, 200)), (2, replace_words(prose(1, 200), 7)), (3, None)]
    assert values(run("near-dedup", stored(docs)), "doc_id") == [1, 3]
    options = (
        "--labels",
        stored([], "labels"),
        "--host-column",
        "source",
        "--path-column",
        "lang",
    )
    assert values(run("filter", stored(docs), *options), "doc_id") == [1, 2]


def test_redact_decontaminate_and_extract_clean_text(run, stored):
    docs = [(1, "Write to ann@example.org the secret answer")]
    assert values(run("redact", stored(docs)), "text") == [
        "Write to [EMAIL] the secret answer"
    ]
    benchmark_args = "--benchmark", stored([(1, "The secret answer")], "benchmark")
    cleaned_df = run("decontaminate", stored(docs), *benchmark_args)
    assert values(cleaned_df, "text") == ["Write to ann@example.org "]
    pages_path = stored(
        [(1, None, "<nav>Home</nav><article>A story</article>")], "pages"
    )
    assert values(run("extract", pages_path), "text") == ["A story"]


def test_tokenizer_commands_truncate_and_round_trip_text(run, stored):
    tokenizer_args = "--tokenizer", queries.resolve_tokenizer_path(
        queries.BYTE_TOKENIZER
    )
    truncated_df = run(
        "truncate", stored([(1, "one two three")]), *tokenizer_args, "--budget", "2"
    )
    assert values(truncated_df) == [(1, "one two")]
    input_path = stored([(1, "one 🏏")])
    model_path = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    run("encode", input_path, "--model", model_path)
    assert values(run("decode", f"{input_path}.out", "--model", model_path)) == [
        (1, "one 🏏")
    ]


def test_writes_chat_examples_and_shards(run, stored):
    turns_path = stored([(1, 0, "al", "hi"), (1, 1, "bo", "ho")], "conversations")
    assert values(run("chat", turns_path), "speaker") == ["al", "bo"]
    shards_df = run("shard", stored(enumerate("abc")), "--shards", "2")
    assert values(shards_df, "shard", "slot") == [(0, 0), (0, 1), (1, 0)]


def test_detoxify_resample_and_repair_write_expected_output(run, stored):
    docs = [(n, prose(n, 30) + " grobnak" * (n < 30)) for n in range(200)]
    labels_path = stored([(n, 1, int(n < 30)) for n in range(5, 195)], "labels")
    assert values(run("detoxify", stored(docs), "--labels", labels_path), "doc_id") == [
        *range(30, 200)
    ]
    sampled_df = run(
        "resample", stored(docs), "--target", stored(docs[:9]), "--percent", "5"
    )
    assert sampled_df.count() == 10
    turns_path = stored(
        [(1, 0, "user", "Hi."), (1, 1, "user", "Hello.")], "conversations"
    )
    assert values(run("repair", turns_path), "audit") == ["KR"]


def test_saved_toxicity_model_filters_another_corpus(run, stored, tmp_path):
    docs_path = stored([(n, prose(n, 30) + " grobnak" * (n < 30)) for n in range(200)])
    labels_path = stored([(n, 1, int(n < 30)) for n in range(200)], "labels")
    model_path = f"{tmp_path}/model"
    assert main(["learn-toxicity", docs_path, model_path, "--labels", labels_path]) == 0
    unseen_docs_path = stored(
        [(1, prose(900, 30)), (2, f"Grobnak! {prose(901, 30)}"), (3, None)]
    )
    assert values(
        run("detoxify", unseen_docs_path, "--model", model_path), "doc_id"
    ) == [1, 3]


def test_repaired_conversations_can_be_rendered_as_chat(run, stored):
    turns_path = stored(
        [(1, 3, "user", "Hi."), (1, 9, "user", "Hello.")], "conversations"
    )
    repaired_df = run("repair", turns_path, "--as-turns")
    assert values(repaired_df) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]
    assert values(run("chat", f"{turns_path}.out"), "speaker") == ["assistant", "user"]


def test_reports_toxicity_threshold_metrics_and_resampling_divergence(
    run, stored, tmp_path, capsys
):
    rows = [(n, prose(n, 30) + " grobnak" * (n < 30)) for n in range(200)]
    docs_path = stored(rows)
    labels = [(n, 1, int(n < 30)) for n in range(200)]
    model_path = str(tmp_path / "model")
    train_labels_path = stored(labels[5:190], "labels")
    assert (
        main(["learn-toxicity", docs_path, model_path, "--labels", train_labels_path])
        == 0
    )
    holdout_labels_path = stored(labels[:5] + labels[190:], "labels")
    metrics_df = run(
        "rate-toxicity",
        docs_path,
        "--model",
        model_path,
        "--labels",
        holdout_labels_path,
    )
    assert values(metrics_df.where("threshold = 0.5")) == [(0.5, 30, 5, 0, 1.0, 1.0)]
    assert (
        run("resample", stored(rows), "--target", docs_path, "--measure").count() == 50
    )
    stdout = capsys.readouterr().out
    assert "Suggested threshold: 0." in stdout and "0.0000 nats before" in stdout
