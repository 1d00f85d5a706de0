"""Tests that a failed pipeline resumes from its last checkpoint and never mixes two corpora."""

import pyarrow.parquet as pq
import pytest

from creaseline.errors import ConfigurationError
from creaseline.llm.stages import run_stages
from tests.builders import values
from tests.llm.corpora import arrow_table


def make_filter_stage(condition: str):
    return lambda spark, docs, corpus_dir: docs.where(condition)


def stop(spark, docs, corpus_dir):
    raise OSError("stopped")


def test_resumed_run_skips_completed_stages(spark, tmp_path):
    pq.write_table(
        arrow_table("documents", zip(range(6))), tmp_path / "documents.parquet"
    )
    corpus_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    with pytest.raises(OSError, match="stopped"):
        run_stages(
            spark,
            [("odd", make_filter_stage("doc_id % 2 = 1")), ("late", stop)],
            corpus_dir,
            output_dir,
        )

    stages = [
        ("odd", stop),
        ("late", make_filter_stage("doc_id > 1")),
        ("none", make_filter_stage("false")),
    ]
    results = run_stages(spark, stages, corpus_dir, output_dir)
    assert [(r.stage, r.rows) for r in results] == [
        ("odd", 3),
        ("late", 2),
        ("none", 0),
    ]
    assert values(spark.read.parquet(results[1].path), "doc_id") == [3, 5]

    with pytest.raises(ConfigurationError, match="new output folder"):
        run_stages(spark, stages[1:], corpus_dir, output_dir)
    (tmp_path / "other").mkdir()
    pq.write_table(
        arrow_table("documents", []), tmp_path / "other" / "documents.parquet"
    )
    with pytest.raises(ConfigurationError, match="new output folder"):
        run_stages(spark, stages, str(tmp_path / "other"), output_dir)
