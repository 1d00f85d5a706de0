"""Compare the threshold report with a brute-force evaluation of every threshold on every row."""

import random

import pytest

from creaseline.errors import ConfigurationError
from creaseline.llm.toxicity_thresholds import select_threshold, build_threshold_report
from tests.llm.corpora import table


def run_threshold_report(spark, scores: list[tuple], labels: list[tuple]):
    scores_df = spark.createDataFrame(scores, "doc_id bigint, score double").selectExpr(
        "*", "1 step"
    )
    return build_threshold_report(
        scores_df, table(spark, "labels", [(n, 1, toxic) for n, toxic in labels])
    )


def test_report_counts_rows_at_or_above_each_threshold(spark):
    rng = random.Random(2)
    scores = [(n, n / 100) for n in range(101)] + [
        (n, rng.random()) for n in range(101, 300)
    ]
    true_labels = {n: int(rng.random() < score) for n, score in scores[::2]} | {2: 1}
    scores += [(None, 0.9), (58, 0.58), (58, 0.58)]
    edge_case_labels = [(2, 0), (3, None), (None, 1), (-1, 1)]
    actual = sorted(
        run_threshold_report(
            spark, [*scores, (4, None)], [*true_labels.items(), *edge_case_labels]
        ).collect()
    )

    expected = []
    total_toxic = sum(true_labels.get(n) == 1 for n, _ in scores)
    for step in range(101):
        dropped_labels = [
            true_labels.get(n) for n, score in scores if score >= step / 100
        ]
        true_positives = dropped_labels.count(1)
        false_positives = dropped_labels.count(0)
        precision_recall = (
            true_positives / (true_positives + false_positives),
            true_positives / total_toxic,
        )
        expected.append(
            (
                step / 100,
                len(dropped_labels),
                true_positives,
                false_positives,
                *precision_recall,
            )
        )
    assert actual == expected


def test_selected_threshold_maximises_recall_at_target_precision(spark):
    scores = list(enumerate([0.1, 0.3, 0.5, 0.7, 0.9]))
    report = run_threshold_report(spark, scores, list(enumerate([0, 1, 0, 1, 1])))
    assert [select_threshold(report, precision) for precision in (0.5, 0.75, 1)] == [
        0.3,
        0.3,
        0.51,
    ]


def test_empty_input_reports_zero_counts_and_threshold_selection_raises(spark):
    report = run_threshold_report(spark, [], [])
    assert [row[1:] for row in report.collect()] == [(0, 0, 0, None, None)] * 101
    with pytest.raises(ConfigurationError):
        select_threshold(report, 0.5)
