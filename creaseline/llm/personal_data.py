"""Detect personal data (PII) with weak supervision, without any hand-labelled spans.

Format, gazetteer and context labelers vote on every candidate span in the corpus, and Spark counts
the vote patterns. Expectation-maximisation uses the agreement between labelers to estimate each
one's accuracy per entity type (Dawid and Skene, 1979). The resulting soft labels train the span
classifier, which also uses features (``traits``) that no labeler looks at.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.documents import text_or_empty
from creaseline.llm.logistic import fit_logistic, sigmoid
from creaseline.llm.span_labelers import (
    BASE_ENTITY_TYPES,
    LABELERS,
    NO,
    YES,
    candidates,
)
from creaseline.llm.spans import replaced
from creaseline.runtime.scratch import materialize

# Prior pseudo-counts of correct and incorrect votes for each labeler.
PRIOR_RIGHT, PRIOR_WRONG = 16.0, 4.0
EM_ITERATIONS = 500

_CANDIDATES_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, base: boolean,
    votes: array<tinyint>, traits: array<tinyint>>>"""


@dataclass(frozen=True)
class EntityTypeModel:
    """Labeler accuracies and the classifier over votes and traits for one entity type."""

    reliabilities: dict[str, float]
    weights: list[float]
    intercept: float


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being personal data.

    Row i of ``votes`` occurred ``counts[i]`` times. Labelers are assumed no worse than chance.
    The class prior is uniform, so a span's probability depends only on its votes, not on how
    frequent its entity type is.
    """
    accuracy = np.full(votes.shape[1], PRIOR_RIGHT / (PRIOR_RIGHT + PRIOR_WRONG))
    total_votes = counts @ np.abs(votes)
    for _ in range(EM_ITERATIONS):
        posteriors = sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        correct_votes = (counts * posteriors) @ (votes == YES) + (
            counts * (1 - posteriors)
        ) @ (votes == NO)
        prev_accuracy = accuracy
        accuracy = np.maximum(
            (correct_votes + PRIOR_RIGHT) / (total_votes + PRIOR_RIGHT + PRIOR_WRONG),
            0.5,
        )
        if np.abs(accuracy - prev_accuracy).max() < 1e-9:
            break
    return accuracy, posteriors


def _fit_entity_type_model(patterns: Sequence[Row]) -> EntityTypeModel:
    votes, traits, counts = (
        np.array([row[name] for row in patterns], float)
        for name in ("votes", "traits", "count")
    )
    accuracy, soft_labels = estimate_labeler_accuracies(votes, counts)
    weights, intercept = fit_logistic(
        np.hstack([votes, traits]), soft_labels, counts, ridge=0.05
    )
    return EntityTypeModel(
        dict(zip(LABELERS, accuracy.tolist())), weights.tolist(), intercept
    )


def _add_candidates(df: DataFrame, keeps: Sequence[str]) -> DataFrame:
    return map_columns(
        df,
        lambda texts: [[candidates(text or "") for text in texts.to_pylist()]],
        reads=["text"],
        keeps=keeps,
        adds=f"candidates {_CANDIDATES_SCHEMA}",
    )


def _fit_from_candidates(candidates_df: DataFrame) -> dict[str, EntityTypeModel]:
    """Fit one model per entity type from the pattern counts.

    The counts are safe to collect: each type has at most 3^4 vote patterns times 2^7 trait
    patterns, regardless of corpus size.
    """
    counts_df = (
        candidates_df.select(F.inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
    )
    patterns_by_type = groupby(sorted(counts_df.collect()), lambda row: row.kind)
    return {
        entity_type: _fit_entity_type_model(list(patterns))
        for entity_type, patterns in patterns_by_type
    }


def fit_span_model(docs: DataFrame) -> dict[str, EntityTypeModel]:
    """Fit a model for each entity type that has a candidate span in the ``text`` column.

    Null and empty texts are ignored, and other texts are never truncated. Empty input gives an
    empty model.
    """
    return _fit_from_candidates(_add_candidates(docs, keeps=[]))


def _accepted_spans(model: Mapping[str, EntityTypeModel], threshold: float) -> Column:
    """Select base candidates, plus those with a positive vote and confidence >= ``threshold``."""

    def add_confidence(span: Column) -> Column:
        weights = F.lit(None).cast("array<double>")
        for entity_type, type_model in model.items():
            weights = F.when(
                span.kind == entity_type,
                F.lit([*type_model.weights, type_model.intercept]),
            ).otherwise(weights)
        features = F.concat(span.votes, span.traits, F.lit([1]))
        logit = F.aggregate(
            F.zip_with(features, weights, lambda feature, weight: feature * weight),
            F.lit(0.0),
            lambda acc, term: acc + term,
        )
        return span.withField("confidence", 1 / (1 + F.exp(-logit)))

    def is_accepted(span: Column) -> Column:
        return span.base | F.array_contains(span.votes, YES) & (
            span.confidence >= threshold
        )

    def format_span(span: Column) -> Column:
        is_malformed = ~span.base & span.kind.isin(
            [base_type.name for base_type in BASE_ENTITY_TYPES]
        )
        entity_type = F.when(
            is_malformed, F.concat(F.lit("possible_"), span.kind)
        ).otherwise(span.kind)
        return span.withField("kind", entity_type).dropFields("votes", "traits")

    spans = F.filter(F.transform("candidates", add_confidence), is_accepted)
    return F.transform(spans, format_span).alias("spans")


def find_personal_data(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Fit on ``docs`` and return ``doc_id, spans`` for every row, scanning the texts once.

    Each span has ``kind, start, end, base, confidence``, with offsets in code points and an
    exclusive end. Spans are sorted by start, then in ``ENTITY_TYPES`` order. Base spans
    (well-formed emails, IPs, card numbers and phone numbers) are always included. The classifier
    adds other entity types, and reports malformed base types as ``possible_<kind>``.

    Null and empty texts have no spans, and other texts are never truncated. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input gives empty output.
    """
    candidates_df = _add_candidates(
        docs.select("doc_id", text_or_empty()), keeps=["doc_id"]
    )
    candidates_df = materialize(candidates_df, "candidates")
    return candidates_df.select(
        "doc_id", _accepted_spans(_fit_from_candidates(candidates_df), threshold)
    )


def redact(
    docs: DataFrame, model: Mapping[str, EntityTypeModel], threshold: float = 0.6
) -> DataFrame:
    """Return ``doc_id, text`` with each span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder. For entity types missing from ``model``, only base
    spans are redacted. Null texts stay null, texts are never truncated, duplicate rows pass
    through, other columns are dropped, and empty input gives empty output.
    """

    def mask_spans(text: str | None, spans: list[dict]) -> tuple:
        replacements = (
            (span["start"], span["end"], f"[{span['kind'].upper()}]") for span in spans
        )
        return (text and replaced(text, replacements),)

    candidates_df = _add_candidates(docs, keeps=["doc_id", "text"])
    return map_columns(
        candidates_df.select("doc_id", "text", _accepted_spans(model, threshold)),
        vectorize_row_function(mask_spans),
        reads=["text", "spans"],
        keeps=["doc_id"],
        adds="text string",
    )
