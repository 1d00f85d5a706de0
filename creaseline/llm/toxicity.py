"""Score toxicity using the likelihood ratio between a toxic and a non-toxic language model.

Both models come from ``kneser_ney``. Their log-likelihoods are normalised by text length, and a
monotonic calibration curve, fitted on the labelled texts, maps the difference to a probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.documents import row_key, text_or_empty
from creaseline.llm.kneser_ney import (
    LikelihoodRatioModel,
    SmoothingConfig,
    fit_likelihood_ratio_model,
)
from creaseline.llm.logistic import fit_logistic
from creaseline.llm.weight_sums import sum_weights
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_ids_if_small

# Candidate scales, in nats per word, at which the curve changes from linear to logarithmic.
ASINH_SCALES = (1.0, 1e-1, 1e-2, 1e-3, 1e-4)
# Histogram bins per factor of e used to fit the curve, on the order of a thousand bins in total.
CALIBRATION_BINS = 32


@dataclass(frozen=True)
class CalibrationCurve:
    """A logistic curve over the inverse hyperbolic sine of a text's excess log ratio.

    The excess is the per-word log ratio minus the baseline for an uninformative text. The asinh
    scale is needed because one insult moves it a thousand times less in a long page than in a
    short comment.
    """

    knee: float
    slope: float
    intercept: float

    def chance(self, excess: Column) -> Column:
        """Return the probability that a text is toxic."""
        return 1 / (
            1 + F.exp(-self.slope * F.asinh(excess / self.knee) - self.intercept)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A likelihood ratio model and its calibration curve."""

    contrast: LikelihoodRatioModel
    curve: CalibrationCurve


def _add_excess_log_ratio(
    texts: DataFrame, ratio_model: LikelihoodRatioModel
) -> DataFrame:
    """Add ``excess``. The end-of-text token is also predicted, so the length is never zero."""
    sums = sum_weights(texts, ratio_model.weights)
    return sums.withColumn("excess", F.expr("total / (n_words + 1)"))


def _fit_calibration_curve(scored: DataFrame) -> CalibrationCurve:
    bin_center = (
        F.round(F.asinh(F.col("excess") / min(ASINH_SCALES)) * CALIBRATION_BINS)
        / CALIBRATION_BINS
    )
    histogram = (
        scored.groupBy(F.sinh(bin_center) * min(ASINH_SCALES), "is_toxic")
        .count()
        .collect()
    )
    # Add one non-toxic pseudo-count so that nothing is classified as toxic without labels.
    excess, targets, counts = np.array(sorted([(0.0, False, 1), *histogram]), float).T

    def fit_at_scale(scale: float) -> tuple[float, CalibrationCurve]:
        feature = np.arcsinh(excess / scale)
        (slope,), intercept = fit_logistic(feature[:, None], targets, counts)
        logits = slope * feature + intercept
        loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return loss, CalibrationCurve(scale, float(slope), intercept)

    return min(map(fit_at_scale, ASINH_SCALES), key=lambda fit: fit[0])[1]


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize ``text, is_toxic`` for labelled documents. Deduplication shuffles only hashes."""
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.expr("max(int(toxic)) > 0 AS is_toxic")), "labels"
    )
    texts = docs.select("doc_id", text_or_empty())
    by_hash = texts.join(broadcast_ids_if_small(doc_labels), "doc_id").groupBy(
        F.xxhash64("text"), "is_toxic"
    )
    deduped_labels = (
        by_hash.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "is_toxic")
        .distinct()
    )
    deduped_labels = broadcast_ids_if_small(materialize(deduped_labels, "labels"))
    return materialize(
        texts.join(deduped_labels, "doc_id").drop("doc_id"),
        "examples",
        compression="zstd",
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Fit a model on the full text of every document that has a label in ``doc_id, toxic``.

    Duplicate texts with different ids count once. Null ids and labels are ignored, and an id with
    conflicting labels is toxic. If either class has no documents, all texts get the same score,
    which is below 0.5 unless there are only toxic examples.
    """
    examples = _build_training_examples(docs, labels)
    ratio_model = fit_likelihood_ratio_model(examples, smoothing)
    return ToxicityModel(
        ratio_model,
        _fit_calibration_curve(_add_excess_log_ratio(examples, ratio_model)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row by its text, returning ``doc_id, n_words, log_ratio, score, kept, row_key``.

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood per word, ``score`` is the
    probability that the text is toxic, and ``kept`` is true if the score is below the threshold.
    Null texts and texts with no words score like any uninformative text, and identical texts get
    the same score. Texts are never truncated, other columns are ignored, and empty input gives
    empty output.
    """
    scored = _add_excess_log_ratio(
        docs.select(row_key(), text_or_empty()), model.contrast
    )
    return scored.withColumn("score", model.curve.chance(F.col("excess"))).select(
        "row_key.doc_id",
        "n_words",
        (F.col("excess") + model.contrast.per_word).alias("log_ratio"),
        "score",
        (F.col("score") < threshold).alias("kept"),
        "row_key",
    )
