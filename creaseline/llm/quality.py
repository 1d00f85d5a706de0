"""Score document quality with hierarchical empirical Bayes.

A classifier turns a text's statistics and spelling into a likelihood ratio. The prior comes from
the document's site: each path's rate of good documents is distributed around its host's rate, and
each host's around the corpus rate. Prior strengths are estimated from the corpus itself, so sparse
sites shrink towards their parent level, and sites matter only to the extent that they differ.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.documents import row_key, text_or_empty
from creaseline.llm.logistic import fit_logistic
from creaseline.llm.spelling import SpellingModel, fit_spelling_model
from creaseline.llm.text_features import extract_text_features
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize

TRAINING_ROWS = 50_000
# Lower and upper bounds on a level's prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 100_000.0
# Assumed fraction of good documents when the labels are insufficient to train a classifier.
DEFAULT_GOOD_RATE = 0.99
# Assumed fraction of bad documents that are gibberish with prose-like statistics.
GIBBERISH_RATE = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model of the good vs. bad log likelihood ratio, with the labels' base rate."""

    weights: tuple[float, ...] = ()
    offset: float = 0.0
    good_rate: float = DEFAULT_GOOD_RATE

    def evidence(self, features: Column, gibberish: Column) -> Column:
        """Return the log likelihood ratio (LLR) of good vs. bad, where bad includes gibberish."""
        terms = (weight * features[i] for i, weight in enumerate(self.weights))
        llr = sum(terms, F.lit(self.offset))
        if self.weights:
            spelling_llr = -gibberish - math.log(GIBBERISH_RATE)
            llr = F.least(llr, spelling_llr) - F.log1p(
                F.exp(-F.abs(llr - spelling_llr))
            )
        return F.when(features.isNotNull(), llr)


def _sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    key_hash = F.xxhash64(key)
    # Downsample first, or every task would send its top rows to the task that applies the limit.
    return (
        df.where(F.pmod(key_hash, df.count() or 1) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def _train_spelling_model(
    docs: DataFrame, labels_df: DataFrame, training_rows: int
) -> SpellingModel:
    good_ids_df = _sample_rows(
        labels_df.where("label = 1").select("doc_id"), "doc_id", training_rows
    )
    return fit_spelling_model(
        docs.select("doc_id", text_or_empty()).join(F.broadcast(good_ids_df), "doc_id")
    )


def _train_classifier(features_df: DataFrame, training_rows: int) -> QualityClassifier:
    labelled_df = features_df.where("label IS NOT NULL AND features IS NOT NULL")
    sample = (
        _sample_rows(labelled_df, "row_key", training_rows)
        .select("label", "features")
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return QualityClassifier()
    features = np.stack(sample["features"].to_numpy())
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    weights, intercept = fit_logistic(
        (features - mean) / scale, labels, np.ones(len(labels))
    )
    weights = weights / scale
    good_rate = float(labels.mean())
    offset = intercept - weights @ mean - math.log(good_rate / (1 - good_rate))
    return QualityClassifier(tuple(weights.tolist()), float(offset), good_rate)


def _compute_posterior(prior: Column, evidence: Column) -> Column:
    """Apply Bayes' rule to a prior and a log likelihood ratio to get P(good)."""
    prior = F.least(F.greatest(prior, F.lit(1e-9)), F.lit(1 - 1e-9))
    return prior / (prior + (1 - prior) * F.exp(-evidence))


def _estimate_prior_strength(
    group_stats_df: DataFrame, level: str, parent: str, variance: float
) -> float:
    """Estimate the parent rate's weight, as a document pseudo-count, by the method of moments.

    The groups' variance around their parents, beyond sampling noise, gives the intraclass
    correlation.
    """
    size = F.col(f"{level}_docs")
    parent_size = F.col(f"{parent}_docs")
    rate_diff = F.col(f"{level}_good") / size - F.col(f"{parent}_good") / parent_size
    dof = 1 - size / parent_size
    moments = F.sum(size * rate_diff * rate_diff - variance * dof), F.sum(
        variance * (size - 1) * dof
    )
    excess_variance, max_excess_variance = (
        group_stats_df.where(size > 0).select(*moments).first()
    )
    if not max_excess_variance or excess_variance <= 0:
        return STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR
    )


def _leave_one_out_rate(level: str, prior: Column, strength: float) -> Column:
    """Return a level's posterior rate excluding the current document, to avoid double counting."""
    other_good = F.col(f"{level}_good") - F.coalesce("belief", F.lit(0.0))
    other_docs = F.col(f"{level}_docs") - F.isnotnull("belief").cast("int")
    return (strength * prior + other_good) / (strength + other_docs)


def _add_site_priors(classified_df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` by aggregating ``belief`` over a site's documents."""
    path_stats_df = classified_df.groupBy("host", "path").agg(
        F.count("*").alias("path_rows"),
        F.count("belief").alias("path_docs"),
        F.expr("coalesce(sum(belief), 0) AS path_good"),
        F.expr("coalesce(sum(belief * belief), 0) AS path_squares"),
    )
    path_stats_df = materialize(path_stats_df, "paths")
    totals = path_stats_df.select(
        F.sum("path_docs"), F.sum("path_good"), F.sum("path_squares")
    ).first()
    num_docs, total_good, sum_squares = totals if totals[0] else (1, 0.0, 0.0)
    corpus_rate = total_good / num_docs
    variance = max(sum_squares / num_docs - (total_good / num_docs) ** 2, 0.0)

    host_stats_df = path_stats_df.groupBy("host").agg(
        F.count("*").alias("host_paths"),
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_good").alias("host_good"),
    )
    site_stats_df = with_summary(
        path_stats_df, host_stats_df, ["host"], size="host_paths", salt_by="path"
    )
    site_stats_df = materialize(site_stats_df, "sites")
    hosts_with_totals_df = host_stats_df.withColumns(
        {"all_docs": F.lit(num_docs), "all_good": F.lit(total_good)}
    )
    host_strength = _estimate_prior_strength(
        hosts_with_totals_df, "host", "all", variance
    )
    path_strength = _estimate_prior_strength(site_stats_df, "path", "host", variance)
    return (
        with_summary(
            classified_df,
            site_stats_df,
            ["host", "path"],
            size="path_rows",
            salt_by="row_key",
        )
        .withColumn(
            "host_prior", _leave_one_out_rate("host", F.lit(corpus_rate), host_strength)
        )
        .withColumn(
            "path_prior",
            _leave_one_out_rate("path", F.col("host_prior"), path_strength),
        )
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Score every row, returning ``doc_id, evidence, host_prior, path_prior, score, kept, row_key``.

    ``labels`` has ``doc_id, quality`` (0 or 1) for some documents. The classifier is fitted on at
    most ``training_rows`` of them, sampled by hash. Site rates aggregate all documents, using the
    label if there is one and the classifier's probability otherwise. ``host`` and ``path`` identify
    the site; for URLs, see ``sites``. ``kept`` is true if ``score`` is at least ``threshold``.

    A null or wordless text has null evidence, scores 0 and is excluded from its site's rate; other
    texts are never truncated. A null host or path is treated as "". Label rows containing a null
    are ignored, and the lowest label is used if an id has several. Unless both classes are
    labelled, no classifier is trained and every text with words scores about ``DEFAULT_GOOD_RATE``.
    Null ids and duplicate rows are scored like any other row, other columns are ignored, and empty
    input gives empty output.
    """
    site_cols = [
        F.coalesce(column, F.lit("")).alias(name)
        for name, column in {"host": host, "path": path}.items()
    ]
    deduped_labels_df = labels.groupBy("doc_id").agg(
        F.expr("double(min(quality) > 0) AS label")
    )
    spelling_model = _train_spelling_model(docs, deduped_labels_df, training_rows)
    features_df = map_columns(
        docs.select("doc_id", row_key(), *site_cols, text_or_empty()),
        vectorize_row_function(
            lambda text: (extract_text_features(text), spelling_model.gibberish(text))
        ),
        reads=["text"],
        keeps=["doc_id", "row_key", "host", "path"],
        adds="features array<double>, gibberish double",
    )
    features_df = materialize(
        features_df.join(deduped_labels_df, "doc_id", "left"), "features"
    )

    classifier = _train_classifier(features_df, training_rows)
    text_only_posterior = _compute_posterior(
        F.lit(classifier.good_rate), F.col("evidence")
    )
    usable_label = F.when(
        F.isnotnull("features") & bool(classifier.weights), F.col("label")
    )
    evidence = classifier.evidence(F.col("features"), F.col("gibberish"))
    classified_df = features_df.withColumn("evidence", evidence)
    classified_df = classified_df.withColumn(
        "belief", F.coalesce(usable_label, text_only_posterior)
    )
    score = F.coalesce(
        _compute_posterior(F.col("path_prior"), F.col("evidence")), F.lit(0.0)
    )
    return _add_site_priors(classified_df).select(
        "doc_id",
        "evidence",
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "row_key",
    )
