"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

All counts are continuation counts: a bigram or unigram counts once per distinct preceding word.
Duplicate texts and passages therefore have no effect.

    P_c(w | v) = (kept_c(v w) + given_c(v) * P_c(w)) / total_c(v)
    P_c(w)     = (kept_c(w) + given_c * P(w)) / total_c
    P(w)       = (backoff mass of w from both classes; 1 if unseen) / (total backoff mass + 1)

Here ``kept`` is the discounted count and ``given`` is the backoff mass. A discriminative n-gram
retains its count minus the discount. One that is too rare or too evenly distributed is pruned and
its whole count goes to the lower order, as in Siivola et al., "On Growing and Pruning Kneser-Ney
Smoothed N-Gram Models", 2007. Both models then estimate its probability from the same shared
counts, so it adds no noise to their comparison.

P(w) cancels in the log-likelihood ratio. What remains is a per-word constant and a weight for each
discriminative unigram, each discriminative bigram and each context word of such a bigram.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creaseline.llm.batches import map_slices
from creaseline.llm.word_ids import (
    BATCH_BYTES,
    ID_BITS,
    NO_WORD,
    pack_pair_keys,
    split_words,
)
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_ids_if_small

CLASSES = ("toxic", "ordinary")
# Trigrams are shuffled as packed arrays per hash bucket (``lot``). One task counts each bucket.
TEXT_BYTES_PER_LOT = 2 * 1024 * 1024

_PARCEL = ("context", "word", "before", "new_pair", "new_word")


@dataclass(frozen=True)
class SmoothingConfig:
    """Pruning and discounting parameters for n-gram counts.

    An n-gram is retained if it is over ``ratio`` times as frequent in one class as in the other,
    with enough evidence to justify a parameter under the Bayesian information criterion. This must
    hold for both its continuation count and its document frequency, so neither duplicates nor a
    single long text can qualify it.
    """

    discount: float = 0.75
    ratio: float = 2.0

    def _exceeds(
        self, label: str, other_label: str, suffix: str, totals: Row
    ) -> Column:
        counts = F.col(label + suffix), F.col(other_label + suffix)
        null_prob = (
            self.ratio
            * totals[label]
            / (self.ratio * totals[label] + totals[other_label])
        )
        log_likelihood_gain = sum(
            F.zeroifnull(observed * F.log(F.try_divide(observed, sum(counts) * prob)))
            for observed, prob in zip(counts, (null_prob, 1 - null_prob))
        )
        bic_penalty = math.log(totals[label] + totals[other_label]) / 2
        return (counts[0] > sum(counts) * null_prob) & (
            log_likelihood_gain > bic_penalty
        )

    def leaning(self, totals: Row, text_totals: Row) -> Column:
        """Return the class that an n-gram indicates, or null if it is not discriminative."""

        def label_if_dominant(label: str, other_label: str) -> Column:
            exceeds_by_count = self._exceeds(label, other_label, "", totals)
            return F.when(
                exceeds_by_count
                & self._exceeds(label, other_label, "_texts", text_totals),
                label,
            )

        return F.coalesce(
            label_if_dominant(*CLASSES), label_if_dominant(*reversed(CLASSES))
        )

    def kept(self) -> dict[str, Column]:
        """Return the discounted count columns per class, which are zero where ``leaning`` is null."""
        discounted = {
            c: F.when(F.isnotnull("leaning"), F.col(c) - self.discount) for c in CLASSES
        }
        return {
            f"{c}_kept": F.greatest(count, F.lit(0.0))
            for c, count in discounted.items()
        }


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Toxic minus ordinary log-likelihood: a ``per_word`` constant plus the weights of a text's keys.

    ``weights`` has ``key, weight, frequency``. A key packs two word ids, or ``NO_WORD`` and one id.
    """

    per_word: float
    weights: DataFrame


def _is_first_occurrence(text_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (
        ~pd.Series(pack_pair_keys(text_indices, pd.factorize(keys)[0]))
        .duplicated()
        .to_numpy()
    )


def _pack_trigrams(batch: pa.RecordBatch, lots: int) -> Iterator[pa.RecordBatch]:
    """Yield distinct trigrams, counting the texts whose first use of the last bigram or word is there.

    Packing them into sorted arrays takes less than half the shuffle space of individual rows.
    """
    words = split_words(batch["text"])
    context = words.back(1)
    bigram_keys = pack_pair_keys(context, words.ids)
    trigrams = pa.table(
        {
            "lot": ((context * np.int64(31) + words.ids) % lots).astype(np.int32),
            "is_toxic": batch["is_toxic"].take(words.text_no),
            "context": context,
            "word": words.ids,
            "before": words.back(2),
            "new_pair": _is_first_occurrence(words.text_no, bigram_keys),
            "new_word": _is_first_occurrence(words.text_no, words.ids),
        }
    )
    names = trigrams.column_names
    trigrams = trigrams.group_by(names[:5], use_threads=False).aggregate(
        [(n, "sum") for n in names[5:]]
    )
    column_types = dict.fromkeys(names, pa.int32()) | {"is_toxic": pa.bool_()}
    trigrams = trigrams.rename_columns(names).cast(pa.schema(column_types))
    trigrams = trigrams.sort_by(
        [(name, "ascending") for name in ("new_pair", "new_word", "context")]
    )
    packed = trigrams.group_by(names[:2], use_threads=False).aggregate(
        [(n, "list") for n in _PARCEL]
    )
    yield from packed.rename_columns(names).to_batches()


def _sum_by_class(value: Column, suffix: str = "") -> list[Column]:
    class_filters = zip(CLASSES, (F.col("is_toxic"), ~F.col("is_toxic")))
    return [
        F.sum(F.when(in_class, value).otherwise(0)).alias(name + suffix)
        for name, in_class in class_filters
    ]


def _sum_class_counts(*suffixes: str) -> list[Column]:
    return [F.sum(c + suffix).alias(c + suffix) for suffix in suffixes for c in CLASSES]


def count_bigrams(examples: DataFrame, lots: int) -> DataFrame:
    """Compute the continuation count and two text counts for each ``context, word`` and class.

    ``_texts`` counts the texts containing the bigram, and ``_firsts`` those where the word first
    occurs in that bigram. Each batch emits a frequent bigram only once per distinct preceding word.
    """
    schema = ", ".join(
        ["lot int", "is_toxic boolean", *(f"{n} array<int>" for n in _PARCEL)]
    )
    return (
        map_slices(examples, partial(_pack_trigrams, lots=lots), schema, BATCH_BYTES)
        .repartition(lots, "lot")
        .select("lot", "is_toxic", F.inline_outer(F.arrays_zip(*_PARCEL)))
        .groupBy("lot", "context", "word", "before", "is_toxic")
        .agg(F.sum("new_pair").alias("texts"), F.sum("new_word").alias("firsts"))
        .groupBy("lot", "context", "word")
        .agg(
            *_sum_by_class(F.lit(1)),
            *_sum_by_class(F.col("texts"), "_texts"),
            *_sum_by_class(F.col("firsts"), "_firsts"),
        )
        .drop("lot")
    )


def _count_unigrams(bigrams: DataFrame) -> DataFrame:
    return bigrams.groupBy("word").agg(
        *(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES),
        *(F.sum(f"{c}_firsts").alias(f"{c}_texts") for c in CLASSES),
    )


def _select_discriminative_bigrams(
    bigrams: DataFrame, words: DataFrame, text_totals: Row, smoothing: SmoothingConfig
) -> DataFrame:
    """Select the bigrams that indicate a class that neither of their words indicates on its own."""
    leaning = smoothing.leaning(
        bigrams.agg(*_sum_class_counts("")).first(), text_totals
    )
    discriminative = bigrams.withColumn("leaning", leaning).where("leaning IS NOT NULL")
    for word_col in ("context", "word"):
        word_classes = words.selectExpr(f"word AS {word_col}", "leaning")
        discriminative = discriminative.join(
            word_classes, [word_col, "leaning"], "left_anti"
        )
    return materialize(discriminative.withColumns(smoothing.kept()), "telling")


def _compute_weights(
    rows: DataFrame, first_id: Column, second_id_col: str, term_template: str
) -> DataFrame:
    """Compute key weights from a SQL log-likelihood term, with ``{c}`` as the class placeholder."""
    toxic, ordinary = (F.zeroifnull(F.expr(term_template.format(c=c))) for c in CLASSES)
    return rows.select(
        (F.shiftleft(first_id.cast("bigint"), ID_BITS) + F.col(second_id_col)).alias(
            "key"
        ),
        (toxic - ordinary).alias("weight"),
        F.expr("toxic + ordinary AS frequency"),
    )


def fit_likelihood_ratio_model(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> LikelihoodRatioModel:
    """Fit both models on all materialized ``text, is_toxic`` rows and return their log ratio.

    If either class has no examples, the model scores every text as zero.
    """
    spark = examples.sparkSession
    text_totals = examples.agg(
        *_sum_by_class(F.lit(1)), F.sum(F.octet_length("text")).alias("size")
    ).first()
    if not (text_totals.toxic and text_totals.ordinary):
        return LikelihoodRatioModel(
            0.0, spark.createDataFrame([], "key long, weight double, frequency long")
        )
    bigrams = count_bigrams(examples, lots=text_totals.size // TEXT_BYTES_PER_LOT + 1)
    bigrams = materialize(bigrams, "pairs", compression="zstd")

    words = materialize(_count_unigrams(bigrams), "words")
    totals = words.agg(*_sum_class_counts("")).first()
    words = words.withColumn("leaning", smoothing.leaning(totals, text_totals))
    words = words.withColumns(smoothing.kept())
    discounted_totals = words.agg(*_sum_class_counts("_kept")).first()
    backoff_mass = {c: totals[c] - discounted_totals[f"{c}_kept"] for c in CLASSES}
    shared_prob = F.expr("toxic - toxic_kept + ordinary - ordinary_kept") / (
        sum(backoff_mass.values()) + 1
    )
    words = words.withColumns(
        {f"{c}_lent": backoff_mass[c] * shared_prob for c in CLASSES}
    )
    unigram_probs = [
        (F.expr(f"{c}_kept + {c}_lent") / totals[c]).alias(f"{c}_alone")
        for c in CLASSES
    ]

    discriminative = _select_discriminative_bigrams(
        bigrams, words, text_totals, smoothing
    )
    context_stats = discriminative.groupBy("context").agg(
        *_sum_class_counts("_kept"), F.count("*").alias("pairs")
    )
    contexts = bigrams.join(
        broadcast_ids_if_small(context_stats.select("context")), "context", "left_semi"
    )
    contexts = (
        contexts.groupBy("context")
        .agg(*_sum_class_counts(""))
        .join(context_stats, "context")
    )
    contexts = materialize(contexts, "contexts")
    context_backoff = contexts.selectExpr(
        "context", "pairs", *(f"{c} - {c}_kept {c}_given" for c in CLASSES)
    )
    discriminative = with_summary(
        discriminative, context_backoff, ["context"], size="pairs", salt_by="word"
    )
    discriminative = discriminative.join(words.select("word", *unigram_probs), "word")

    no_context = F.lit(NO_WORD)
    bigram_term = "log1p(try_divide({c}_kept, {c}_given * {c}_alone))"
    weight_dfs = [
        _compute_weights(
            words.where("leaning IS NOT NULL"),
            no_context,
            "word",
            "log1p({c}_kept / {c}_lent)",
        ),
        _compute_weights(
            contexts, no_context, "context", "log1p(-try_divide({c}_kept, {c}))"
        ),
        _compute_weights(discriminative, F.col("context"), "word", bigram_term),
    ]
    weights = reduce(DataFrame.union, weight_dfs).groupBy("key")
    weights = weights.agg(
        F.sum("weight").alias("weight"), F.max("frequency").alias("frequency")
    )
    toxic, ordinary = (math.log(backoff_mass[c] / totals[c]) for c in CLASSES)
    return LikelihoodRatioModel(toxic - ordinary, materialize(weights, "weights"))
