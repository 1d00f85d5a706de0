"""Test toxicity scores against reference Kneser-Ney models and held-out labels. The insults are made up."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creaseline.errors import ConfigurationError
from creaseline.llm import kneser_ney
from creaseline.llm.queries import toxicity_scores
from creaseline.llm.toxicity import fit_toxicity, score_toxicity
from creaseline.llm.toxicity_files import load_model, save_model
from creaseline.llm.weight_sums import sum_weights
from tests.llm.corpora import documents, prose, table

BOUNDARY_TOKEN = "<edge>"


def runs(text: str | None) -> list[tuple]:
    words = [
        BOUNDARY_TOKEN,
        BOUNDARY_TOKEN,
        *re.findall(r"[^\W_]+", (text or "").lower()),
        BOUNDARY_TOKEN,
    ]
    return list(zip(words, words[1:], words[2:]))


class ReferenceModels:
    """Both per-class Kneser-Ney models, computed directly from their formulas. Class 1 is toxic."""

    def __init__(self, examples: list[tuple[str, int]]):
        docs_by_class = [
            [runs(text) for text, label in examples if label == c] for c in (0, 1)
        ]
        self.sizes = [len(docs) for docs in docs_by_class]
        self.pairs = [
            Counter(trigram[1:] for trigram in {t for doc in docs for t in doc})
            for docs in docs_by_class
        ]
        self.words = [
            Counter(bigram[1:] for bigram in bigrams) for bigrams in self.pairs
        ]
        suffixes_by_class = [
            [{trigram[n:] for trigram in doc for n in (1, 2)} for doc in docs]
            for docs in docs_by_class
        ]
        self.texts = [
            Counter(suffix for doc in docs for suffix in doc)
            for docs in suffixes_by_class
        ]
        class_by_unigram = self._leanings(self.words)
        self.telling = class_by_unigram.keys() | {
            (v, w)
            for (v, w), c in self._leanings(self.pairs).items()
            if c not in (class_by_unigram.get((v,)), class_by_unigram.get((w,)))
        }
        self.given = [
            sum(n - self.kept(w, n) for w, n in unigrams.items())
            for unigrams in self.words
        ]
        self.opened, self.spare = Counter(), Counter()
        for c, bigrams in enumerate(self.pairs):
            for bigram, count in bigrams.items():
                self.opened[c, bigram[0]] += count
                self.spare[c, bigram[0]] += count - self.kept(bigram, count)

    def _leanings(self, counts: list[Counter]) -> dict:
        def is_overrepresented(a: int, b: int, total_a: int, total_b: int) -> bool:
            p = 2 * total_a / (2 * total_a + total_b)
            log_likelihood_ratio = sum(
                n * math.log(n / (a + b) / q) for n, q in ((a, p), (b, 1 - p)) if n
            )
            return (
                a > (a + b) * p
                and log_likelihood_ratio > math.log(total_a + total_b) / 2
            )

        measures = (counts, [class_counts.total() for class_counts in counts]), (
            self.texts,
            self.sizes,
        )
        return {
            ngram: c
            for c in (0, 1)
            for ngram in counts[c]
            if all(
                is_overrepresented(
                    n[c][ngram], n[1 - c][ngram], totals[c], totals[1 - c]
                )
                for n, totals in measures
            )
        }

    def kept(self, ngram: tuple, count: int) -> float:
        return max(count - 0.75, 0) if ngram in self.telling else 0

    def chance(self, c: int, context: str, word: str) -> float:
        counts = [unigrams[(word,)] for unigrams in self.words]
        background_prob = (sum(n - self.kept((word,), n) for n in counts) or 1) / (
            sum(self.given) + 1
        )
        unigram_prob = (
            self.kept((word,), counts[c]) + self.given[c] * background_prob
        ) / len(self.pairs[c])
        if not self.opened[c, context]:
            return unigram_prob
        discounted_count = self.kept((context, word), self.pairs[c][context, word])
        return (discounted_count + self.spare[c, context] * unigram_prob) / self.opened[
            c, context
        ]

    def log_ratio(self, text: str | None) -> float:
        log_ratios = [
            math.log(self.chance(1, v, w) / self.chance(0, v, w))
            for _, v, w in runs(text)
        ]
        return sum(log_ratios) / len(log_ratios)


def make_comment(seed: int, *phrases: str, length: int = 25) -> str:
    words = prose(seed, length).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


# Covers a toxic word, a toxic phrase made of benign words, and a benign use of a toxic word.
COMMENT_TYPES = [
    (1, ["Grobnak!"]),
    (1, ["soggy turnip"]),
    (1, ["weasel", "weasel"]),
    (1, ["weasel"]),
]
COMMENT_TYPES += [(0, ["soggy", "turnip"])] * 5 + [
    (0, ["weasel burrow"]),
    (0, []),
    (0, ["thanks"]),
]
COMMENT_TYPES += [(0, ["turnip", "soggy", "thanks"])] * 4
EXAMPLES = [
    (f"Burrow {make_comment(n, *COMMENT_TYPES[n % 16][1])}", COMMENT_TYPES[n % 16][0])
    for n in range(1600)
]


def fit(spark, examples: list[tuple], extra_labels: tuple = ()):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = [(n, 1, label) for n, (_, label) in enumerate(examples)]
    return fit_toxicity(docs, table(spark, "labels", [*labels, *extra_labels]))


def scores(spark, model, texts: list) -> list:
    return sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kneser_ney, "TEXT_BYTES_PER_LOT", 100_000)
        return fit(spark, EXAMPLES, [(0, 1, 0), (4, 1, None), (None, 1, 1), (-1, 1, 1)])


def test_log_ratio_matches_normalised_reference_models(spark, model):
    reference = ReferenceModels(EXAMPLES)
    assert {
        ("grobnak",),
        ("thanks",),
        ("soggy", "turnip"),
        ("weasel", "burrow"),
    } <= reference.telling
    vocabulary = {word for unigrams in reference.words for (word,) in unigrams} | {
        "<unknown>"
    }
    for c, context in [
        (1, "soggy"),
        (0, "weasel"),
        (1, BOUNDARY_TOKEN),
        (0, "<unknown>"),
    ]:
        assert sum(
            reference.chance(c, context, word) for word in vocabulary
        ) == pytest.approx(1)

    texts = [text for text, _ in EXAMPLES[:40]] + [
        None,
        "",
        "...",
        "“GROBNAK”",
        "soggy",
    ]
    texts.append(make_comment(1, "soggy turnip", length=50_000))
    actual = [row.log_ratio for row in scores(spark, model, texts)]
    assert actual == pytest.approx(
        [reference.log_ratio(text) for text in texts], abs=1e-9
    )


def test_classifies_unseen_texts_by_words_and_phrases(spark, model):
    toxic = [
        make_comment(5000, "grobnak"),
        make_comment(5001, "soggy turnip"),
        make_comment(5002, "weasel"),
    ]
    benign = [
        make_comment(5003, "turnip soggy"),
        make_comment(5004, "weasel burrow"),
        prose(5005),
        "",
        None,
    ]
    actual = scores(spark, model, toxic + benign)
    assert [row.kept for row in actual] == [False] * 3 + [True] * 5


def test_joined_weights_match_broadcast_weights(spark, model):
    docs = documents(spark, [(n // 2, EXAMPLES[n // 2][0]) for n in range(64)])
    docs, weights = docs.select("doc_id", "text"), model.contrast.weights
    expected = [row.total for row in sorted(sum_weights(docs, weights).collect())]
    for broadcast_limit in (0, 2):
        actual = [
            row.total
            for row in sorted(sum_weights(docs, weights, broadcast_limit).collect())
        ]
        assert actual == pytest.approx(expected)


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    with pytest.raises(ConfigurationError):
        load_model(spark, str(tmp_path))
    save_model(model, str(tmp_path))
    with pytest.raises(ConfigurationError):
        save_model(model, str(tmp_path))
    texts = [
        make_comment(5000, "grobnak"),
        make_comment(5001, "soggy turnip"),
        prose(5002),
        None,
    ]
    assert scores(spark, load_model(spark, str(tmp_path)), texts) == scores(
        spark, model, texts
    )


def test_duplicates_and_one_long_text_do_not_make_benign_words_toxic(spark):
    duplicates = [(make_comment(7000, "grobnak", "teapot lid"), 1)] * 800
    long_example = [(make_comment(7001, "grobnak", *["saucer"] * 200, length=2000), 1)]
    unspaced = [(f"{prose(n, 5)}笨{prose(-n, 5)}", 1) for n in range(1, 60)]
    model = fit(spark, EXAMPLES + duplicates + long_example + unspaced)
    texts = [
        make_comment(7002, "teapot lid", "saucer"),
        make_comment(7003, "grobnak"),
        "你真笨啊",
    ]
    assert [row.kept for row in scores(spark, model, texts)] == [True, False, False]


@pytest.mark.parametrize("examples", [[], [("Hello.", 0), (None, 0)]])
def test_keeps_all_texts_when_trained_without_toxic_examples(spark, examples):
    model = fit(spark, examples)
    assert [row.kept for row in scores(spark, model, ["Grobnak!", None])] == [
        True,
        True,
    ]
    assert scores(spark, model, []) == []


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    # Use sf0.1 because the smaller samples hold out only a handful of toxic documents.
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = toxicity_scores(spark, corpus_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )
