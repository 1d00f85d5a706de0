"""Tests for the text quality classifier and the shrinkage of its host and path priors."""

import math
import random
import re

import pytest

from creaseline.llm.corpus import read_table
from creaseline.llm.quality import score_quality
from creaseline.llm.sites import extract_host, extract_section
from tests.builders import values
from tests.llm.corpora import documents, prose, table

SITE_COLUMNS = {"host": "source", "path": "lang"}


def junk_text(seed: int) -> str:
    """Return prose that is deliberately corrupted to be low quality."""
    return prose(seed).upper().replace(" ", "!!! ")


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    docs = read_table(spark, sample_dir, "documents")
    scores = score_quality(docs, labels.where("doc_id % 2 = 0"), **SITE_COLUMNS)
    held_out = values(
        scores.join(labels.where("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    for quality, min_recall in [(1, 0.99), (0, 0.9)]:
        correct = [kept == quality for label, kept in held_out if label == quality]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_drops_prose_like_gibberish_and_keeps_unseen_script(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    rng = random.Random(1)
    docs = read_table(spark, sample_dir, "documents")
    good_docs = docs.join(labels.where("quality = 1"), "doc_id").where("n_chars > 200")
    # Corrupt high-quality texts by replacing their lowercase letters with random consonants.
    texts = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in values(good_docs, "text")[::12][:20]
    ]
    texts.append(
        "今天早上我们在河边散步，看见几只白色的水鸟。天气很好，孩子们在草地上放风筝，老人坐在树下聊天。"
    )
    extra_docs = documents(spark, [(-n, text) for n, text in enumerate(texts, start=1)])
    scores = score_quality(
        docs.union(extra_docs.select(*docs.columns)), labels, **SITE_COLUMNS
    )
    assert values(scores.where("doc_id < 0 AND kept"), "doc_id") == [-21]


def test_posteriors_match_reference_implementation(spark):
    rng = random.Random(2)
    rates = {(h, p): (h + rng.random() * 3) / 8 for h in range(6) for p in range(3)}
    rows = [
        (*site, rng.random() < rates[site]) for site in rng.choices([*rates], k=900)
    ]

    def get_labels(*site) -> list[bool]:
        return [
            is_good
            for *row_site, is_good in rows
            if tuple(row_site[: len(site)]) == site
        ]

    def estimate_prior_strength(sites) -> float:
        excess_variance = max_excess = 0
        for group, parent in (
            (get_labels(*site), get_labels(*site[:-1])) for site in sites
        ):
            sampling_variance = (
                global_rate * (1 - global_rate) * (1 - len(group) / len(parent))
            )
            excess_variance += (
                len(group) * (sum(group) / len(group) - sum(parent) / len(parent)) ** 2
                - sampling_variance
            )
            max_excess += (len(group) - 1) * sampling_variance
        return max_excess / excess_variance - 1

    global_rate = sum(get_labels()) / len(rows)
    expected = []
    strengths = estimate_prior_strength(
        {site[:1] for site in rates}
    ), estimate_prior_strength(rates)
    for *site, is_good in rows:
        prior = global_rate
        for depth, strength in enumerate(strengths, start=1):
            site_labels = get_labels(*site[:depth])
            prior = (strength * prior + sum(site_labels) - is_good) / (
                strength + len(site_labels) - 1
            )
        expected.append(prior)
    docs = documents(
        spark, [(n, "same", str(p), str(h)) for n, (h, p, _) in enumerate(rows)]
    )
    labels = table(spark, "labels", [(n, int(row[2])) for n, row in enumerate(rows)])
    actual = values(
        score_quality(docs, labels, **SITE_COLUMNS),
        "doc_id",
        "path_prior",
        "evidence",
        "score",
    )
    assert [row[1] for row in actual] == pytest.approx(expected)
    for _, prior, evidence, score in actual:
        assert score / (1 - score) == pytest.approx(
            prior / (1 - prior) * math.exp(evidence)
        )


def test_site_priors_separate_identical_texts_and_shrink_sparse_sites(spark):
    # All texts are identical, so the only signal comes from each site's labelled documents.
    sites = {(f"good{n}", path): [1] * 20 for n in range(4) for path in ("a", "b")}
    sites |= {(f"bad{n}", path): [0] * 20 for n in range(4) for path in ("a", "b")}
    sites |= {("good0", "spam"): [0] * 20, ("good1", "new"): []}
    sites |= {("tiny", "a"): [0], ("new", "a"): []}
    rows = [
        (*site, label) for site, labels in sites.items() for label in [*labels, None]
    ]
    docs = documents(
        spark, [(n, "same", path, host) for n, (host, path, _) in enumerate(rows)]
    )
    labels = table(
        spark, "labels", [(n, label) for n, (_, _, label) in enumerate(rows)]
    )
    scores = values(score_quality(docs, labels, **SITE_COLUMNS), "doc_id", "score")
    score_by_site = {rows[n][:2]: score for n, score in scores if rows[n][2] is None}

    assert score_by_site["good2", "a"] > 0.9 and score_by_site["bad2", "a"] < 0.1
    assert score_by_site["good0", "spam"] < 0.3 and score_by_site["good1", "new"] > 0.8
    assert score_by_site["new", "a"] == pytest.approx(160 / 341, abs=0.01)
    assert (
        score_by_site["bad2", "a"] + 0.1
        < score_by_site["tiny", "a"]
        < score_by_site["new", "a"]
    )


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    docs = documents(spark, [(n, "same", "en", f"host{n // 10}") for n in range(200)])
    labels = table(
        spark, "labels", [(n, int(n % 10 < 7 + n // 10 % 2)) for n in range(200)]
    )
    assert (
        values(score_quality(docs, labels, **SITE_COLUMNS), "path_prior")
        == [pytest.approx(0.75, abs=0.001)] * 200
    )


def test_scores_edge_case_rows(spark):
    train_rows = [
        (n, junk_text(n) if n % 4 == 0 else prose(n), "en", "a")
        for n in range(100, 180)
    ]
    labels = [(n, int(n % 4 > 0)) for n, *_ in train_rows] + [
        (100, 1),
        (101, None),
        (None, 0),
        (1, 1),
    ]
    edge_cases = [
        (1, None),
        (2, " \n"),
        (3, prose(3)),
        (3, prose(3)),
        (4, junk_text(4)),
        (None, prose(5)),
    ]
    docs = documents(spark, [*train_rows, *edge_cases, (6, prose(6, 100_000))])
    scores = score_quality(
        docs, table(spark, "labels", labels), **SITE_COLUMNS, training_rows=60
    )
    actual = values(scores.where("doc_id < 100 OR doc_id IS NULL"), "doc_id", "kept")
    assert [doc_id for doc_id, kept in actual if kept] == [3, 3, 6, None]
    assert [doc_id for doc_id, kept in actual if not kept] == [1, 2, 4]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_non_empty_texts_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, [(1, junk_text(1)), (2, prose(2)), (3, "")])
    scores = score_quality(docs, table(spark, "labels", labels), **SITE_COLUMNS)
    assert values(scores, "doc_id", "kept") == [(1, True), (2, True), (3, False)]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(
        documents(spark, []), table(spark, "labels", [(1, 1)]), **SITE_COLUMNS
    ).isEmpty()


def test_extracts_host_and_section_from_url(spark):
    expected_by_url = {
        "HTTPS://me@WWW.Example.com:8080/News/1.html?a=/b/": ("example.com", "news"),
        "//m.example.org/about#/x/": ("m.example.org", ""),
        "example.net/a/b": ("example.net", "a"),
        None: ("", ""),
    }
    pages = table(spark, "pages", enumerate(expected_by_url))
    actual = values(
        pages.select("page_id", extract_host("url"), extract_section("url"))
    )
    assert [row[1:] for row in actual] == list(expected_by_url.values())
