"""Compare importance resampling with a reference implementation, and top-k with a full sort."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from creaseline.llm import bracketing
from creaseline.llm.documents import filter_by_decisions
from creaseline.llm.queries import importance_sample
from creaseline.llm.resampling import HashedNgrams, resample
from creaseline.llm.target_fit import compute_kl_divergences
from tests.llm.corpora import documents, prose, table


def buckets(text: str | None, longest: int = 2) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    ngrams = [
        words[i : i + n]
        for n in range(1, longest + 1)
        for i in range(len(words) - n + 1)
    ]
    return len(words), [
        zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams
    ]


def reference_sample(docs: list[tuple], target: list[str]) -> Counter:
    source_counts = Counter(b for _, text in docs for b in buckets(text)[1])
    target_counts = Counter(b for text in target for b in buckets(text)[1])
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    rows = []
    for doc_id, text in docs:
        word_count, features = buckets(text)
        log_ratios = [
            math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
            for b in features
        ]
        weight = sum(math.floor(1000 * log_ratio) for log_ratio in log_ratios) // (
            len(log_ratios) or 1
        )
        hash_key = "7:" + ("" if doc_id is None else str(doc_id))
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        rows.append(
            (word_count < 20, doc_id, len(log_ratios), weight, weight + gumbel_noise)
        )
    rows.sort(key=lambda row: (row[0], -row[4], row[1] is None, row[1] or 0))
    sample_size = sum(not row[0] for row in rows) // 4
    return Counter(
        (*row[1:], n if n <= sample_size else None)
        for n, row in enumerate(rows, start=1)
    )


def test_importance_sample_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    target = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_sample(list(zip(docs["doc_id"], docs["text"])), target)
    assert (
        Counter(map(tuple, importance_sample(spark, sample_dir).collect())) == expected
    )


@pytest.mark.parametrize("target", [[prose(1), None, "ÉCOLE École", ""], []])
def test_resample_matches_reference_on_edge_case_rows(spark, target):
    docs = [(n, prose(n, 15 + n)) for n in range(30)] + [(40, prose(1))] * 12
    docs += [
        (None, prose(1)),
        (41, None),
        (42, ""),
        (43, "?!"),
        (44, "ÉCOLE\xa0A_b\x00c 9"),
    ]
    docs.append((-45, prose(45, 100_000)))
    actual = resample(
        documents(spark, docs), table(spark, "benchmark", enumerate(target))
    )
    assert Counter(row[:5] for row in actual.collect()) == reference_sample(
        docs, target
    )


def test_favours_texts_similar_to_target(spark):
    target_text = prose(0, 200).replace("a", "y")
    docs = documents(
        spark, [(n, target_text if n < 20 else prose(n, 200)) for n in range(400)]
    )
    decisions = resample(
        docs, table(spark, "benchmark", [(1, target_text)] * 200), percent=5
    )
    sampled_ids = [row.doc_id for row in filter_by_decisions(docs, decisions).collect()]
    assert len(sampled_ids) == 20 and sum(doc_id < 20 for doc_id in sampled_ids) >= 10


def test_kl_divergences_match_reference_implementation(spark):
    def smoothed_distribution(texts: list) -> list[float]:
        counts = Counter(b for text in texts for b in buckets(text)[1])
        total = counts.total() + 10_000
        return [(counts[b] + 1) / total for b in range(10_000)]

    target = [prose(1, 5000), None, ""]
    corpora = [target, [prose(2, 50_000), "École", "École", None], []]
    actual = compute_kl_divergences(
        *(documents(spark, enumerate(texts)) for texts in [target, *corpora])
    )
    pairs_by_corpus = (
        zip(smoothed_distribution(target), smoothed_distribution(corpus))
        for corpus in corpora
    )
    assert actual == pytest.approx(
        [sum(p * math.log(p / q) for p, q in pairs) for pairs in pairs_by_corpus]
    )
    assert actual[0] == 0 < min(actual[1:])


def test_empty_input_returns_no_rows(spark):
    assert resample(documents(spark, []), table(spark, "benchmark", [])).collect() == []


def test_higher_order_ngram_hashes_match_hashes_of_joined_words():
    word_count, bucket_ids = HashedNgrams(longest=3).of(prose(3).encode())
    assert (word_count, bucket_ids.tolist()) == buckets(prose(3), longest=3)


def test_cutoff_bracket_is_narrow_and_contains_cutoff(spark):
    df = spark.range(200_000).selectExpr("id * 7919 % 200000 AS score")
    bracket = bracketing.find_cutoff_bracket(df, 50_000, 200_000)
    assert bracket.low <= 150_000 <= bracket.high < bracket.low + 400
    assert bracket.above == 199_999 - bracket.high


@pytest.mark.parametrize("score", ["id * 37 % 101", "0"])
def test_top_k_is_exact_despite_inaccurate_sketch_and_ties(spark, monkeypatch, score):
    original_proposals = bracketing._proposals
    monkeypatch.setattr(
        bracketing, "_proposals", lambda df, q, e: original_proposals(df, q / 2, e)
    )
    df = spark.range(1000).selectExpr("id", f"{score} AS score")
    flagged_rows = bracketing.flag_top_k(df, 123, ["id"], error=0.05).collect()
    flagged_rows.sort(key=lambda row: (-row.score, row.id))
    assert [row.chosen for row in flagged_rows] == [True] * 123 + [False] * 877
