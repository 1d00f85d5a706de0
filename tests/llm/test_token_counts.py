"""Compare prefix token counts with encoding each prefix using the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creaseline.errors import ConfigurationError
from creaseline.llm import queries, token_counts
from creaseline.llm.corpus import read_table
from tests.builders import values
from tests.llm.corpora import documents, prose

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    chr(0x3000),
    chr(0x180E),
]
FRAGMENTS += ["'", "'re", "'ll", "'ve", "'s", "the", "a", "aaa", "é", "è", "梦"]
FRAGMENTS += [
    "🏏",
    "½",
    "1",
    "23",
    "<|endoftext|>",
    "<|end",
    "!",
    "...",
    "==",
    "\0",
    chr(0x11DB0),
]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_prefix_counts_match_encoding_each_prefix_separately(path, count):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    for text, prefix_counts in zip(
        texts, token_counts.PrefixTokenCounter(path).counts(texts)
    ):
        assert prefix_counts.tolist() == [
            count(text[:end]) for end in range(len(text) + 1)
        ], repr(text)


def test_persisted_counts_support_truncation_and_prefix_lookups(
    spark, path, count, tmp_path
):
    text = "The internationalization of 🏏 isn't  finished."
    token_counts.count_prefix_tokens(documents(spark, [(1, text)]), path).write.parquet(
        f"{tmp_path}/t"
    )
    budgets_df = spark.read.parquet(f"{tmp_path}/t").withColumn(
        "n", F.explode(F.lit([*range(60)]))
    )
    result_columns = token_counts.truncated(F.col("n")), token_counts.tokens_in_prefix(
        F.col("n")
    )
    prefixes = [text[:end] for end in range(len(text) + 1)]
    assert values(budgets_df.select("n", *result_columns)) == [
        (n, max((p for p in prefixes if count(p) <= n), key=len), count(text[:n]))
        for n in range(60)
    ]


def test_counts_tokens_in_edge_case_rows(spark, path, count):
    long_text = prose(2, 50_000) + "a" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, long_text),
        (None, "<|endoftext|>"),
    ]
    counts_df = token_counts.count_prefix_tokens(documents(spark, rows), path)
    totals = values(counts_df.select("doc_id", token_counts.total_tokens()))
    assert totals == [(1, 0), (2, 0), (3, 2), (3, 2), (4, count(long_text)), (None, 1)]
    assert token_counts.count_prefix_tokens(documents(spark, []), path).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ConfigurationError, match="byte-level"):
        token_counts.PrefixTokenCounter(
            queries.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_token_budgets_match_tokenizer_on_sample_corpus(spark, sample_dir, count):
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = values(queries.token_budgets(spark, sample_dir))
    for (doc_id, text), (*row, prefix_length) in zip(texts, actual, strict=True):
        num_tokens = count(text)
        assert row == [doc_id, len(text.encode()), num_tokens, num_tokens > 512]
        assert prefix_length == len(text) or count(text[:prefix_length]) <= 512 < count(
            text[: prefix_length + 1]
        )
