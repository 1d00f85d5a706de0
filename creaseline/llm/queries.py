"""Queries that run each operator on a corpus directory, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.errors import ConfigurationError
from creaseline.llm import pieces, token_counts
from creaseline.llm.chat import build_chat_examples
from creaseline.llm.corpus import read_table
from creaseline.llm.decontamination import find_contamination
from creaseline.llm.exact_duplicates import DigestIndex
from creaseline.llm.html_extraction import extract_main_text
from creaseline.llm.minmax_hash import MinMaxHasher
from creaseline.llm.near_duplicates import find_near_duplicates
from creaseline.llm.personal_data import find_personal_data
from creaseline.llm.quality import score_quality
from creaseline.llm.resampling import resample
from creaseline.llm.sharding import assign_shards
from creaseline.llm.span_labelers import BASE_ENTITY_TYPES
from creaseline.llm.toxicity import fit_toxicity, score_toxicity
from creaseline.runtime.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 16
INDEX_LOADS = 2
FOLDS = 5


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, using ``source`` as host, ``lang`` as path."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return score_quality(docs, labels, host="source", path="lang").drop("row_key")


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinMaxHasher(shingle_words=2)).drop("row_key")


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(spans_col, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-type counts and a digest of its base spans."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    count_cols = [
        F.expr(
            f"bigint(size(filter(base, s -> s.kind = '{entity_type.name}'))) AS n_{entity_type.name}"
        )
        for entity_type in BASE_ENTITY_TYPES
    ]
    return spans_df.withColumn("base", F.expr("filter(spans, s -> s.base)")).select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, over-limit flag and the prefix length that fits."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_prefix_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents into a new digest index and flag which copy of each text to keep."""
    docs = read_table(spark, data_dir, "documents")
    with DigestIndex(spark, create_scratch_folder(spark, "index")) as index:
        return index.deduplicate(docs, INDEX_LOADS).drop("row_key")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with its loss mask."""
    return build_chat_examples(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding one of five folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(NOT kept) AS predicted"),
        "log_ratio",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank those in the 25% sample."""
    docs = read_table(spark, data_dir, "documents")
    return resample(docs, read_table(spark, data_dir, "benchmark")).drop(
        "kept", "row_key"
    )
