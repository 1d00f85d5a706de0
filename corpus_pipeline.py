"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also holds
the labels and benchmark tables. Every stage but the last preserves its input columns, including
extra columns of any name. All stages accept an empty DataFrame, and long texts are never
truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm import pieces
from creaseline.llm.corpus import read_table
from creaseline.llm.decontamination import remove_contamination
from creaseline.llm.documents import filter_by_decisions
from creaseline.llm.exact_duplicates import DigestIndex
from creaseline.llm.near_duplicates import find_near_duplicates
from creaseline.llm.quality import score_quality
from creaseline.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from creaseline.llm.stages import run_stages
from creaseline.runtime.scratch import IterationCheckpoint, create_scratch_folder
from creaseline.runtime.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and those without words.

    A null id, source or language does not cause a drop. Duplicate rows are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels")
    return filter_by_decisions(
        docs, score_quality(docs, labels, host="source", path="lang")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty.

    Non-null ids take precedence, and duplicate rows collapse to one. Each run uses a fresh index.
    """
    with DigestIndex(spark, create_scratch_folder(spark, "index")) as index:
        return filter_by_decisions(docs, index.deduplicate(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Null texts and texts without words are kept. Non-null ids take precedence, and duplicate rows
    collapse to one.
    """
    return filter_by_decisions(docs, find_near_duplicates(docs), once=True)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, recompute ``n_chars`` and drop fully contaminated documents.

    Null and empty texts, null ids and duplicate rows are kept.
    """
    cleaned = remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, n_pieces, piece_ids, lossless``. Null text has no tokens."""
    return pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark, "pipeline")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and save each stage's output. An interrupted job resumes when rerun."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the stages' tables")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for result in run_stages(spark, STAGES, args.corpus, args.output):
        print(result.stage, result.rows, result.path, sep="\t")


if __name__ == "__main__":
    main()
