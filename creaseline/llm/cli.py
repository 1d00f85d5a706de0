"""Prepare training data. Each command reads Parquet and writes to a new output directory."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from creaseline.errors import ConfigurationError, CreaselineError
from creaseline.llm import pieces, token_counts
from creaseline.llm.chat import build_chat_examples
from creaseline.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from creaseline.llm.decontamination import MatchThresholds, remove_contamination
from creaseline.llm.documents import filter_by_decisions
from creaseline.llm.exact_duplicates import DigestIndex
from creaseline.llm.html_extraction import extract_main_text
from creaseline.llm.near_duplicates import find_near_duplicates
from creaseline.llm.personal_data import fit_span_model, redact
from creaseline.llm.quality import score_quality
from creaseline.llm.resampling import resample
from creaseline.llm.shard_files import write_shards
from creaseline.llm.sharding import assign_shards
from creaseline.llm.target_fit import compute_kl_divergences
from creaseline.llm.toxicity import fit_toxicity, score_toxicity
from creaseline.llm.toxicity_files import load_model, save_model
from creaseline.llm.toxicity_thresholds import select_threshold, build_threshold_report
from creaseline.runtime.filesystem import Folder
from creaseline.runtime.session import build_session


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the documents that the quality classifier accepts."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    scores = score_quality(docs, labels, host=args.host_column, path=args.path_column)
    filter_by_decisions(docs, scores).write.parquet(args.output)


def _train_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a toxicity model on labelled documents and save it for the detoxify command."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    save_model(fit_toxicity(docs, labels), args.output)


def _evaluate_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate a saved toxicity model at each threshold and suggest one."""
    scores = score_toxicity(
        spark.read.parquet(args.input), load_model(spark, args.model)
    )
    build_threshold_report(scores, spark.read.parquet(args.labels)).write.parquet(
        args.output
    )
    print(
        f"Suggested threshold: {select_threshold(spark.read.parquet(args.output), args.precision)}"
    )


def _detoxify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the documents that are likely to be toxic."""
    docs = spark.read.parquet(args.input)
    if args.model:
        model = load_model(spark, args.model)
    else:
        model = fit_toxicity(docs, spark.read.parquet(args.labels))
    filter_by_decisions(
        docs, score_toxicity(docs, model, args.threshold)
    ).write.parquet(args.output)


def _resample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sample a percentage of the documents, favouring those similar to the target corpus."""
    docs = spark.read.parquet(args.input)
    target = spark.read.parquet(args.target)
    decisions = resample(docs, target, percent=args.percent, seed=args.seed)
    filter_by_decisions(docs, decisions).write.parquet(args.output)
    if args.measure:
        before, after = compute_kl_divergences(
            target, docs, spark.read.parquet(args.output)
        )
        print(
            f"Divergence from the target: {before:.4f} nats before, {after:.4f} in the draw"
        )


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove exact duplicates, both within the input and against earlier loads."""
    # Check the output path first, or the index would record texts that were never written.
    if Folder(spark, args.output).exists():
        raise ConfigurationError(f"{args.output} already exists.")
    docs = spark.read.parquet(args.input)
    with DigestIndex(spark, args.index) as index:
        filter_by_decisions(docs, index.deduplicate(docs), once=True).write.parquet(
            args.output
        )
        if args.compact:
            print(f"No longer needed: {index.compact()}")


def _near_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one document per cluster of near-duplicates."""
    docs = spark.read.parquet(args.input)
    decisions = find_near_duplicates(docs, percent=args.percent)
    filter_by_decisions(docs, decisions, once=True).write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove benchmark passages from the documents."""
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    remove_contamination(docs, benchmark, MatchThresholds(args.words)).write.parquet(
        args.output
    )


def _redact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace personal data (PII) with a placeholder for its entity type."""
    docs = spark.read.parquet(args.input)
    redact(docs, fit_span_model(docs)).write.parquet(args.output)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the main text of web pages."""
    extract_main_text(spark.read.parquet(args.input)).write.parquet(args.output)


def _render_chat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render conversations once per participant, with loss masks."""
    build_chat_examples(spark.read.parquet(args.input)).write.parquet(args.output)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair role alternation in conversations, with an audit trail of the edits."""
    repaired = repair_conversations(spark.read.parquet(args.input)).drop("turns")
    (explode_repaired_turns(repaired) if args.as_turns else repaired).write.parquet(
        args.output
    )


def _truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate each text to the longest prefix that fits the token budget."""
    counts = token_counts.count_prefix_tokens(
        spark.read.parquet(args.input), args.tokenizer
    )
    truncated_text = token_counts.truncated(args.budget).alias("text")
    counts.select("doc_id", truncated_text).write.parquet(args.output)


def _encode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode texts as SentencePiece ids."""
    pieces.encode(spark.read.parquet(args.input), args.model).write.parquet(args.output)


def _decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode SentencePiece ids into texts."""
    pieces.decode(spark.read.parquet(args.input), args.model).write.parquet(args.output)


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write balanced shards that keep linked documents together."""
    docs = spark.read.parquet(args.input)
    links = spark.read.parquet(args.links) if args.links else None
    write_shards(docs, assign_shards(docs, args.shards, links), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creaseline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, columns: str = "doc_id, text"
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help=f"table of {columns}")
        subparser.add_argument("output", help="new folder for the result")
        return subparser.add_argument

    add_option = add_command("filter", _filter_quality)
    add_option("--labels", required=True, help="table of doc_id, quality")
    add_option(
        "--host-column", required=True, help="column that names a document's site"
    )
    add_option(
        "--path-column", required=True, help="column that names its section of the site"
    )
    add_option = add_command("learn-toxicity", _train_toxicity)
    add_option("--labels", required=True, help="table of doc_id, toxic")
    add_option = add_command("rate-toxicity", _evaluate_toxicity)
    add_option("--model", required=True, help="the output of learn-toxicity")
    add_option(
        "--labels",
        required=True,
        help="table of doc_id, toxic that the model hasn't learnt",
    )
    add_option(
        "--precision",
        type=float,
        default=0.95,
        help="least share of toxic among the dropped",
    )
    add_option = add_command("detoxify", _detoxify)
    add_exclusive_option = (
        subparsers.choices["detoxify"]
        .add_mutually_exclusive_group(required=True)
        .add_argument
    )
    add_exclusive_option(
        "--labels", help="table of doc_id, toxic for some of these documents"
    )
    add_exclusive_option("--model", help="the output of learn-toxicity")
    add_option(
        "--threshold", type=float, default=0.5, help="chance from which a document goes"
    )
    add_option = add_command("resample", _resample)
    add_option("--target", required=True, help="table with a text column")
    add_option("--percent", type=int, default=25, help="share of the documents to draw")
    add_option("--seed", type=int, default=7, help="another seed gives another draw")
    add_option(
        "--measure",
        action="store_true",
        help="print how much closer to the target it is",
    )
    add_option = add_command("dedup", _dedup)
    add_option(
        "--index", required=True, help="folder that remembers the texts of all loads"
    )
    add_option(
        "--compact", action="store_true", help="merge the index's files afterwards"
    )
    add_option = add_command("near-dedup", _near_dedup)
    add_option(
        "--percent", type=int, default=80, choices=range(80, 101), metavar="80..100"
    )
    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="table of item_id, text")
    add_option(
        "--words",
        type=int,
        default=MatchThresholds().words,
        help="shortest passage that is cut",
    )
    add_command("redact", _redact)
    add_command("extract", _extract, "page_id, url, html")
    add_command("chat", _render_chat, "conv_id, turn, role, text")
    add_option = add_command("repair", _repair, "conv_id, turn, role, text")
    add_option(
        "--as-turns",
        action="store_true",
        help="write rows like the input's, without the audit",
    )
    add_option = add_command("truncate", _truncate)
    add_option("--tokenizer", required=True, help="tokenizer.json of a byte-level BPE")
    add_option("--budget", required=True, type=int, help="most tokens per text")
    for add_option in (
        add_command("encode", _encode),
        add_command("decode", _decode, "doc_id, piece_ids"),
    ):
        add_option("--model", required=True, help="SentencePiece model file")
    add_option = add_command("shard", _shard)
    add_option("--shards", required=True, type=int, help="number of shards")
    add_option(
        "--links", help="table of linked ids a, b; by default equal texts are linked"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if the input is rejected, otherwise 0."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except CreaselineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
