"""Find and remove benchmark passages in training documents.

Benchmark items are compiled into a suffix automaton, and documents are scanned against it without
a shuffle. A benchmark too large for one automaton is sharded into several of bounded size. The
corpus is still read only once: a prefilter over all benchmark n-grams selects the few candidate
texts that must be scanned against every shard.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Matching is
case-insensitive for ASCII letters only.
"""

import math
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.documents import row_key, text_or_empty
from creaseline.llm.spans import Span, merged, replaced
from creaseline.llm.stored_automata import StoredAutomaton, compile_automaton_shards
from creaseline.llm.suffix_automaton import Occurrence, SuffixAutomaton
from creaseline.llm.window_screen import screened
from creaseline.operators.hot_groups import skew_aware_join
from creaseline.runtime.scratch import materialize

# An automaton uses about 100x as much memory as the text it indexes.
BYTES_PER_AUTOMATON = 2 * 1024 * 1024

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not _WORD.match(chr(code)))
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCH_RESULT_SCHEMA = """n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match size: ``words`` words or a ``coverage`` fraction of the item, if smaller."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_length: int) -> int:
        """Return the minimum match length for an item of ``item_length`` words."""
        return max(1, min(self.words, math.ceil(self.coverage * item_length)))


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _build_automata(
    benchmark: DataFrame, thresholds: MatchThresholds, bytes_per_shard: int
) -> list[StoredAutomaton]:
    """Build and store one automaton per benchmark shard, without collecting items to the driver."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    total_bytes = items.select(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / bytes_per_shard)

    def compile_shard(rows: list[dict]) -> SuffixAutomaton:
        tokenized = [(row["item_id"], _words(row["text"])) for row in rows]
        return SuffixAutomaton(
            [
                (item_id, words, thresholds.window(len(words)))
                for item_id, words in tokenized
            ]
        )

    sharded_items = items.withColumn(
        "share", F.pmod(F.xxhash64("item_id", "text"), num_shards)
    )
    return compile_automaton_shards(sharded_items, num_shards, compile_shard)


def _merge_match_spans(matches: Iterable[Occurrence]) -> list[Span]:
    return merged((match.start, match.end) for match in matches)


def _scan_for_matches(rows: DataFrame, automaton: StoredAutomaton) -> DataFrame:
    """Scan each row's text and merge the results with the previous matches in ``earlier``."""

    def scan_text(text: str | None, previous_hits: list[dict] | None) -> tuple:
        words = _words(text or "")
        matches = list(automaton.value.occurrences(words)) + [
            Occurrence(
                span["start"], span["end"], hits["item_ids"], hits["longest_match"]
            )
            for hits in previous_hits or []
            for span in hits["spans"]
        ]
        # Repeated n-grams share one set of item ids, so deduplicate by identity before the union.
        item_id_sets = {
            id(match.item_ids): match.item_ids for match in matches
        }.values()
        spans = _merge_match_spans(matches)
        longest_match = max((match.matched for match in matches), default=0)
        n_hit = sum(end - start for start, end in spans)
        return (
            len(words),
            n_hit,
            longest_match,
            sorted(set().union(*item_id_sets) - {None}),
            spans,
        )

    return map_columns(
        rows,
        vectorize_row_function(scan_text),
        reads=["text", "earlier"],
        keeps=["row_key"],
        adds=_MATCH_RESULT_SCHEMA,
    )


def _add_previous_matches(
    rows: DataFrame, automata: Sequence[StoredAutomaton], salt_by: str = "row_key"
) -> DataFrame:
    """Add an ``earlier`` column with the matches per ``row_key``, using one pass per automaton."""
    scan_input = rows.withColumn("earlier", F.lit(None).cast("array<int>"))
    if not automata:
        return scan_input
    hits = [
        materialize(_scan_for_matches(scan_input, automaton).where("n_hit > 0"), "hits")
        for automaton in automata
    ]
    hits_agg = F.collect_set(F.struct("longest_match", "item_ids", "spans")).alias(
        "earlier"
    )
    previous_hits = reduce(DataFrame.union, hits).groupBy("row_key").agg(hits_agg)
    return skew_aware_join(
        rows, materialize(previous_hits, "hits"), "row_key", salt_by=salt_by
    )


def _select_candidates(rows: DataFrame) -> DataFrame:
    """Select the rows flagged by the prefilter, rebalanced so few tasks load each automaton."""
    return materialize(rows.where("is_suspect").hint("rebalance"), "suspects")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, longest_match, item_ids, spans`` for every input row.

    ``benchmark`` has columns ``item_id, text``. ``spans`` are the word ranges covered by matches
    that meet ``thresholds``, ``n_hit`` is their total word count, and ``item_ids`` are sorted as
    strings. ``longest_match`` is the longest run of words from one item in such a match, or 0.

    Null or empty document and item texts have no words; other texts are scanned in full. An item
    with a null id can match but isn't listed, and duplicate item ids are listed once. Null document
    ids and duplicate rows are preserved, other columns are ignored, and an empty benchmark matches
    nothing.
    """
    *other_automata, last_automaton = _build_automata(
        benchmark, thresholds, bytes_per_automaton
    )
    rows = docs.select(row_key(), text_or_empty())
    if other_automata:
        rows = screened(rows, benchmark, _words, thresholds.window)
        rows = materialize(
            rows.withColumn("text", F.expr("if(is_suspect, text, '')")), "screened"
        )
        no_match_exprs = ("0L", "0L", "array()", "array()")
        clean_rows = rows.where("NOT is_suspect").selectExpr(
            "row_key", "n_words", *no_match_exprs
        )
        report = _scan_for_matches(
            _add_previous_matches(_select_candidates(rows), other_automata),
            last_automaton,
        ).union(clean_rows)
    else:
        report = _scan_for_matches(
            _add_previous_matches(rows, other_automata), last_automaton
        )
    return report.select("row_key.doc_id", "*").drop("row_key")


def _remove_matched_spans(
    rows: DataFrame, automata: Sequence[StoredAutomaton]
) -> DataFrame:
    """Remove all spans that the automata match in the current ``text``, in a single step.

    A modified text is marked ``unsettled`` because every automaton must rescan it. With only one
    automaton, newly exposed matches are removed in the same step, so no rescan is needed.
    """
    *other_automata, last_automaton = automata
    is_single_shard = not other_automata

    def clean_text(text: str | None, previous_hits: list[dict] | None) -> tuple:
        spans = [
            (span["start"], span["end"])
            for hits in previous_hits or []
            for span in hits["spans"]
        ]
        words = _words(text or "")
        spans = merged(
            spans + _merge_match_spans(last_automaton.value.occurrences(words))
        )
        if not spans:
            return text, False
        exposed_spans = (
            last_automaton.value.exposed(words, spans) if is_single_shard else ()
        )
        word_offsets = [word.span() for word in _WORD.finditer(text)]
        deletions = (
            (word_offsets[start][0], word_offsets[end - 1][1], "")
            for start, end in [*spans, *exposed_spans]
        )
        return replaced(text, deletions), True

    cleaned = map_columns(
        _add_previous_matches(
            rows.withColumn("row_key", F.sha2("text", 256)),
            other_automata,
            "to_json(row)",
        ),
        vectorize_row_function(clean_text),
        reads=["text", "earlier"],
        keeps=["row"],
        adds="text string, was_cut boolean",
    ).where(~F.col("was_cut") | F.col("text").rlike(_WORD.pattern))
    return cleaned.select(
        "row",
        "text",
        (F.col("was_cut") & F.lit(not is_single_shard)).alias("unsettled"),
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Remove matches that meet ``thresholds`` from the ``text`` of ``docs`` until none remain.

    Removing a span can join its neighbouring words into a new match, which is also removed. A
    document that loses all its words is dropped. Texts without a match, including null and empty
    ones, are unchanged. Other columns, null ids and duplicate rows are preserved. An empty
    benchmark changes nothing.
    """
    automata = _build_automata(benchmark, thresholds, bytes_per_automaton)
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    rows = docs.select(row_without_text, "text")
    if len(automata) == 1:
        rows = _remove_matched_spans(rows, automata)
    else:
        rows = materialize(
            screened(rows, benchmark, _words, thresholds.window), "screened"
        )
        results = [
            rows.where("NOT is_suspect").selectExpr("row", "text", "false AS unsettled")
        ]
        # A removal can expose a match in any shard, so rescan modified texts against all of them.
        pending = _select_candidates(rows)
        while not pending.isEmpty():
            results.append(
                materialize(_remove_matched_spans(pending, automata), "cleaned")
            )
            pending = results[-1].where("unsettled")
        rows = reduce(DataFrame.union, results).where("NOT unsettled")
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
