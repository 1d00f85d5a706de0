"""Render each conversation as one chat training example per participant.

Uses only native Spark expressions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_if_small

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message renders as ``start``, header, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape delimiters in ``text`` by inserting a space, to prevent message injection."""
        for delimiter in (self.start, self.end):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text


def _rank_distinct_turns(df: DataFrame) -> DataFrame:
    """Deduplicate turns and add a zero-based ``rank`` in turn order within each conversation.

    Range partitions are sorted independently; only their row counts are shuffled to a single task.
    """
    sort_cols = ["conversation", "turn"]
    sorted_df = (
        df.distinct().repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols), "turns")
    running_total = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("range")
    )
    offsets = (
        indexed_df.groupBy("conversation", "range")
        .agg(F.count("*").alias("size"), F.min("place").alias("first"))
        .select(
            "conversation",
            "range",
            (running_total - F.col("size") - F.col("first")).alias("offset"),
        )
    )
    offsets = broadcast_if_small(materialize(offsets, "offsets"))
    rank = (F.col("offset") + F.col("place")).alias("rank")
    return indexed_df.join(offsets, ["conversation", "range"]).select(*sort_cols, rank)


def _split_long_conversations(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conversation, part, turns, speaker``, with one row per part and speaker."""
    turns = _rank_distinct_turns(df).withColumn(
        "part", F.expr(f"rank div {turns_per_part}")
    )
    part_ids = turns.groupBy("conversation").agg(
        F.sequence(F.lit(0), F.max("part")).alias("parts")
    )
    speakers = (
        turns.select("conversation", "turn.speaker")
        .where(F.col("speaker") != SYSTEM)
        .distinct()
        .join(part_ids, "conversation")
        .select("conversation", F.explode("parts").alias("part"), "speaker")
    )
    return (
        turns.groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .join(speakers, ["conversation", "part"], "left")
    )


def _group_short_conversations(df: DataFrame) -> DataFrame:
    """Return the same columns as ``_split_long_conversations`` for single-part conversations."""
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return (
        df.groupBy("conversation")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .withColumn("part", F.lit(0).cast("bigint"))
        .withColumn("speaker", F.explode_outer(participants))
    )


def _to_turn_structs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``conversation, turn`` as structs for null-safe joins and sorting."""
    speaker = F.when(F.col("role").rlike(r"\S"), F.col("role")).otherwise(
        UNKNOWN_SPEAKER
    )
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            speaker.alias("speaker"),
            template.defused(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("turn"),
    )


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    """Build the message struct for a turn, treating the row's ``speaker`` as the assistant."""
    is_assistant = turn.speaker.eqNullSafe(F.col("speaker"))
    is_system = turn.speaker == SYSTEM
    name = F.regexp_replace(template.defused(F.trim(turn.speaker)), r"\s+", "_")
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, name).alias("name"),
        turn.text.alias("content"),
        is_assistant.alias("train"),
    )


def _loss_spans(rendered: Column) -> Column:
    """Return the code point ranges of the bodies of messages flagged ``train``."""

    def accumulate(acc: Column, message: Column) -> Column:
        start = acc.at + F.length(message.head)
        end = start + F.length(message.body)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.train, with_span).otherwise(acc.spans)
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = (
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans")
    )
    return F.aggregate(
        rendered, F.struct(F.lit(0).cast("bigint").alias("at"), empty_spans), accumulate
    ).spans


def _render_dialogues(dialogues: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_message(message: Column) -> Column:
        header = F.concat_ws(" name=", message.role, message["name"])
        return F.struct(
            F.concat(F.lit(template.start), header, F.lit("\n")).alias("head"),
            F.concat(message.content, F.lit(template.end)).alias("body"),
            message.train.alias("train"),
        )

    lines = F.transform(
        "rendered", lambda msg: F.concat(msg.head, msg.body, F.lit("\n"))
    )
    return (
        dialogues.withColumn(
            "messages", F.transform("turns", lambda t: _build_message(t, template))
        )
        .withColumn("rendered", F.transform("messages", render_message))
        .withColumn("text", F.array_join(lines, ""))
        .withColumn("loss_spans", _loss_spans(F.col("rendered")))
    )


def _add_part_offsets(parts: DataFrame) -> DataFrame:
    """Add ``offset``, the total text length of the example's preceding parts.

    The window runs over lengths only, so an example's full text is never shuffled to a single task.
    """
    keyed = parts.withColumn("example", F.struct("conversation", "speaker"))
    sizes = keyed.select("example", "part", F.length("text").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("example").orderBy("part")) - F.col(
        "size"
    )
    return keyed.join(sizes.withColumn("offset", offset), ["example", "part"])


def build_chat_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per conversation and participant from ``conv_id, turn, role, text``.

    Every role except ``system`` is a participant. Each participant is the assistant in their own
    example, and the others are named users. The result has ``conv_id, part, offset, speaker``, the
    ``messages`` (role, name, content, train), the rendered ``text``, and its ``loss_spans``: the
    code point ranges of the speaker's own messages, including the end delimiters.

    To bound task memory, each example is split into parts of ``turns_per_part`` turns. The split is
    lossless: concatenating the parts' messages, texts and spans reproduces the full example. Spans
    are relative to the start of the full text, in which each part begins at its ``offset``.

    Roles are matched exactly, so 'Ann Lee' and 'Ann_Lee' are different speakers, although
    whitespace in a name is rendered as '_'. Ties in turn number are broken by role, then text. Null
    turn numbers sort last, and exact duplicate rows are rendered once. A null or blank role becomes
    the speaker ``unknown``, null text is treated as empty, and long texts are not truncated. Rows
    with a null id form one conversation. A conversation with only system turns has a null speaker
    and no spans. Other columns are ignored, and empty input produces empty output.
    """
    turns_df = _to_turn_structs(turns, template)
    turn_counts = turns_df.groupBy("conversation").count()
    long_ids = materialize(
        turn_counts.where(F.col("count") > turns_per_part).drop("count"), "long"
    )
    short_df = _group_short_conversations(
        turns_df.join(broadcast_if_small(long_ids), "conversation", "left_anti")
    )
    examples = _render_dialogues(short_df, template).withColumn(
        "offset", F.lit(0).cast("bigint")
    )
    if not long_ids.isEmpty():
        long_df = turns_df.join(
            broadcast_if_small(long_ids), "conversation", "left_semi"
        )
        parts = _add_part_offsets(
            _render_dialogues(
                _split_long_conversations(long_df, turns_per_part), template
            )
        )
        examples = examples.union(parts.select(*examples.columns))
    return examples.selectExpr(
        *("conversation.*", "part", "offset", "speaker", "messages", "text"),
        "transform(loss_spans, s -> (s.start + offset AS start, s.end + offset AS end)) loss_spans",
    )
