"""Repair role alternation in conversations with minimum-cost edits, and record an audit trail.

Spark sorts the turns and flags their errors. The ``role_grammar`` parser receives only two
characters per turn (role and error code), and its edits are applied to the texts back in Spark.

Long conversations are split into parts, so no task holds more than one part of a conversation.
Each part is parsed from every possible stack state. The resulting small transition tables are
composed in a tree reduction to find the state at each boundary, and each part is then repaired
between its entry and exit states. The result is identical to repairing the unsplit conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from creaseline.llm import role_grammar as grammar
from creaseline.llm.batches import map_groups, map_partitions
from creaseline.llm.documents import text_or_empty
from creaseline.llm.ordering import add_global_rank
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize
from creaseline.runtime.shipping import ship_package
from creaseline.runtime.sizing import broadcast_ids_if_small

TURNS_PER_PART = 1024
PARTS_PER_GROUP = 256
FAULTS = ("blank", "duplicate", "truncated")
LEGAL_NEIGHBOURS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\v\f\r"
_LETTERS = (
    "array_join(transform(turns, t -> rpad(t.role, 1)), '') AS initials",
    f"array_join(transform(turns, t -> left(t.fault, 1)), '', '{grammar.NO_ERROR}') AS faults",
)
_MESSAGE = pa.struct({"source": pa.int32(), "role": pa.string()})
_SCRIPT = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "messages": pa.list_(_MESSAGE)}
)


def _flag_turn_error(turn: Column, is_duplicate: Column) -> Column:
    """Return the turn with a ``fault`` field holding its first error, or null if it has none."""
    last_char = F.right(F.rtrim(turn.text, F.lit(_WHITE_SPACE)), F.lit(1))
    conditions = (last_char == "", is_duplicate, ~last_char.isin(*".!?"))
    fault = F.coalesce(
        *(F.when(condition, name) for condition, name in zip(conditions, FAULTS))
    )
    return F.struct(
        *(turn[field].alias(field) for field in ("turn", "role", "text")),
        fault.alias("fault"),
    )


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Collect the sorted, flagged turns of each conversation that fits in a single part."""

    def flag_turn(turn: Column, index: Column) -> Column:
        return _flag_turn_error(
            turn, F.array_position("said", F.get("said", index)) <= index
        )

    return (
        rows.groupBy("conversation")
        .agg(F.expr("sort_array(collect_list((turn, role, text))) AS turns"))
        .withColumn("said", F.arrays_zip("turns.role", "turns.text"))
        .select("conversation", F.transform("turns", flag_turn).alias("turns"))
        .selectExpr(
            "*", "0L AS part", f"{grammar.START} AS entry", f"{grammar.END} AS exit"
        )
    )


def _split_long_conversations(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts. Part numbers increase but need not start at 0."""
    sort_keys = ["conversation", "turn", "role"]
    ranked = add_global_rank(
        rows, [*sort_keys, "text"], ranges_by=[*sort_keys, F.left("text", F.lit(32))]
    )
    ranked = ranked.withColumn("part", F.expr(f"rank div {turns_per_part}"))
    turn_hashes = ranked.selectExpr(
        "rank", "part", "sha2(to_json((conversation, role, text)), 256) AS id"
    )
    hash_stats = turn_hashes.groupBy("id").agg(
        F.min("rank").alias("first"), F.count("*").alias("times")
    )
    duplicates = (
        with_summary(
            turn_hashes,
            hash_stats.where("times > 1"),
            ["id"],
            size="times",
            salt_by="rank",
        )
        .where("rank > first")
        .groupBy("part")
        .agg(F.collect_list("rank").alias("repeats"))
    )
    turns = F.transform(
        "turns",
        lambda turn: _flag_turn_error(turn, F.array_contains("repeats", turn.rank)),
    )
    return (
        ranked.repartition("part")
        .groupBy("part", "conversation")
        .agg(F.expr("sort_array(collect_list((rank, turn, role, text))) AS turns"))
        .join(duplicates, "part", "left")
        .select("conversation", "part", turns.alias("turns"))
    )


def _resolve_boundary_states(runs: DataFrame, max_part: int) -> DataFrame:
    """Return ``conversation, part, entry, exit`` from each part's transitions (``crossings``).

    Groups of parts are composed recursively until one part spans the whole conversation. Each
    group's entry and exit states then determine the boundary states between its members.
    """
    if max_part == 0:
        terminal_states = {"entry": F.lit(grammar.START), "exit": F.lit(grammar.END)}
        return runs.drop("crossings").withColumns(terminal_states)
    fan_in = PARTS_PER_GROUP

    def sort_and_unzip(members: list[tuple]) -> Iterator[tuple]:
        return zip(*sorted(members, key=lambda member: member[1]))

    def compose_group(members: list[tuple]) -> Iterator[tuple]:
        conversations, parts, transitions = sort_and_unzip(members)
        yield conversations[0], parts[0] // fan_in, grammar.compose_transitions(
            transitions
        )

    def resolve_group(members: list[tuple]) -> Iterator[tuple]:
        conversations, parts, transitions, entries, exits = sort_and_unzip(members)
        states = grammar.find_best_boundary_states(transitions, entries[0], exits[0])
        return zip(conversations, parts, states, states[1:])

    members = runs.withColumn(
        "group", F.expr(f"(conversation, part div {fan_in} AS part)")
    )
    groups = map_groups(
        members,
        compose_group,
        by=["group"],
        reads=runs.columns,
        returns=runs.schema.toDDL(),
    )
    group_states = _resolve_boundary_states(
        materialize(groups, "crossings"), max_part // fan_in
    )
    return map_groups(
        members.join(
            group_states.selectExpr("(conversation, part) AS group", "entry", "exit"),
            "group",
        ),
        resolve_group,
        by=["group"],
        reads=[*runs.columns, "entry", "exit"],
        returns=group_states.schema.toNullable().toDDL(),
    )


def _split_with_boundary_states(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, each with the optimal repair's entry and exit states."""

    def compute_transitions(parts: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*key, grammar.crossings(initials, faults))
            for *key, initials, faults in parts
        )

    parts = materialize(_split_long_conversations(rows, turns_per_part), "parts")
    key_cols = ["conversation", "part"]
    output_schema = (
        f"{parts.select(*key_cols).schema.toDDL()}, crossings array<array<bigint>>"
    )
    transitions = map_partitions(
        parts.selectExpr(*key_cols, *_LETTERS), compute_transitions, output_schema
    )
    transitions = materialize(transitions, "crossings")
    return parts.join(
        _resolve_boundary_states(
            transitions, transitions.agg(F.max("part")).first()[0]
        ),
        key_cols,
    )


def _build_edit_script(initials: str, faults: str, entry: int, last: int) -> tuple:
    """Return a part's repair cost, audit string and each message's source turn and new role."""
    repair = grammar.repairs(initials, faults, entry)[last]
    messages = []
    turn_indices = iter(range(len(initials)))
    roles = iter(repair.roles)
    for edit in repair.audit:
        source = None if edit == grammar.INSERT else next(turn_indices)
        if edit != grammar.DELETE:
            initial = next(roles)
            messages.append(
                (
                    source,
                    None if edit == grammar.KEEP else grammar.SPEAKER_ROLES[initial],
                )
            )
    return repair.cost, repair.audit, messages


def _build_edit_scripts(
    initials: pa.Array, faults: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    columns = (column.to_pylist() for column in (initials, faults, entries, exits))
    return pa.array(list(map(_build_edit_script, *columns)), _SCRIPT)


def _apply_repairs(parts: DataFrame, is_cut: bool) -> DataFrame:
    edit_script_udf = F.arrow_udf(_build_edit_scripts, from_arrow_type(_SCRIPT))
    script = edit_script_udf("initials", "faults", "entry", "exit")
    parsed = parts.selectExpr("*", *_LETTERS).withColumn("script", script)
    return parsed.selectExpr(
        "conversation.conv_id",
        f"{is_cut} AS is_cut",
        "part",
        "turns",
        "script.cost",
        "script.audit",
        """transform(script.messages, m -> (
            coalesce(m.role, turns[m.source].role) AS role,
            coalesce(turns[m.source].text, '') AS text)) AS messages""",
    )


def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Repair ``conv_id, turn, role, text`` rows into an optional system turn and full exchanges.

    Returns ``conv_id, is_cut, part, turns, cost, audit, messages``. ``turns`` holds the input
    turns, each with its ``fault``; ``audit`` has one letter per edit (Keep, Rerole, Delete or
    Insert); and ``messages`` holds the repaired ``role, text``. Cost ties are broken by the audit
    string that sorts first. A conversation longer than ``turns_per_part`` is split into multiple
    rows with ``is_cut`` set. Concatenating them in ``part`` order gives the unsplit result.

    Blank turns and duplicates of an earlier role and text are deleted. A turn without
    sentence-ending punctuation is flagged as truncated, and keeping it incurs a penalty. Roles are
    compared by their first character.

    Turns are sorted by number (nulls first), then by role and text. Null roles and texts are
    treated as empty, and rows with a null id form one conversation. Texts are never shortened,
    other columns are ignored, and empty input produces empty output.
    """
    ship_package(turns.sparkSession)
    # Wrap the id in a struct to make the join key null-safe.
    key = F.struct("conv_id").alias("conversation")
    role = F.expr("coalesce(role, '') AS role")
    rows = turns.select(key, "turn", role, text_or_empty())
    long_ids = (
        rows.groupBy("conversation").count().where(F.col("count") > turns_per_part)
    )
    long_ids = materialize(long_ids.select("conversation"), "long")
    if long_ids.isEmpty():
        return _apply_repairs(_group_short_conversations(rows), is_cut=False)
    long_ids = broadcast_ids_if_small(long_ids)
    unsplit = _group_short_conversations(
        rows.join(long_ids, "conversation", "left_anti")
    )
    parts = _split_with_boundary_states(
        rows.join(long_ids, "conversation", "left_semi"), turns_per_part
    )
    return _apply_repairs(unsplit, is_cut=False).union(
        _apply_repairs(parts, is_cut=True)
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the messages from ``repair_conversations`` into ``conv_id, turn, role, text`` rows.

    Turns are numbered consecutively from 0 across parts, without collecting a long conversation
    into a single task. A conversation with no remaining messages produces no rows.
    """
    turns = repaired.selectExpr(
        "struct(conv_id) AS conversation",
        "is_cut",
        "part",
        "posexplode(messages) AS (turn, said)",
    )
    split_turns = add_global_rank(
        materialize(turns.where("is_cut"), "turns"), ["conversation", "part", "turn"]
    )
    offsets = split_turns.groupBy("conversation").agg(
        F.expr("min(rank) AS first"), F.expr("count(*) AS n")
    )
    split_turns = with_summary(
        split_turns, offsets, ["conversation"], size="n", salt_by="rank"
    )
    split_turns = split_turns.withColumn("turn", F.expr("rank - first")).select(
        *turns.columns
    )
    return (
        turns.where("NOT is_cut")
        .union(split_turns)
        .select("conversation.conv_id", "turn", "said.*")
    )


def _summarize_conversation(parts: Iterator[tuple]) -> tuple:
    """Aggregate a conversation's parts in one streaming pass, without buffering their texts."""
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    turn_numbers, initials, separator = [], "", b""
    for _, part_turn_numbers, part_initials, faults, cost, audit, transcript in parts:
        turn_numbers, initials = (
            turn_numbers[-1:] + part_turn_numbers,
            initials[-1:] + part_initials,
        )
        counts.update(
            {name: faults.count(name[0]) for name in FAULTS},
            gaps=sum(max(b - a - 1, 0) for a, b in pairwise(turn_numbers)),
            illegal=sum(a + b not in LEGAL_NEIGHBOURS for a, b in pairwise(initials)),
            cost=cost,
        )
        audits.append(audit)
        if transcript:
            digest.update(separator + transcript)
            separator = b"\n"
    metrics = (counts[name] for name in ("gaps", *FAULTS, "illegal", "cost"))
    return *metrics, "".join(audits), digest.hexdigest()


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize the errors and edits from ``repair_conversations``, one row per conversation.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent turns. ``repaired_sha256`` is the hash of the messages as ``role:text`` lines. SHA-256
    can't be parallelized, so all parts of a split conversation are streamed through one task.
    """

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, *_summarize_conversation(parts))
            for key, parts in groupby(rows, lambda row: row[0])
        )

    lines_expr = "transform(messages, m -> concat(m.role, ':', m.text))"
    parts = repaired.selectExpr(
        *("conv_id", "array_compact(turns.turn) AS numbers", *_LETTERS),
        *(
            "cost",
            "audit",
            rf"binary(array_join({lines_expr}, '\n')) AS transcript",
            "is_cut",
            "part",
        ),
    )
    split_parts = (
        parts.where("is_cut")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partitions(
        parts.where("NOT is_cut").union(split_parts).drop("is_cut", "part"),
        summarize_partition,
        f"""{repaired.select("conv_id").schema.toDDL()}, gaps bigint, blank bigint,
        duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,
        repaired_sha256 string""",
    )
