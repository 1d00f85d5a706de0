"""Resolve player ids and name spellings, and build the player register from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.documents import (
    all_balls,
    all_squad_names,
    all_wickets,
    concat_arrays,
)
from creaseline.functions.labels import FALLBACK_PREFIX, fallback_id, player_id
from creaseline.operators.flatten import MATCH_DATE
from creaseline.operators.hot_groups import with_summary

_MENTIONS = concat_arrays(
    all_squad_names("info"),
    "slice(info.player_of_match, 1, 1)",
    "balls.batter",
    "balls.bowler",
    "balls.non_striker",
    "filter(wickets.player_out, name -> name != '')",
    "filter(flatten(array_compact(wickets.fielders)).name, name -> name != '')",
)

# The player id columns that store those mentions in each match table.
_PERSON_COLUMNS = {
    "appearances": "player_id",
    "matches": "player_of_match",
    "deliveries": "batter_id, bowler_id, non_striker_id",
    "dismissals": "player_out_id",
    "fielding_events": "fielder_id",
}

# All distinct spellings in a register row: its aliases and display name.
_SPELLINGS = "array_distinct(array_compact(array_append(aliases, display_name)))"


def with_name_counts(documents: DataFrame) -> DataFrame:
    """Add ``name_counts`` if missing: an array of each name in a match with its mention count.

    Avoids a shuffle by sorting each match's names and run-length encoding them within the row.
    """
    if "name_counts" in documents.columns:
        return documents
    run_starts_expr = (
        "transform(names, (name, n) -> if(name <=> get(names, n - 1), NULL, n))"
    )
    counts_expr = """transform(starts, (first, n) -> (
        names[first] AS name,
        bigint(coalesce(get(starts, n + 1), size(names)) - first) AS mentions))"""
    return (
        documents.selectExpr("*", f"{all_balls('innings')} AS balls")
        .selectExpr("*", f"{all_wickets('balls')} AS wickets")
        .selectExpr("*", f"sort_array({_MENTIONS}) AS names")
        .selectExpr("*", f"array_compact({run_starts_expr}) AS starts")
        .select(*documents.columns, F.expr(counts_expr).alias("name_counts"))
    )


def mentions_by_match(documents: DataFrame) -> DataFrame:
    """Return one row per match and name, with the name's player id and mention count.

    A mention is a squad entry, the first player of the match, a delivery's batter, bowler or
    non-striker, a dismissed player or a named fielder. Umpires are in the registry but not counted.
    """
    # Use inline_outer: with inline, Spark would recompute the array just to check it is non-empty.
    return (
        with_name_counts(documents)
        .selectExpr(
            "match_id",
            f"{MATCH_DATE} AS match_date",
            "info.registry.people AS registry",
            "name_counts",
        )
        .selectExpr("*", "inline_outer(name_counts)")
        .where("name IS NOT NULL")
        .selectExpr(
            "match_id",
            "match_date",
            "name",
            f"{player_id('name')} AS player_id",
            "registry[name] IS NULL AS is_fallback",
            "mentions",
        )
    )


def extract_player_refs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``match_id, player_id`` for every player reference in the match tables."""
    player_refs = [
        tables[name].selectExpr("match_id", f"explode(array({columns})) AS player_id")
        for name, columns in _PERSON_COLUMNS.items()
    ]
    return reduce(DataFrame.union, player_refs).dropna()


def _aggregate_spellings(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("player_id", "name").agg(
        F.sum("mentions").alias("mentions"),
        F.min("match_id").alias("first_match"),
        F.max("match_date").alias("last_seen"),
    )


def player_spellings(documents: DataFrame) -> DataFrame:
    """Return the mention count, first match and last seen date for each player and spelling."""
    return _aggregate_spellings(mentions_by_match(documents))


def players(documents: DataFrame) -> DataFrame:
    """Build the register of all players mentioned in the documents."""
    return build_register(mentions_by_match(documents))


def build_register(mentions: DataFrame) -> DataFrame:
    """Build the player register: one display name per id, with other spellings as sorted aliases.

    The display name is the most frequent spelling. Ties are broken by longest spelling, then
    smallest match id, then lexicographic order.
    """
    return (
        _aggregate_spellings(mentions)
        .groupBy("player_id")
        .agg(
            F.expr(
                "min_by(name, (-mentions, -length(name), first_match, name)) AS display_name"
            ),
            F.collect_list("name").alias("spellings"),
            F.max("last_seen").alias("last_seen"),
        )
        .selectExpr(
            "player_id",
            "display_name",
            "sort_array(array_remove(spellings, display_name)) AS aliases",
            "last_seen",
        )
    )


def normalize_aliases(register: DataFrame) -> DataFrame:
    """Sort and deduplicate each player's aliases, removing nulls and the display name."""
    return register.withColumn(
        "aliases", F.expr(f"sort_array(array_remove({_SPELLINGS}, display_name))")
    )


def compute_register_changes(register: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the register rows to upsert for the ``incoming`` players, each with an ``action``.

    An existing player keeps their display name and gains new spellings as aliases. If the register
    has a ``last_seen`` column, it is advanced to the latest date.
    """
    has_last_seen = "last_seen" in register.columns
    existing = register.selectExpr(
        "player_id",
        "display_name AS known_name",
        f"{_SPELLINGS} AS known_spellings",
        f"{'last_seen' if has_last_seen else 'string(NULL)'} AS known_date",
    )
    changes = (
        incoming.selectExpr("*", f"{_SPELLINGS} AS spellings")
        .join(existing, "player_id", "left")
        .where("""known_name IS NULL OR last_seen > known_date
            OR size(array_except(spellings, known_spellings)) > 0""")
        .selectExpr(
            "player_id",
            "coalesce(known_name, display_name) AS display_name",
            f"{concat_arrays('spellings', 'known_spellings')} AS aliases",
            "greatest(last_seen, known_date) AS last_seen",
            "if(known_name IS NULL, 'inserted', 'updated') AS action",
        )
    )
    return normalize_aliases(changes).select(*register.columns, "action")


def find_players(register: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Look up each ``name`` by display name or alias, or all spellings if ``names`` is omitted.

    ``players_found`` is greater than 1 when several players share a name.
    """
    spellings = register.selectExpr(
        f"explode({_SPELLINGS}) AS name", "player_id", "display_name"
    )
    player_counts = spellings.groupBy("name").agg(F.count("*").alias("players_found"))
    if names is not None:
        player_counts = player_counts.join(
            names.select("name").distinct(), "name", "left_semi"
        )
    matched = with_summary(
        spellings, player_counts, ["name"], size="players_found", salt_by="player_id"
    )
    return matched.selectExpr(
        "name",
        "player_id",
        "display_name",
        "if(name = display_name, 'display_name', 'alias') AS matched_as",
        "players_found",
    )


def link_fallback_players(register: DataFrame) -> DataFrame:
    """Link each fallback id to the registered player with a spelling that generates that id.

    A link requires exactly one candidate, so players who share a name are never merged.
    """
    is_fallback = F.col("player_id").startswith(FALLBACK_PREFIX)
    fallback_ids_expr = (
        f"array_distinct(transform({_SPELLINGS}, name -> {fallback_id('name')}))"
    )
    candidates = (
        register.where(~is_fallback)
        .selectExpr("player_id", f"explode({fallback_ids_expr}) AS fallback_id")
        .groupBy("fallback_id")
        .agg(F.count("*").alias("candidates"), F.min("player_id").alias("player_id"))
    )
    return (
        register.where(is_fallback)
        .selectExpr("player_id AS fallback_id", "display_name")
        .join(candidates, "fallback_id", "left")
        .selectExpr(
            "fallback_id",
            "display_name",
            "coalesce(candidates, 0) AS candidates",
            "if(candidates = 1, player_id, NULL) AS player_id",
        )
    )


def merge_fallback_players(register: DataFrame, links: DataFrame) -> DataFrame:
    """Drop each linked ``fallback_id`` and merge its spellings into the linked player's aliases."""
    fallback_spellings = (
        register.selectExpr(
            "player_id AS fallback_id", f"explode({_SPELLINGS}) AS name"
        )
        .join(links, "fallback_id")
        .groupBy("player_id")
        .agg(F.sort_array(F.collect_set("name")).alias("inherited"))
    )
    return (
        register.join(
            links.selectExpr("fallback_id AS player_id"), "player_id", "left_anti"
        )
        .join(fallback_spellings, "player_id", "left")
        .withColumn(
            "aliases",
            F.expr(concat_arrays("aliases", f"array_except(inherited, {_SPELLINGS})")),
        )
        .select(*register.columns)
    )
