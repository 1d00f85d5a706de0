"""Remap stored tables to current team and player ids, merging histories without source files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators import people
from creaseline.operators.hot_groups import skew_aware_join
from creaseline.operators.identity import with_policy_entry
from creaseline.plans.tables import MATCH_TABLES
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_if_small
from creaseline.sinks.warehouse import Warehouse

# Columns that reference one of a match's two franchises, and columns that reference a player.
TEAM_COLUMNS = frozenset(
    "team1 team2 toss_winner winner eliminator_winner batting_team bowling_team fielding_team "
    "team".split()
)
PLAYER_COLUMNS = frozenset(
    "player_of_match batter_id bowler_id non_striker_id player_out_id fielder_id player_id".split()
)


def _get_id_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in TEAM_COLUMNS | PLAYER_COLUMNS]


def _find_changed_team_ids(matches: DataFrame, team_policy: DataFrame) -> DataFrame:
    """Return both teams' stored and current ids for matches where either id has changed."""
    for side in (1, 2):
        matches = with_policy_entry(
            matches, F.col(f"team{side}_name"), team_policy, f"side{side}"
        )
    return matches.selectExpr(
        "match_id",
        "team1 AS was1",
        "team2 AS was2",
        "coalesce(side1.franchise_id, team1) AS now1",
        "coalesce(side2.franchise_id, team2) AS now2",
    ).where("was1 != now1 OR was2 != now2")


def _with_new_ids(
    df: DataFrame, team_id_map: DataFrame, player_id_map: DataFrame
) -> DataFrame:
    """Add ``new_<column>`` for each id column of a match table."""
    restated = df.join(broadcast_if_small(team_id_map), "match_id", "left")
    for name in _get_id_columns(df):
        if name in PLAYER_COLUMNS:
            lookup = broadcast_if_small(player_id_map.toDF(name, f"linked_{name}"))
            restated = skew_aware_join(
                restated, lookup, name, salt_by="match_id", counted_in=df
            )
            new_id_expr = f"linked_{name}"
        elif name == "team2":
            new_id_expr = "now2"
        else:
            new_id_expr = f"CASE {name} WHEN was1 THEN now1 WHEN was2 THEN now2 END"
        restated = restated.withColumn(
            f"new_{name}", F.expr(f"coalesce({new_id_expr}, {name})")
        )
    return restated


def _count_replacements(id_pairs: DataFrame, written_df: DataFrame) -> DataFrame:
    """Count rows changed per id replacement in ``id_pairs``, and written rows with the new id."""
    columns = _get_id_columns(written_df)
    pair_stack_args = ", ".join(f"'{name}', {name}, new_{name}" for name in columns)
    id_stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    new_id_counts = (
        written_df.selectExpr(
            f"stack({len(columns)}, {id_stack_args}) AS (column_name, new_id)"
        )
        .groupBy("column_name", "new_id")
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        id_pairs.selectExpr(
            f"stack({len(columns)}, {pair_stack_args}) AS (column_name, old_id, new_id)"
        )
        .where("old_id != new_id")
        .groupBy("column_name", "old_id", "new_id")
        .agg(F.count("*").alias("rows_changed"))
        .join(new_id_counts, ["column_name", "new_id"])
        .select("column_name", "old_id", "new_id", "rows_changed", "rows_after")
    )


def restate_identities(
    stored_tables: Mapping[str, DataFrame], team_policy: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the six match tables and ``players`` with current ids, and return change counts.

    Each team name is resolved against the current policy. If it resolves, the franchise id is
    applied to all of the match's columns that reference that team. A fallback player id with
    exactly one registered candidate is merged into that player, and its spellings become aliases.
    Nothing else changes.
    """
    team_id_map = materialize(
        _find_changed_team_ids(stored_tables["matches"], team_policy), "sides"
    )
    player_id_map = people.link_fallback_players(stored_tables["players"]).where(
        "player_id IS NOT NULL"
    )
    player_id_map = materialize(
        player_id_map.select("fallback_id", "player_id"), "links"
    )

    def restate_table(name: str) -> DataFrame:
        df = stored_tables[name]
        if name == "players":
            id_pairs = player_id_map.toDF("player_id", "new_player_id")
            restated = people.merge_fallback_players(df, player_id_map)
        else:
            id_pairs = _with_new_ids(df, team_id_map, player_id_map)
            new_ids = {column: F.col(f"new_{column}") for column in _get_id_columns(df)}
            restated = id_pairs.withColumns(new_ids).select(*df.columns)
        counts = _count_replacements(
            id_pairs, release.write(name, restated, warehouse.bucketing(name))
        )
        return counts.select(F.lit(name).alias("table_name"), "*")

    with warehouse.release() as release:
        reports = parallel_map(
            warehouse.spark, restate_table, [*MATCH_TABLES, "players"]
        )
    return reduce(DataFrame.union, reports.values())
