"""Define the 26 tables and their dependencies, and write sets of them in parallel."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame

from creaseline.operators import (
    batting,
    bowling,
    careers,
    dimensions,
    flatten,
    leaderboards,
    people,
    results,
)
from creaseline.runtime.parallel import ActionPool


class TableSpec(NamedTuple):
    """The operator that builds a table, and the names of its input tables in argument order.

    ``is_sparse`` marks an operator that keeps little of its input and doesn't shuffle. Without a
    rebalance, it would write one small file per input task.
    """

    build: Callable[..., DataFrame]
    inputs: list[str]
    is_sparse: bool = False


# Tables in which every row belongs to a single match.
MATCH_TABLES = {
    "deliveries": TableSpec(flatten.deliveries, ["documents"]),
    "matches": TableSpec(flatten.matches, ["documents"], is_sparse=True),
    "innings": TableSpec(flatten.innings, ["documents"], is_sparse=True),
    "dismissals": TableSpec(flatten.dismissals, ["documents"], is_sparse=True),
    "fielding_events": TableSpec(
        flatten.fielding_events, ["documents"], is_sparse=True
    ),
    "appearances": TableSpec(flatten.appearances, ["documents"], is_sparse=True),
}

DIMENSIONS = {
    "seasons": TableSpec(dimensions.seasons, ["matches"]),
    "teams": TableSpec(dimensions.teams, ["matches", "team_policy"]),
    "venues": TableSpec(dimensions.venues, ["matches", "venue_policy"]),
}

BASE_TABLES = {
    **MATCH_TABLES,
    "players": TableSpec(people.players, ["documents"]),
    **DIMENSIONS,
}

STAT_TABLES = {
    "appearances_career": TableSpec(careers.appearances_career, ["appearances"]),
    "batting_innings": TableSpec(
        batting.batting_innings, ["deliveries", "dismissals", "matches"]
    ),
    "batting_career": TableSpec(
        batting.batting_career, ["batting_innings", "players", "appearances_career"]
    ),
    "batting_by_season": TableSpec(
        batting.batting_by_season, ["batting_innings", "players"]
    ),
    "bowling_innings": TableSpec(
        bowling.bowling_innings, ["deliveries", "dismissals", "matches"]
    ),
    "bowling_career": TableSpec(
        bowling.bowling_career, ["bowling_innings", "players", "appearances_career"]
    ),
    "bowling_by_season": TableSpec(
        bowling.bowling_by_season, ["bowling_innings", "players"]
    ),
    "fielding_career": TableSpec(
        careers.fielding_career, ["fielding_events", "players"]
    ),
    "team_records": TableSpec(results.team_records, ["matches", "teams"]),
    "head_to_head": TableSpec(results.head_to_head, ["matches", "teams"]),
    "venue_stats": TableSpec(results.venue_stats, ["matches", "innings", "venues"]),
    "lb_most_runs": TableSpec(leaderboards.most_runs, ["batting_career"]),
    "lb_most_wickets": TableSpec(leaderboards.most_wickets, ["bowling_career"]),
    "lb_highest_scores": TableSpec(
        leaderboards.highest_scores, ["batting_innings", "players", "matches"]
    ),
    "lb_best_bowling": TableSpec(
        leaderboards.best_bowling, ["bowling_innings", "players", "matches"]
    ),
    "lb_highest_totals": TableSpec(
        leaderboards.highest_totals, ["innings", "matches", "teams"]
    ),
}

INNINGS_TABLES = ("batting_innings", "bowling_innings")
LEADERBOARDS = {
    name: spec for name, spec in STAT_TABLES.items() if name.startswith("lb_")
}

# Mentions per name and match, used to recompute the player register after a match is deleted.
MENTIONS = "name_mentions"
MENTIONS_TABLE = {
    MENTIONS: TableSpec(people.mentions_by_match, ["documents"], is_sparse=True)
}

# The upsert key of each table. Tables not listed here are small and are overwritten in full.
UPDATE_KEYS = {
    **dict.fromkeys([*MATCH_TABLES, "batting_innings", "bowling_innings"], "match_id"),
    **dict.fromkeys(
        ["players", MENTIONS, "appearances_career", "fielding_career"], "player_id"
    ),
    **dict.fromkeys(["batting_career", "batting_by_season"], "player_id"),
    **dict.fromkeys(["bowling_career", "bowling_by_season"], "player_id"),
    "team_records": "franchise_id",
    "head_to_head": "team_id",
    "venue_stats": "venue_id",
}


def build_innings_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the batting and bowling innings tables from the given match tables."""
    specs = {name: STAT_TABLES[name] for name in INNINGS_TABLES}
    return {
        name: spec.build(*(tables[dep] for dep in spec.inputs))
        for name, spec in specs.items()
    }


def write_tables(
    specs: Mapping[str, TableSpec],
    source_tables: Mapping[str, DataFrame],
    write: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Write each table as soon as its inputs are written, and return all tables as read back.

    A spec may depend on ``source_tables`` and on tables listed before it. The latter are read from
    their written files, so a shared dependency such as the batting innings is computed only once.
    """
    spark = next(iter(source_tables.values())).sparkSession
    futures: dict[str, Future[DataFrame]] = {}

    def build_and_write(name: str) -> DataFrame:
        spec = specs[name]
        inputs = [
            futures[dep].result() if dep in specs else source_tables[dep]
            for dep in spec.inputs
        ]
        df = spec.build(*inputs)
        return write(name, df.hint("rebalance") if spec.is_sparse else df)

    with ActionPool(spark, actions=len(specs)) as pool:
        for name in specs:
            futures[name] = pool.submit(build_and_write, name)
        return {name: future.result() for name, future in futures.items()}
