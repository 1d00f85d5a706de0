"""Incrementally update the five leaderboards using a stored reserve of rows below each cutoff."""

import logging
from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame

from creaseline.operators import movements, reserves
from creaseline.operators.leaderboards import LEADERBOARD_SIZE
from creaseline.plans.changes import ChangeSet
from creaseline.plans.player_records import find_player_match_ids
from creaseline.plans.tables import INNINGS_TABLES, LEADERBOARDS, UPDATE_KEYS
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release, BuildTables

logger = logging.getLogger(__name__)

RESERVE_DEPTH = 4 * LEADERBOARD_SIZE
# Table of rank changes caused by the latest merge or withdrawal.
BOARD_MOVEMENTS = "board_movements"


def get_reserve_table_name(board: str) -> str:
    """Return the name of a leaderboard's reserve table."""
    return f"{board}_reserve"


def places(tables: BuildTables) -> DataFrame:
    """Return all leaderboard positions, read from the reserves as only they identify innings."""
    return movements.places(
        {board: tables[get_reserve_table_name(board)] for board in LEADERBOARDS}
    )


def _rank_top_entries(board: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    build, inputs, _ = LEADERBOARDS[board]
    return build(
        *(tables[name] for name in inputs), size=RESERVE_DEPTH, also=["standing"]
    )


def _build_full_reserve(board: str, release: Release, teams: DataFrame) -> DataFrame:
    return reserves.opened(
        _rank_top_entries(board, ChainMap({"teams": teams}, release)), RESERVE_DEPTH
    )


def _publish_leaderboard(board: str, reserve: DataFrame, release: Release) -> None:
    release.write(
        board,
        reserves.board(
            release.write(get_reserve_table_name(board), reserve), LEADERBOARD_SIZE
        ),
    )


def initialize_leaderboards(release: Release, teams: DataFrame) -> None:
    """Build the leaderboards and their reserves from all careers and innings in the release."""

    def initialize_board(board: str) -> None:
        _publish_leaderboard(board, _build_full_reserve(board, release, teams), release)

    parallel_map(release.spark, initialize_board, LEADERBOARDS)


def refresh_leaderboards(change: ChangeSet, players: Upsert, teams: DataFrame) -> None:
    """Re-rank only the changed innings and the careers of the recomputed ``players``.

    Newly registered or renamed players may have older innings, so their matches are re-ranked too.
    """
    release, matches = change.release, change.matches
    tables = {
        name: change.arrived[name] for name in ("matches", "innings", *INNINGS_TABLES)
    }
    if change.renamed is not None:
        matches = change.touching(
            matches.ids, find_player_match_ids(change.renamed, change)
        )
        tables = {name: matches.new_rows(name) for name in tables}
    participants = change.touching(
        *(tables[name].select("player_id") for name in INNINGS_TABLES)
    )
    tables |= {
        name: players.new_rows(name) for name in ("batting_career", "bowling_career")
    }
    tables |= {"players": participants.new_rows("players"), "teams": teams}

    def refresh_board(board: str) -> None:
        key = UPDATE_KEYS[LEADERBOARDS[board].inputs[0]]
        previous = release[get_reserve_table_name(board)]
        entries = previous.where("NOT is_bound").withColumn(
            key, previous["standing"][key]
        )
        unchanged = (matches if key == "match_id" else players).apart_from(entries)
        unchanged = previous.where("is_bound").union(
            unchanged.select(*previous.columns)
        )
        # A reserve has at most a few hundred rows, so it is safe to collect it for inspection.
        reserve = reserves.updated(
            unchanged, _rank_top_entries(board, tables), RESERVE_DEPTH
        ).toArrow()
        reserve = release.spark.createDataFrame(reserve).coalesce(1)
        if reserves.is_depleted(reserve, LEADERBOARD_SIZE):
            logger.info(
                "The reserve of %s is spent, so the board is ranked in full", board
            )
            reserve = _build_full_reserve(board, release, teams)
        _publish_leaderboard(board, reserve, release)

    parallel_map(release.spark, refresh_board, LEADERBOARDS)


def publish_rank_changes(release: Release) -> None:
    """Write who entered, left, rose or fell on each leaderboard to the release that refreshed it."""
    release.write(
        BOARD_MOVEMENTS,
        movements.diff_leaderboards(places(release.published), places(release)),
    )
