"""Incrementally update the five all-time leaderboards as live deliveries extend the archive.

A live match is treated as a stored match that every micro-batch corrects. This reuses the
aggregates and reserve tables of the batch merge: a corrected delivery is retracted, and any
leaderboard entry that it displaced is restored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creaseline.operators import live, tallies
from creaseline.plans import boards, player_records
from creaseline.plans.changes import ChangeSet
from creaseline.plans.tables import INNINGS_TABLES, UPDATE_KEYS, build_innings_tables
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.layout import choose_bucketing
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Warehouse
from creaseline.streaming.ball_feed import ViewUpdater
from creaseline.streaming.upkeep import Folded


def publish_archive(archive: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Bootstrap the leaderboards from stored tables, unless a previous run already did.

    This is the only time that the archive's deliveries are read. The feed has no squad data, so the
    career leaderboards count the matches in which a player batted or bowled.
    """
    if boards.get_reserve_table_name("lb_most_runs") in warehouse:
        return
    match_exprs = ("match_id", "season", "match_date", "false AS is_live")
    tables = build_innings_tables(archive) | {
        "matches": archive["matches"].selectExpr(*match_exprs),
        "innings": archive["innings"].select(*live.INNINGS_COLUMNS),
        "players": archive["players"],
    }

    def write_table(name: str) -> None:
        # Per-innings stats aren't stored yet, so estimate their size from the similar dismissals.
        size_proxy_df = archive["dismissals" if name in INNINGS_TABLES else name]
        release.write(
            name, tables[name], choose_bucketing(size_proxy_df, UPDATE_KEYS[name])
        )

    def write_career_table(name: str) -> None:
        career_df = tallies.PLAYER_TABLES[name](season_stats, release["players"])
        release.write(name, career_df, release.bucketing("players"))

    with warehouse.release() as release:
        parallel_map(warehouse.spark, write_table, tables)
        season_stats = player_records.initialize_player_records(release)
        parallel_map(
            warehouse.spark, write_career_table, ["batting_career", "bowling_career"]
        )
        boards.initialize_leaderboards(release, archive["teams"])


def make_leaderboard_updater(teams_df: DataFrame) -> ViewUpdater:
    """Return an updater for the ``publish_archive`` leaderboards that ignores archived matches."""

    def update_leaderboards(events: Folded) -> None:
        release = events.upsert.release
        spark = events.upsert.release.spark
        archived_df = events.upsert.old_rows("matches").where("NOT is_live")
        match_upsert = Upsert.staged(
            release, events.upsert.ids.join(archived_df, "match_id", "left_anti")
        )
        live_tables = live.build_match_tables(
            match_upsert.among(events.after), release.stage
        )
        # Stage this batch's rows separately, since the target tables mix them with archived rows.
        innings_stats = {
            name: df.dropna(subset="player_id")
            for name, df in build_innings_tables(live_tables).items()
        }
        new_rows = parallel_map(
            spark, lambda name: release.stage(innings_stats[name]), innings_stats
        )
        new_rows |= {name: live_tables[name] for name in ("matches", "innings")}
        parallel_map(
            spark, lambda name: match_upsert.replace(name, new_rows[name]), new_rows
        )
        changes = ChangeSet(match_upsert, new_rows)
        boards.refresh_leaderboards(
            changes, player_records.refresh_player_records(changes), teams_df
        )

    return update_leaderboards


def read_standings(warehouse: Warehouse) -> DataFrame:
    """Return ``board, position, holder_id, figure, match_id`` for every leaderboard entry."""
    return boards.places(warehouse).drop("innings_no")
