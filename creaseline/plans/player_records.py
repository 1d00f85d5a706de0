"""Incrementally update career and season records from two pre-aggregated tables.

Applying a delta is not enough, because a change can remove a personal best. Instead, each affected
player season is re-aggregated from its matches, and each career from its seasons.
"""

from pyspark.sql import DataFrame

from creaseline.operators import tallies
from creaseline.plans.changes import ChangeSet
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release

# Aggregates per player and match, bucketed by season.
PLAYER_MATCHES = "player_matches"
# Aggregates per player and season, bucketed by player. Also serves as the index to PLAYER_MATCHES.
PLAYER_SEASONS = "player_seasons"


def initialize_player_records(release: Release) -> DataFrame:
    """Aggregate all innings, fielding and squads in the release, and return the season totals."""
    by_season = release.bucketed_like("batting_innings", "player_id", by_season=True)
    aggregates = tallies.aggregate_by_match(release, release.recorded_counts())
    player_matches = release.write(PLAYER_MATCHES, aggregates, by_season)
    by_player = release.bucketed_like("batting_innings", "player_id")
    return release.write(
        PLAYER_SEASONS, tallies.merge_tallies(player_matches, "season"), by_player
    )


def find_player_match_ids(player_ids: DataFrame, change: ChangeSet) -> DataFrame:
    """Return the given players' match ids before the change, reading only their seasons."""
    seasons = Upsert(change.release, player_ids).old_rows(PLAYER_SEASONS)
    seasons = change.touching(seasons.select("player_id", "season"))
    return seasons.old_rows(PLAYER_MATCHES).select("match_id")


def _get_previous_tallies(change: ChangeSet) -> DataFrame:
    """Return the changed matches' previous aggregates, reading only their old seasons' buckets."""
    published = change.release.published
    buckets = published.bucketing(PLAYER_MATCHES).holding_seasons(
        change.departed()["matches"]
    )
    return change.matches.among(published.buckets_of(PLAYER_MATCHES, buckets))


def refresh_player_records(change: ChangeSet) -> Upsert:
    """Recompute the published records of all affected players, and return an upsert of their ids."""
    release = change.release
    key = ["player_id", "season"]
    incoming = release.stage(tallies.aggregate_by_match(change.arrived))
    seasons = change.touching(
        incoming.select(key), _get_previous_tallies(change).select(key)
    )
    player_matches = change.matches.replace_within(seasons, PLAYER_MATCHES, incoming)

    players = change.touching(seasons.ids.select("player_id"), change.renamed)
    unchanged_seasons = seasons.apart_from(players.old_rows(PLAYER_SEASONS))
    player_seasons = unchanged_seasons.unionByName(
        tallies.merge_tallies(player_matches, "season")
    )
    inputs = players.replace(PLAYER_SEASONS, player_seasons), players.new_rows(
        "players"
    )
    builders = {
        name: build for name, build in tallies.PLAYER_TABLES.items() if name in release
    }
    parallel_map(
        release.spark,
        lambda name: players.replace(name, builders[name](*inputs)),
        builders,
    )
    return players
