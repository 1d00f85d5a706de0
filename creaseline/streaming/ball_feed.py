"""Maintain the ball, score, bowling, play session and feed health tables from the live feed.

Late events must never be dropped, which rules out a watermark, so Spark's state store would grow
without bound. State is kept in a bucketed table of deduplicated events instead. Each micro-batch
rewrites only the buckets of the affected matches, and each view recomputes only those matches.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators import live
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release, Warehouse
from creaseline.streaming.upkeep import Folded, merge_into, start_incremental_query

EVENTS = "feed_events"
BALLS = "live_balls"
SCORES = "live_scores"
BOWLING = "live_bowling"
PLAY_SESSIONS = "play_sessions"
FEED_HEALTH = "feed_health"

# Updates one materialized view from the changes that a micro-batch made to the events table.
ViewUpdater = Callable[[Folded], None]


def _negate_counts(counts_df: DataFrame, *exclude_cols: str) -> DataFrame:
    return counts_df.withColumns(
        {name: F.negative(name) for name in counts_df.drop(*exclude_cols).columns}
    )


def current_balls(events: Folded) -> None:
    """Upsert the latest version of each delivery."""
    events.upsert.replace(BALLS, live.get_latest_deliveries(events.after))


def play_sessions(events: Folded) -> None:
    """Update the play sessions, including open ones. A late event can merge two sessions."""
    events.upsert.replace(PLAY_SESSIONS, live.sessionize_events(events.after))


def live_scores(teams_df: DataFrame) -> ViewUpdater:
    """Return an updater for the per-innings scoreboard, with names from the team policy."""

    def update_scores(events: Folded) -> None:
        events.upsert.replace(SCORES, live.build_scoreboard(events.after, teams_df))

    return update_scores


def bowling_figures(events: Folded) -> None:
    """Update each bowler's figures, retracting the changed matches' previous contribution."""
    delta_df = live.aggregate_bowling_stats(events.after).unionByName(
        _negate_counts(live.aggregate_bowling_stats(events.before), "bowler_id")
    )
    # Superseded events are retained, so this includes bowlers whose deliveries were reassigned.
    bowler_ids_df = events.after.select("bowler_id")
    upsert = Upsert(events.upsert.release, bowler_ids_df, events.upsert.buckets)
    merge_into(upsert, BOWLING, delta_df, live.bowling_figures)


def feed_health(events: Folded) -> None:
    """Update the hourly feed metrics. Events are never deleted, so max lag needs no retraction."""
    release = events.upsert.release
    metrics_df = live.aggregate_hourly_metrics(events.after).unionByName(
        _negate_counts(
            live.aggregate_hourly_metrics(events.before), "hour_start", "max_lag_us"
        )
    )
    if FEED_HEALTH in release.published:
        metrics_df = metrics_df.unionByName(release.published[FEED_HEALTH])
    release.write(FEED_HEALTH, live.feed_health(metrics_df))


def start(
    feed_df: DataFrame,
    warehouse: Warehouse,
    views: Iterable[ViewUpdater],
    *,
    buckets: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a single streaming query that maintains all the given views.

    Always resume with the same views: a view added later would miss the earlier events.
    """
    views = list(views)

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        match_upsert = Upsert.staged(release, batch_df.select("match_id"), buckets)
        events = merge_into(
            match_upsert, EVENTS, live.flatten_feed(batch_df), live.without_repeats
        )
        parallel_map(warehouse.spark, lambda update_view: update_view(events), views)

    return start_incremental_query(feed_df, warehouse, process_batch, interval)
