"""Queries that replay an archived input through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creaseline.runtime.scratch import create_scratch_folder
from creaseline.sinks.layout import estimate_num_buckets
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.ball_feed import read_ball_feed_stream
from creaseline.sources.dataset import Dataset
from creaseline.sources.match_files import read_match_file_stream
from creaseline.streaming import ball_feed, leaderboards, match_files
from creaseline.streaming.replay import replay


def _replay_feed(
    data: Dataset, updater: ball_feed.ViewUpdater, root: str | None = None
) -> Warehouse:
    warehouse = Warehouse(data.spark, root or create_scratch_folder(data.spark, "live"))
    archive_df = data.ball_feed
    num_buckets = estimate_num_buckets(archive_df)

    def start_query(landing_dir: str) -> StreamingQuery:
        feed_df = read_ball_feed_stream(data.spark, landing_dir)
        return ball_feed.start(feed_df, warehouse, [updater], buckets=num_buckets)

    replay(archive_df, "received_at", start_query)
    return warehouse


def stream_ball_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's latest version, handling duplicates, corrections and late events."""
    return _replay_feed(Dataset(spark, data_dir), ball_feed.current_balls)[
        ball_feed.BALLS
    ]


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live score of each innings, with the number of deliveries still missing."""
    data = Dataset(spark, data_dir)
    return _replay_feed(data, ball_feed.live_scores(data.teams))[ball_feed.SCORES]


def stream_bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's figures for the whole feed, using the same rules as career tables."""
    return _replay_feed(Dataset(spark, data_dir), ball_feed.bowling_figures)[
        ball_feed.BOWLING
    ]


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, duplicate and latency metrics for the feed."""
    return _replay_feed(Dataset(spark, data_dir), ball_feed.feed_health)[
        ball_feed.FEED_HEALTH
    ]


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live match's sessions of continuous play; gaps show breaks and rain delays."""
    return _replay_feed(Dataset(spark, data_dir), ball_feed.play_sessions)[
        ball_feed.PLAY_SESSIONS
    ]


def stream_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five all-time leaderboards over archived and live data, including corrections."""
    data = Dataset(spark, data_dir)
    root = create_scratch_folder(spark, "live")
    table_names = ("matches", "innings", "deliveries", "dismissals", "players", "teams")
    leaderboards.publish_archive(
        {name: getattr(data, name) for name in table_names}, Warehouse(spark, root)
    )
    return leaderboards.read_standings(
        _replay_feed(data, leaderboards.make_leaderboard_updater(data.teams), root)
    )


def stream_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's season totals, updated incrementally as match files arrive."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "live"))
    archive_df = data.match_files
    policies = data.policies

    def start_query(landing_dir: str) -> StreamingQuery:
        return match_files.start(
            read_match_file_stream(spark, landing_dir), policies, warehouse
        )

    replay(archive_df, "modified_at", start_query)
    return warehouse[match_files.SEASON_TOTALS]
