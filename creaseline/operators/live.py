"""Derive latest deliveries, scores, bowling figures, sessions and feed health from live events.

A correction is a new event for the same delivery with a higher ``event_id``; a duplicate has the
same id. All results depend only on which events were received, never on their arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.ratios import per_over, rounded
from creaseline.functions.rules import BALL_KEY, INNINGS_KEY

# An event is late if it is received more than this long after the ball was bowled.
LATE_THRESHOLD_SECONDS = 600
# A longer gap between two deliveries is a break in play and starts a new session.
SESSION_GAP_SECONDS = 600
# Columns shared by the stored and live innings tables.
INNINGS_COLUMNS = (*INNINGS_KEY, "is_super_over", "batting_team", "bowling_team")
INNINGS_COLUMNS += ("total_runs", "wickets", "legal_balls")


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Flatten feed rows to the standard delivery columns. Each row counts as one receipt."""
    credited_kinds = F.filter("wickets.kind", rules.credits_bowler)
    return feed.withColumn("credited", credited_kinds).selectExpr(
        "event_id",
        *BALL_KEY,
        "is_super_over IS TRUE AS is_super_over",
        "batting_team",
        "batter_id",
        "bowler_id",
        "runs_batter",
        "runs_total",
        "coalesce(extras.wides, 0) AS extra_wides",
        "coalesce(extras.noballs, 0) AS extra_noballs",
        "wickets AS wicket_entries",
        "coalesce(array_size(wickets), 0L) AS wickets",
        "coalesce(array_size(credited), 0L) AS bowler_wickets",
        "bowled_at",
        "received_at",
        "1L AS receipts",
    )


def without_repeats(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest received row and summing ``receipts``."""
    payload_columns = [
        name for name in events.columns if name not in ("event_id", "receipts")
    ]
    return (
        events.groupBy("event_id")
        .agg(
            F.expr(f"min_by(({', '.join(payload_columns)}), received_at) AS event"),
            F.sum("receipts").alias("receipts"),
        )
        .select("event_id", "event.*", "receipts")
    )


def _select_latest_versions(events: DataFrame, *payload_columns: str) -> DataFrame:
    return (
        events.groupBy(*BALL_KEY)
        .agg(
            F.expr(f"max_by(struct({', '.join(payload_columns)}), event_id) AS ball"),
            F.count("*").alias("versions"),
        )
        .select(*BALL_KEY, "ball.*", "versions")
    )


def get_latest_deliveries(events: DataFrame) -> DataFrame:
    """Return the latest version of each delivery. Nulls are not filled from older versions."""
    payload_columns = (
        "batter_id",
        "bowler_id",
        "runs_batter",
        "runs_total",
        "wickets",
        "bowled_at",
    )
    return _select_latest_versions(events, "event_id", *payload_columns)


def build_match_tables(
    events: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df
) -> dict[str, DataFrame]:
    """Build ``matches, innings, deliveries, dismissals`` from live events for computing records.

    Uses the latest version of each delivery and excludes super overs. Null numeric values count
    as 0. An innings takes its batting team from its last delivery; that team is also a placeholder
    for the bowling team, which the feed doesn't provide. A live match has no season or date.

    Callers that use several of the tables can pass ``materialize`` to avoid recomputing shared steps.
    """
    numeric_columns = [
        "runs_batter",
        "runs_total",
        "extra_wides",
        "extra_noballs",
        "wickets",
    ]
    payload_columns = (
        "is_super_over",
        "batting_team",
        "batter_id",
        "bowler_id",
        "wicket_entries",
    )
    # Group super overs separately and filter later, so a match with only super overs is still listed.
    group_keys = (*INNINGS_KEY, "is_super_over")
    batting_team = F.max_by("batting_team", "delivery_seq").over(
        Window.partitionBy(*group_keys)
    )
    balls = _select_latest_versions(
        events.repartition("match_id"), *payload_columns, *numeric_columns
    ).fillna(0, numeric_columns)
    balls = materialize(
        balls.withColumns({"batting_team": batting_team, "bowling_team": batting_team})
    )
    innings = balls.groupBy(*group_keys, "batting_team", "bowling_team").agg(
        F.sum("runs_total").alias("total_runs"),
        F.sum("wickets").alias("wickets"),
        F.count_if(rules.is_legal_ball()).alias("legal_balls"),
    )
    innings = materialize(innings)
    deliveries = rules.exclude_super_overs(balls)
    dismissals = deliveries.select("*", F.inline("wicket_entries"))
    credited_bowler = F.when(rules.credits_bowler(F.col("kind")), F.col("bowler_id"))
    match_exprs = (
        "string(NULL) AS season",
        "string(NULL) AS match_date",
        "true AS is_live",
    )
    return {
        "matches": materialize(
            innings.select("match_id").distinct().selectExpr("*", *match_exprs)
        ),
        "innings": rules.exclude_super_overs(innings),
        "deliveries": deliveries,
        "dismissals": materialize(dismissals.withColumn("bowler_id", credited_bowler)),
    }


def build_scoreboard(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each innings' score and the number of deliveries missing before its latest one."""
    balls = _select_latest_versions(
        events, "batting_team", "runs_total", "wickets", "extra_wides", "extra_noballs"
    )
    return (
        balls.groupBy(*INNINGS_KEY)
        .agg(
            F.max_by("batting_team", "delivery_seq").alias("franchise_id"),
            F.zeroifnull(F.sum("runs_total")).alias("runs"),
            F.sum("wickets").alias("wickets"),
            F.count_if(rules.is_legal_ball()).alias("legal_balls"),
            F.max("delivery_seq").alias("last_seq"),
            F.count("*").alias("balls"),
        )
        .join(teams, "franchise_id", "left")
        .selectExpr(
            *INNINGS_KEY,
            "franchise_name AS team_name",
            "runs",
            "wickets",
            "legal_balls",
            "last_seq",
            "last_seq - balls AS missing_balls",
        )
    )


def aggregate_bowling_stats(events: DataFrame) -> DataFrame:
    """Aggregate each bowler's counts using the career rules. Counts are additive across matches."""
    conceded_columns = ("runs_batter", "extra_wides", "extra_noballs")
    balls = _select_latest_versions(
        events, "bowler_id", "is_super_over", "bowler_wickets", *conceded_columns
    )
    return (
        rules.exclude_super_overs(balls)
        .where("bowler_id IS NOT NULL")
        .fillna(0, ["runs_batter"])
        .groupBy("bowler_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count_if(rules.is_legal_ball()).alias("legal_balls"),
            F.sum(rules.bowler_runs()).alias("runs"),
            F.sum("bowler_wickets").alias("wickets"),
        )
    )


def bowling_figures(tallies: DataFrame) -> DataFrame:
    """Sum partial aggregates, which may be negative, dropping bowlers with no deliveries left."""
    count_columns = ("matches", "legal_balls", "runs", "wickets")
    return (
        tallies.groupBy("bowler_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .where("matches > 0")
        .withColumn("economy", rounded(per_over("runs", "legal_balls")))
    )


def sessionize_events(events: DataFrame) -> DataFrame:
    """Split each match into sessions of continuous play. Superseded events count as activity."""
    return (
        events.groupBy(
            "match_id", F.session_window("bowled_at", f"{SESSION_GAP_SECONDS} seconds")
        )
        .agg(
            F.min("bowled_at").alias("started_at"),
            F.max("bowled_at").alias("ended_at"),
            F.count_distinct("innings_no", "delivery_seq").alias("balls"),
        )
        .drop("session_window")
    )


def aggregate_hourly_metrics(events: DataFrame) -> DataFrame:
    """Aggregate volume, duplicates and lateness per UTC hour of event time, or else receipt time."""
    hourly_window = F.window(F.coalesce("bowled_at", "received_at"), "1 hour")
    return (
        events.withColumn(
            "lag_us", F.expr("unix_micros(received_at) - unix_micros(bowled_at)")
        )
        .groupBy(hourly_window["start"].alias("hour_start"))
        .agg(
            F.sum("receipts").alias("rows_seen"),
            F.count("*").alias("events"),
            F.expr("count_if(bowled_at IS NULL) AS no_clock"),
            F.expr(f"count_if(lag_us > {LATE_THRESHOLD_SECONDS * 1_000_000}) AS late"),
            F.max("lag_us").alias("max_lag_us"),
        )
    )


def feed_health(tallies: DataFrame) -> DataFrame:
    """Merge partial hourly aggregates, whose counts may be negative."""
    count_columns = ("rows_seen", "events", "no_clock", "late")
    return tallies.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("max_lag_us").alias("max_lag_us"),
    )
