"""Innings-level tables: scorecards, overs, partnerships, milestones and hat-tricks.

Window partitions over deliveries never span more than one innings. The laws of the game limit the
length of an innings, so partitions stay small however large the archive grows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creaseline.functions import ball_sets, rules
from creaseline.functions.labels import format_batting_score, format_bowling_figures
from creaseline.functions.ratios import per_over
from creaseline.functions.rules import BALL_KEY, BALLS_PER_OVER, INNINGS_KEY
from creaseline.runtime.scratch import materialize

MILESTONES = (50, 100)
HAT_TRICK_WICKETS = 3


def _delivery_order_window(*extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*INNINGS_KEY, *extra_partition_cols).orderBy(
        "delivery_seq"
    )


def _get_last_dismissals(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Return each batter's last dismissal record per innings, with the team's score at that point."""
    last_dismissals = (
        dismissals.where("player_out_id IS NOT NULL")
        .groupBy(*INNINGS_KEY, F.expr("player_out_id AS player_id"))
        .agg(
            F.max("delivery_seq").alias("delivery_seq"),
            F.expr("min((-delivery_seq, kind, bowler_id IS NULL, bowler_id)) AS exit"),
        )
    )
    # Union with the scoring deliveries so a dismissal gets a score even if its delivery is missing.
    return (
        deliveries.where("runs_total != 0")
        .select(*BALL_KEY, "runs_total")
        .unionByName(last_dismissals, allowMissingColumns=True)
        .withColumn(
            "fell_at", F.zeroifnull(F.sum("runs_total").over(_delivery_order_window()))
        )
        .where("player_id IS NOT NULL")
        .select(*INNINGS_KEY, "player_id", "exit.kind", "exit.bowler_id", "fell_at")
    )


def batting_scorecards(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Build each innings' batting scorecard: batting order, score, dismissal and fall of wickets."""
    batting_order_window = Window.partitionBy(*INNINGS_KEY).orderBy("arrived")
    return (
        deliveries.selectExpr(
            "*",
            "stack(2, batter_id, true, non_striker_id, false) AS (player_id, on_strike)",
        )
        .groupBy(*INNINGS_KEY, "player_id")
        .agg(
            F.expr("min(2 * delivery_seq - int(on_strike)) AS arrived"),
            F.expr("sum(if(on_strike, runs_batter, 0)) AS runs"),
            F.count_if(F.col("on_strike") & rules.is_faced()).alias("balls"),
        )
        .join(
            _get_last_dismissals(deliveries, dismissals),
            [*INNINGS_KEY, "player_id"],
            "left",
        )
        .withColumn(
            "position", F.row_number().over(batting_order_window).cast("bigint")
        )
        .selectExpr(
            *INNINGS_KEY,
            "player_id",
            "position",
            "runs",
            "balls",
            "coalesce(kind, 'not out') AS how_out",
            "bowler_id",
            "fell_at",
        )
    )


def bowling_scorecards(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Build each innings' bowling scorecard: bowling order, overs, maidens, runs and wickets.

    A maiden is a complete over by one bowler in which no run is charged to them.
    """
    bowler_key = [*INNINGS_KEY, "bowler_id"]
    bowling_order_window = Window.partitionBy(*INNINGS_KEY).orderBy("came_on")
    return (
        deliveries.groupBy(*bowler_key, "over_no")
        .agg(
            F.min("delivery_seq").alias("came_on"),
            F.count_if(rules.is_legal_ball()).alias("balls"),
            F.sum(rules.bowler_runs()).alias("runs"),
        )
        .groupBy(*bowler_key)
        .agg(
            F.min("came_on").alias("came_on"),
            F.sum("balls").alias("balls"),
            F.expr(f"count_if(balls >= {BALLS_PER_OVER} AND runs = 0) AS maidens"),
            F.sum("runs").alias("runs"),
        )
        .join(
            dismissals.groupBy(*bowler_key).agg(F.count("*").alias("wickets")),
            bowler_key,
            "left",
        )
        .withColumn(
            "position", F.row_number().over(bowling_order_window).cast("bigint")
        )
        .selectExpr(
            *INNINGS_KEY,
            "bowler_id AS player_id",
            "position",
            f"concat(balls div {BALLS_PER_OVER}, '.', balls % {BALLS_PER_OVER}) AS overs",
            "maidens",
            "runs",
            "coalesce(wickets, 0) AS wickets",
        )
    )


def innings_progress(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Return runs, legal balls and dismissal records per over bowled, with running innings totals."""
    over_key = [*INNINGS_KEY, "over_no"]
    running_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_no")
    running_cols = {
        "score": "runs",
        "wickets_down": "wickets",
        "balls_bowled": "legal_balls",
    }
    return (
        deliveries.groupBy(*over_key)
        .agg(
            F.sum("runs_total").alias("runs"),
            F.count_if(rules.is_legal_ball()).alias("legal_balls"),
        )
        .join(
            dismissals.groupBy(*over_key).agg(F.count("*").alias("wickets")),
            over_key,
            "left",
        )
        .fillna(0, ["wickets"])
        .withColumns(
            {
                name: F.sum(column).over(running_window)
                for name, column in running_cols.items()
            }
        )
    )


def over_by_over(
    deliveries: DataFrame, dismissals: DataFrame, innings: DataFrame
) -> DataFrame:
    """Return ``innings_progress`` with the run rate and, in a chase, the runs still needed."""
    return (
        innings_progress(deliveries, dismissals)
        .join(innings.select(*INNINGS_KEY, "target_runs"), list(INNINGS_KEY), "left")
        .withColumns(
            {
                "run_rate": per_over("score", "balls_bowled"),
                "runs_needed": F.expr("target_runs - score"),
            }
        )
        .drop("balls_bowled", "target_runs")
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Group consecutive deliveries with the same two batters into partnerships, with each batter's runs."""

    def has_changed(player_col: str) -> Column:
        return (
            ~F.lag(player_col)
            .over(_delivery_order_window())
            .eqNullSafe(F.col(player_col))
        )

    running_window = _delivery_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rules.exclude_super_overs(deliveries)
        .withColumn("is_legal", rules.is_legal_ball())
        .selectExpr(
            *BALL_KEY,
            "least(batter_id, non_striker_id) AS player_a",
            "greatest(batter_id, non_striker_id) AS player_b",
            "runs_total",
            "is_legal",
            "if(batter_id <= non_striker_id, runs_batter, 0) AS runs_a",
            "if(batter_id >= non_striker_id, runs_batter, 0) AS runs_b",
        )
        .withColumn("new_pair", has_changed("player_a") | has_changed("player_b"))
        .withColumn("partnership_no", F.count_if("new_pair").over(running_window))
        .groupBy(*INNINGS_KEY, "partnership_no", "player_a", "player_b")
        .agg(
            F.min("delivery_seq").alias("first_seq"),
            F.max("delivery_seq").alias("last_seq"),
            F.sum("runs_total").alias("runs"),
            F.count_if("is_legal").alias("legal_balls"),
            F.sum("runs_a").alias("runs_a"),
            F.sum("runs_b").alias("runs_b"),
        )
    )


def batting_milestones(deliveries: DataFrame) -> DataFrame:
    """Return the delivery on which each fifty and hundred was reached, ranked by fewest balls faced.

    Ranks come from a histogram of ball counts, which stays at a few hundred rows at any scale.
    This avoids a global sort of the milestones.
    """
    running_window = _delivery_order_window("player_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    milestones = (
        rules.exclude_super_overs(deliveries)
        .withColumns({"player_id": F.col("batter_id"), "is_faced": rules.is_faced()})
        .select(
            *BALL_KEY,
            "player_id",
            F.sum("runs_batter").over(running_window).alias("score"),
            F.count_if("is_faced").over(running_window).alias("balls"),
        )
        .withColumn(
            "milestone", F.explode(F.lit(list(MILESTONES)).cast("array<bigint>"))
        )
        .where("score >= milestone")
        .groupBy(*INNINGS_KEY, "player_id", "milestone")
        .agg(F.min("delivery_seq").alias("delivery_seq"), F.min("balls").alias("balls"))
    )
    milestones = materialize(milestones, "milestones")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("milestone").orderBy("balls")
    )
    ranks = (
        milestones.groupBy("milestone", "balls")
        .count()
        .withColumn("place", cumulative_count - F.col("count") + 1)
    )
    return milestones.join(ranks, ["milestone", "balls"]).select(
        *milestones.columns, "place"
    )


def find_wicket_streaks(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Find streaks of two or more wickets in a bowler's consecutive deliveries, including across overs."""
    bowler_key = [*INNINGS_KEY, "bowler_id"]
    delivery_masks = (
        rules.exclude_super_overs(deliveries)
        .groupBy(*bowler_key, F.expr(ball_sets.BLOCK_EXPR))
        .agg(F.expr(ball_sets.BLOCK_MASK_EXPR))
    )
    block_window = Window.partitionBy(*bowler_key).orderBy("block")
    wicket_deliveries = (
        dismissals.selectExpr(*bowler_key, "delivery_seq", ball_sets.BLOCK_EXPR)
        .distinct()
        .unionByName(delivery_masks, allowMissingColumns=True)
        .withColumns(
            {
                "through_block": F.sum(F.bit_count("mask")).over(block_window),
                "mask": F.max("mask").over(block_window.rangeBetween(0, 0)),
            }
        )
        .where(ball_sets.holds("delivery_seq"))
        .selectExpr(
            "*",
            f"through_block - {ball_sets.count_bits_from('delivery_seq')} AS earlier_balls",
        )
    )
    # Gaps and islands: a bowler's ball count minus wicket count is constant within a streak.
    streak_id = F.col("earlier_balls") - F.row_number().over(
        _delivery_order_window("bowler_id")
    )
    return (
        wicket_deliveries.withColumn("run", streak_id)
        .groupBy(*bowler_key, "run")
        .agg(
            F.min("delivery_seq").alias("first_seq"),
            F.max("delivery_seq").alias("last_seq"),
            F.count("*").alias("wickets"),
        )
        .where("wickets >= 2")
        .withColumn("is_hat_trick", F.col("wickets") >= HAT_TRICK_WICKETS)
        .drop("run")
    )


def summarize_innings(
    innings: DataFrame, batting_innings: DataFrame, bowling_innings: DataFrame
) -> DataFrame:
    """Return one row per regular innings with its total and, if known, top scorer and best bowler.

    Ties are broken by fewest balls for batters and fewest runs for bowlers, then by lowest id.
    """
    top_scorers = batting_innings.groupBy(*INNINGS_KEY).agg(
        F.expr("min((-runs AS shortfall, balls, player_id, runs, is_out)) AS top")
    )
    best_bowlers = bowling_innings.groupBy(*INNINGS_KEY).agg(
        F.expr("min((-wickets AS shortfall, runs, player_id, wickets)) AS best")
    )
    return (
        rules.exclude_super_overs(innings)
        .join(top_scorers, list(INNINGS_KEY), "left")
        .join(best_bowlers, list(INNINGS_KEY), "left")
        .select(
            *(*INNINGS_KEY, "batting_team", "total_runs", "wickets"),
            F.col("top.player_id").alias("top_scorer"),
            F.when(
                F.isnotnull("top"), format_batting_score("top.runs", "top.is_out")
            ).alias("top_score"),
            F.col("best.player_id").alias("best_bowler"),
            F.nullif(
                format_bowling_figures("best.wickets", "best.runs"), F.lit("")
            ).alias("best_figures"),
        )
    )
