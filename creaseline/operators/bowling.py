"""Bowling records by innings, season, career and powerplay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import ball_sets, rules
from creaseline.functions.labels import season_year
from creaseline.functions.ratios import per_over, rounded
from creaseline.functions.rules import INNINGS_KEY
from creaseline.operators.careers import with_display_name, with_squad_matches

# The figures that a career has and a season lacks.
CAREER_ONLY = ("matches", "dots", "wides", "noballs")
CAREER_ONLY += ("three_wkt_hauls", "four_wkt_hauls", "five_wkt_hauls")

# Bounds are over.ball labels, so only their whole part names an over. NaN sorts above infinity.
_POWERPLAY_PHASE = """CASE
    WHEN (abs(powerplay_from) < double('inf') AND abs(powerplay_to) < double('inf')) IS NOT TRUE
        THEN 'unknown'
    WHEN over_no BETWEEN powerplay_from - powerplay_from % 1 AND powerplay_to - powerplay_to % 1
        THEN 'powerplay'
    ELSE 'other'
END"""


def _bowling_aggregates() -> list[Column]:
    return [
        F.count_if(rules.is_legal_ball()).alias("legal_balls"),
        F.sum(rules.bowler_runs()).alias("runs"),
        F.count_if(rules.is_dot_ball()).alias("dots"),
    ]


def bowler_figures(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Each bowler's figures in each regular innings.

    Wickets come from the dismissals, which hold every entry of a ball. Both sides are grouped by
    the same key, so the join needs no shuffle of its own.
    """
    key = [*INNINGS_KEY, "bowler_id"]
    wickets = (
        rules.exclude_super_overs(dismissals)
        .groupBy(*key)
        .agg(F.count("*").alias("wickets"))
    )
    return (
        rules.exclude_super_overs(deliveries)
        .groupBy(*key)
        .agg(
            *_bowling_aggregates(),
            F.sum("extra_wides").alias("wides"),
            F.sum("extra_noballs").alias("noballs"),
        )
        .join(wickets, key, "left")
        .fillna(0, ["wickets"])
        .withColumnRenamed("bowler_id", "player_id")
    )


def bowling_innings(
    deliveries: DataFrame, dismissals: DataFrame, matches: DataFrame
) -> DataFrame:
    """One row per bowler and regular innings of a known match."""
    seasons = matches.select("match_id", "season", season_year().alias("season_year"))
    figures = ("legal_balls", "runs", "dots", "wides", "noballs", "wickets")
    return (
        bowler_figures(deliveries, dismissals)
        .join(seasons, "match_id")
        .selectExpr(*INNINGS_KEY, "player_id", "season", "season_year", *figures)
    )


def bowling_totals(bowling_innings: DataFrame, *split_by: str) -> DataFrame:
    """Sum innings into a bowling record per player, or per player and ``split_by``."""
    balls = F.sum("legal_balls")
    runs = F.sum("runs")
    wickets = F.sum("wickets")
    # Most wickets, then fewest runs. One number keeps this a hash aggregate; a struct would sort.
    merit = F.expr("shiftleft(wickets, 32) - runs")
    return bowling_innings.groupBy("player_id", *split_by).agg(
        F.count_distinct("match_id").alias("matches"),
        F.count("*").alias("innings"),
        balls.alias("balls"),
        runs.alias("runs"),
        wickets.alias("wickets"),
        *(F.sum(name).alias(name) for name in ("dots", "wides", "noballs")),
        rounded(F.try_divide(runs, wickets)).alias("average"),
        rounded(per_over(runs, balls)).alias("economy"),
        rounded(F.try_divide(balls, wickets)).alias("strike_rate"),
        F.max("wickets").alias("best_wickets"),
        F.max_by("runs", merit).alias("best_runs"),
        F.expr("count_if(wickets >= 3) AS three_wkt_hauls"),
        F.expr("count_if(wickets >= 4) AS four_wkt_hauls"),
        F.expr("count_if(wickets >= 5) AS five_wkt_hauls"),
    )


def bowling_career(
    bowling_innings: DataFrame, players: DataFrame, appearances_career: DataFrame
) -> DataFrame:
    """Every registered player's career bowling record. The three haul counts overlap."""
    careers = with_squad_matches(bowling_totals(bowling_innings), appearances_career)
    return with_display_name(careers, players)


def bowling_by_season(bowling_innings: DataFrame, players: DataFrame) -> DataFrame:
    """Every registered player's bowling record for each season label."""
    seasons = bowling_totals(bowling_innings, "season", "season_year")
    return with_display_name(seasons.drop(*CAREER_ONLY), players)


def powerplay_bowling(
    deliveries: DataFrame, dismissals: DataFrame, innings: DataFrame
) -> DataFrame:
    """Each bowler's record inside and outside the powerplay, by each innings' own bounds."""
    bowler = [*INNINGS_KEY, "bowler_id"]
    overs = (
        rules.exclude_super_overs(deliveries)
        .groupBy(*bowler, "over_no", F.expr(ball_sets.BLOCK_EXPR))
        .agg(*_bowling_aggregates(), F.expr(ball_sets.BLOCK_MASK_EXPR))
    )
    strikes = (
        dismissals.groupBy(*bowler, "delivery_seq")
        .agg(F.count("*").alias("entries"))
        .groupBy(*bowler, F.expr(ball_sets.BLOCK_EXPR))
        .agg(F.expr("collect_list((delivery_seq, entries)) AS strikes"))
    )
    in_this_over = ball_sets.holds("s.delivery_seq")
    wickets = f"aggregate(strikes, 0L, (so_far, s) -> so_far + if({in_this_over}, s.entries, 0))"
    bounds = innings.select(*INNINGS_KEY, "powerplay_from", "powerplay_to")
    counts = ("legal_balls", "runs", "dots", "wickets")
    return (
        overs.join(bounds, list(INNINGS_KEY), "left")
        .join(strikes, [*bowler, "block"], "left")
        .withColumn("wickets", F.zeroifnull(F.expr(wickets)))
        .groupBy(
            F.col("bowler_id").alias("player_id"),
            F.expr(_POWERPLAY_PHASE).alias("phase"),
        )
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("economy", per_over("runs", "legal_balls"))
    )
