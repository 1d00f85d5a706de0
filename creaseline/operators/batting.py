"""Batting statistics by innings, season and career."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.labels import season_year
from creaseline.functions.ratios import per_hundred, rounded
from creaseline.functions.rules import INNINGS_KEY
from creaseline.operators.careers import with_display_name, with_squad_matches

# Columns included in the career table but dropped from the season table.
CAREER_ONLY_COLUMNS = ("matches", "highest_not_out", "ducks")


def batter_scores(deliveries: DataFrame, *split_by: Column | str) -> DataFrame:
    """Aggregate runs, balls faced and boundaries per striker and regular innings.

    An innings' deliveries are stored contiguously, so partial aggregation reduces the row count
    about 15x before the first shuffle. Join other tables to this result, not to the deliveries.
    """
    return (
        rules.exclude_super_overs(deliveries)
        .groupBy(*INNINGS_KEY, F.col("batter_id").alias("player_id"), *split_by)
        .agg(
            F.sum("runs_batter").alias("runs"),
            F.count_if(rules.is_faced()).alias("balls"),
            F.count_if(rules.is_four()).alias("fours"),
            F.count_if(rules.is_six()).alias("sixes"),
        )
    )


def batting_innings(
    deliveries: DataFrame, dismissals: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per batter and regular innings of a known match, with an ``is_out`` flag.

    A batter run out before facing a ball has no row. A batter with multiple dismissal records in
    one innings has one row per record.
    """
    seasons = matches.select("match_id", "season", season_year().alias("season_year"))
    outs = (
        rules.exclude_super_overs(dismissals)
        .where(rules.is_out())
        .selectExpr("match_id", "innings_no AS out_innings", "player_out_id")
    )
    # BETWEEN keeps match_id as the only equi-join key, so both joins share one shuffle of scores.
    join_condition = """scores.match_id = outs.match_id
        AND innings_no BETWEEN out_innings AND out_innings
        AND player_id BETWEEN player_out_id AND player_out_id"""
    return (
        batter_scores(deliveries, "batting_team")
        .join(seasons, "match_id")
        .alias("scores")
        .join(outs.alias("outs"), F.expr(join_condition), "left")
        .selectExpr(
            "scores.match_id",
            "innings_no",
            "player_id",
            "batting_team AS team",
            "season",
            "season_year",
            "runs",
            "balls",
            "fours",
            "sixes",
            "player_out_id IS NOT NULL AS is_out",
        )
    )


def batting_totals(batting_innings: DataFrame, *split_by: str) -> DataFrame:
    """Aggregate innings into batting statistics, grouped by player and any ``split_by`` columns."""
    runs, balls = F.sum("runs"), F.sum("balls")
    return batting_innings.groupBy("player_id", *split_by).agg(
        F.count_distinct("match_id").alias("matches"),
        F.count("*").alias("innings"),
        F.expr("count_if(NOT is_out) AS not_outs"),
        runs.alias("runs"),
        balls.alias("balls"),
        F.max("runs").alias("highest_score"),
        F.expr("max(runs) <=> max(if(is_out, NULL, runs)) AS highest_not_out"),
        rounded(F.try_divide(runs, F.count_if("is_out"))).alias("average"),
        rounded(per_hundred(runs, balls)).alias("strike_rate"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.expr("count_if(runs BETWEEN 50 AND 99) AS fifties"),
        F.expr("count_if(runs >= 100) AS hundreds"),
        F.expr("count_if(is_out AND runs = 0) AS ducks"),
    )


def batting_career(
    batting_innings: DataFrame, players: DataFrame, appearances_career: DataFrame
) -> DataFrame:
    """Return career batting statistics for each registered player."""
    career_totals = with_squad_matches(
        batting_totals(batting_innings), appearances_career
    )
    return with_display_name(career_totals, players)


def batting_by_season(batting_innings: DataFrame, players: DataFrame) -> DataFrame:
    """Return batting statistics for each registered player and season label."""
    season_totals = batting_totals(batting_innings, "season", "season_year")
    return with_display_name(season_totals.drop(*CAREER_ONLY_COLUMNS), players)
