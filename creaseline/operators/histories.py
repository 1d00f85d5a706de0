"""Time-ordered statistics: record progression, batting form, streaks and player transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.ratios import per_hundred
from creaseline.functions.rules import INNINGS_KEY
from creaseline.operators.batting import batter_scores
from creaseline.operators.timeline import (
    MATCH_ORDER,
    MATCHES_PER_TIME_BUCKET,
    assign_time_buckets,
    find_streaks,
    with_prior_bucket_aggregates,
    with_lagged_values,
)
from creaseline.runtime.scratch import materialize

FORM_WINDOW_INNINGS = 10


def record_progression(
    innings: DataFrame, matches: DataFrame, era_size: int = MATCHES_PER_TIME_BUCKET
) -> DataFrame:
    """Return the team totals that exceeded all earlier totals, overall and per venue."""
    bucketed_matches = assign_time_buckets(
        matches.where(rules.has_known_date()).select(*MATCH_ORDER, "venue_id"), era_size
    )
    totals = (
        rules.exclude_super_overs(innings)
        .join(bucketed_matches, "match_id")
        .selectExpr("*", "stack(2, 'all', '', 'venue', venue_id) AS (scope, ground)")
    )
    preceding_window = (
        Window.partitionBy("scope", "ground", "era")
        .orderBy(*MATCH_ORDER, "innings_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record = F.greatest(
        "carried_record", F.max("total_runs").over(preceding_window)
    )
    return (
        with_prior_bucket_aggregates(
            totals, ["scope", "ground"], F.max, carried_record=F.max("total_runs")
        )
        .withColumn("previous_record", previous_record)
        .where("previous_record IS NULL OR total_runs > previous_record")
        .selectExpr(
            "scope",
            *INNINGS_KEY,
            "venue_id",
            "match_date",
            "batting_team",
            "total_runs",
            "previous_record",
        )
    )


def batting_form(
    deliveries: DataFrame,
    matches: DataFrame,
    form_innings: int = FORM_WINDOW_INNINGS,
    era_size: int = MATCHES_PER_TIME_BUCKET,
) -> DataFrame:
    """Return each batter's innings with cumulative runs and rolling form over ``form_innings``."""
    bucketed_matches = assign_time_buckets(matches.select(*MATCH_ORDER), era_size)
    scores = (
        batter_scores(deliveries)
        .drop("fours", "sixes")
        .join(bucketed_matches, "match_id")
    )
    scores = materialize(scores, "scores")
    career_aggs = {
        "career_innings": F.count("*"),
        "career_runs": F.sum("runs"),
        "career_balls": F.sum("balls"),
    }
    cumulative_window = (
        Window.partitionBy("player_id", "era")
        .orderBy(*MATCH_ORDER, "innings_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    history = with_prior_bucket_aggregates(
        scores, ["player_id"], F.sum, **career_aggs
    ).withColumns(
        {
            name: F.zeroifnull(name) + agg.over(cumulative_window)
            for name, agg in career_aggs.items()
        }
    )
    history = with_lagged_values(
        history,
        key="player_id",
        index="career_innings",
        steps=form_innings,
        block_size=era_size,
        earlier_runs="career_runs",
        earlier_balls="career_balls",
    )
    return history.withColumn("form_runs", F.expr("career_runs - earlier_runs")).select(
        "player_id",
        *INNINGS_KEY,
        "match_date",
        "runs",
        "balls",
        "career_innings",
        "career_runs",
        "form_runs",
        per_hundred("form_runs", F.expr("career_balls - earlier_balls")).alias(
            "form_strike_rate"
        ),
    )


def team_streaks(
    matches: DataFrame, era_size: int = MATCHES_PER_TIME_BUCKET
) -> DataFrame:
    """Return each team's longest winning and losing streaks, breaking ties by the earliest.

    Matches without a date or a winner neither extend nor break a streak.
    """
    decided_matches = (
        matches.where(rules.has_known_date())
        .select(*MATCH_ORDER, "team1", "team2", rules.victor().alias("victor"))
        .where("victor IS NOT NULL")
    )
    outcomes = (
        assign_time_buckets(decided_matches, era_size)
        .selectExpr("*", "explode(array_distinct(array(team1, team2))) AS team")
        .selectExpr("*", "if(victor = team, 'won', 'lost') AS outcome")
    )
    return (
        find_streaks(outcomes, key="team", value="outcome")
        .groupBy("team", "outcome")
        .agg(F.expr("min_by((length, first, last), (-length, run_no)) AS longest"))
        .selectExpr(
            "team",
            "outcome",
            "longest.length AS streak",
            "longest.first.match_id AS first_match",
            "longest.last.match_id AS last_match",
            "longest.first.match_date AS first_date",
            "longest.last.match_date AS last_date",
        )
    )


def player_team_spells(
    appearances: DataFrame, matches: DataFrame, era_size: int = MATCHES_PER_TIME_BUCKET
) -> DataFrame:
    """Return the date range of each player's continuous spells with a franchise.

    Rejoining a former franchise starts a new spell.
    """
    bucketed_matches = assign_time_buckets(
        matches.where(rules.has_known_date()).select(*MATCH_ORDER), era_size
    )
    player_matches = (
        appearances.select("player_id", "match_id", "team")
        .join(bucketed_matches, "match_id")
        .distinct()
    )
    return find_streaks(player_matches, key="player_id", value="team").selectExpr(
        "player_id",
        "run_no AS spell_no",
        "team",
        "length AS matches",
        "first.match_date AS first_date",
        "last.match_date AS last_date",
        "next_date",
    )
