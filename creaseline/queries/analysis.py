"""Analytical queries: innings detail, player and team histories, and dimensional breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import bowling, breakdowns, estimates, histories, scorecards
from creaseline.sources.dataset import Dataset


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each innings' batting scorecard, with dismissal types and the fall of wickets."""
    data = Dataset(spark, data_dir)
    return scorecards.batting_scorecards(data.deliveries, data.dismissals)


def bowling_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each innings' bowling scorecard, with overs, maidens, runs and wickets."""
    data = Dataset(spark, data_dir)
    return scorecards.bowling_scorecards(data.deliveries, data.dismissals)


def over_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, wickets, cumulative score, run rate and runs needed per innings and over."""
    data = Dataset(spark, data_dir)
    return scorecards.over_by_over(data.deliveries, data.dismissals, data.innings)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each innings into batting partnerships."""
    return scorecards.partnerships(Dataset(spark, data_dir).deliveries)


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balls faced to reach each fifty and hundred, ranked fastest first."""
    return scorecards.batting_milestones(Dataset(spark, data_dir).deliveries)


def wickets_in_a_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hat-tricks and other wicket streaks on a bowler's consecutive deliveries."""
    data = Dataset(spark, data_dir)
    return scorecards.find_wicket_streaks(data.deliveries, data.dismissals)


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progression of the record team total, overall and per venue."""
    data = Dataset(spark, data_dir)
    return histories.record_progression(data.innings, data.matches)


def batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's innings with cumulative career runs and rolling ten-innings form."""
    data = Dataset(spark, data_dir)
    return histories.batting_form(data.deliveries, data.matches)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning and losing streaks."""
    return histories.team_streaks(Dataset(spark, data_dir).matches)


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's franchise history, with one row and date range per spell."""
    data = Dataset(spark, data_dir)
    return histories.player_team_spells(data.appearances, data.matches)


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics against every bowler they have faced."""
    data = Dataset(spark, data_dir)
    return breakdowns.batter_vs_bowler(data.deliveries, data.dismissals)


def batting_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics by opponent, venue, innings, phase and match result."""
    data = Dataset(spark, data_dir)
    return breakdowns.batting_splits(data.deliveries, data.matches)


def powerplay_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's economy and wickets inside and outside the powerplay."""
    data = Dataset(spark, data_dir)
    return bowling.powerplay_bowling(data.deliveries, data.dismissals, data.innings)


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring over every combination of season, team, venue and phase."""
    data = Dataset(spark, data_dir)
    return breakdowns.scoring_cube(data.deliveries, data.matches)


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of batters and batter-bowler pairs, per season and overall."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_distinct_matchups(data.deliveries, data.matches)


def approx_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, par and high first-innings scores after each over at each venue."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_par_scores(data.deliveries, data.matches)
