"""Queries for career, season, team and venue statistics and the leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import batting, bowling, careers, leaderboards, results
from creaseline.sources.dataset import Dataset


def appearances_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that each player was selected for."""
    return careers.appearances_career(Dataset(spark, data_dir).appearances)


def batting_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's runs, balls, boundaries and dismissal status per regular innings."""
    data = Dataset(spark, data_dir)
    return batting.batting_innings(data.deliveries, data.dismissals, data.matches)


def batting_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career batting statistics."""
    return batting.batting_career(
        batting_innings(spark, data_dir),
        Dataset(spark, data_dir).players,
        appearances_career(spark, data_dir),
    )


def batting_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's batting statistics per season."""
    players_df = Dataset(spark, data_dir).players
    return batting.batting_by_season(batting_innings(spark, data_dir), players_df)


def bowling_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's figures per regular innings."""
    data = Dataset(spark, data_dir)
    return bowling.bowling_innings(data.deliveries, data.dismissals, data.matches)


def bowling_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career bowling statistics."""
    return bowling.bowling_career(
        bowling_innings(spark, data_dir),
        Dataset(spark, data_dir).players,
        appearances_career(spark, data_dir),
    )


def bowling_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's bowling statistics per season."""
    players_df = Dataset(spark, data_dir).players
    return bowling.bowling_by_season(bowling_innings(spark, data_dir), players_df)


def fielding_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career catches, stumpings and run-outs."""
    data = Dataset(spark, data_dir)
    return careers.fielding_career(data.fielding_events, data.players)


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career summary row per player: squads, batting, bowling, catches and awards."""
    data = Dataset(spark, data_dir)
    return careers.player_profiles(
        data.players,
        data.appearances,
        careers.summarize_careers(data.deliveries, data.dismissals, data.matches),
        data.fielding_events,
        data.matches,
    )


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's all-time results and win percentage."""
    data = Dataset(spark, data_dir)
    return results.team_records(data.matches, data.teams)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's results against every opponent it has played."""
    data = Dataset(spark, data_dir)
    return results.head_to_head(data.matches, data.teams)


def venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's match count, mean first-innings score and highest total."""
    data = Dataset(spark, data_dir)
    return results.venue_stats(data.matches, data.innings, data.venues)


def venue_toss_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's match win rate at each venue."""
    return results.venue_toss_effect(Dataset(spark, data_dir).matches)


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table for each competition and season."""
    data = Dataset(spark, data_dir)
    return results.points_table(data.matches, data.innings)


def lb_most_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by career runs."""
    return leaderboards.most_runs(batting_career(spark, data_dir))


def lb_most_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by career wickets."""
    return leaderboards.most_wickets(bowling_career(spark, data_dir))


def lb_highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest individual scores in an innings."""
    data = Dataset(spark, data_dir)
    return leaderboards.highest_scores(
        batting_innings(spark, data_dir), data.players, data.matches
    )


def lb_best_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 best bowling figures in an innings."""
    data = Dataset(spark, data_dir)
    return leaderboards.best_bowling(
        bowling_innings(spark, data_dir), data.players, data.matches
    )


def lb_highest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest team totals."""
    data = Dataset(spark, data_dir)
    return leaderboards.highest_totals(data.innings, data.matches, data.teams)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three run scorers and wicket takers for each competition and season."""
    data = Dataset(spark, data_dir)
    return leaderboards.season_leaders(
        data.deliveries, data.dismissals, data.matches, data.players
    )
