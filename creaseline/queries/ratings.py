"""Queries that run rating, graph and predictive models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import (
    awards,
    bradley_terry,
    elo,
    forecasts,
    player_ratings,
    styles,
    teammates,
)
from creaseline.sources.dataset import Dataset


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each franchise's opponent-adjusted strength with a Bradley-Terry model."""
    data = Dataset(spark, data_dir)
    return bradley_terry.team_strength(data.matches, data.teams)


def competition_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current and peak Elo rating in each competition."""
    return elo.competition_elo(Dataset(spark, data_dir).matches)


def adjusted_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's and bowler's runs per 100 balls against average opposition."""
    return player_ratings.adjusted_ratings(Dataset(spark, data_dir).deliveries)


def dismissal_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player in the graph linking dismissed batters to their bowlers."""
    return player_ratings.dismissal_rank(Dataset(spark, data_dir).dismissals)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the teammate graph."""
    return teammates.find_teammate_groups(Dataset(spark, data_dir).appearances)


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each established batter's five nearest neighbours by scoring profile."""
    return styles.find_similar_batters(
        styles.build_scoring_profiles(Dataset(spark, data_dir).deliveries)
    )


def batter_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the established batters into six scoring styles."""
    return styles.cluster_batter_styles(
        styles.build_scoring_profiles(Dataset(spark, data_dir).deliveries)
    )


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict chase win probability after each over from 2020 on, training on earlier chases."""
    data = Dataset(spark, data_dir)
    return forecasts.chase_win_probability(
        data.deliveries, data.dismissals, data.innings, data.matches
    )


def projected_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict first-innings totals after ten overs from 2020 on, training on earlier innings."""
    data = Dataset(spark, data_dir)
    return forecasts.projected_total(
        data.deliveries, data.dismissals, data.innings, data.matches
    )


def player_of_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the player of the match from 2020 on, training on earlier awards."""
    data = Dataset(spark, data_dir)
    return awards.player_of_match(
        data.deliveries, data.dismissals, data.fielding_events, data.matches
    )
