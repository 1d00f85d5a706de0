"""Predict the player-of-the-match award from each player's match performance."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.rules import BALL_KEY
from creaseline.models import training
from creaseline.operators.batting import batter_scores

_MEASURES = ("runs", "balls", "conceded", "bowled", "wickets", "fielded")
# Heuristic impact in runs. It only needs to identify top performers; the model learns the weights.
_IMPACT_EXPR = "runs + 20 * wickets + 5 * fielded"
_FEATURES = (
    *_MEASURES,
    "int(won)",
    "int(won) * runs",
    "int(won) * wickets",
    "impact - best_impact",
    "int(impact = best_impact)",
    "int(won AND impact = best_winning_impact)",
    "if(won, impact - best_winning_impact, 0)",
)


def _aggregate_performances(
    deliveries: DataFrame, dismissals: DataFrame, fielding_events: DataFrame
) -> DataFrame:
    """Aggregate per-match statistics for every player who batted or bowled."""
    batting = batter_scores(deliveries, F.expr("batting_team AS team"))
    bowling = (
        rules.exclude_super_overs(deliveries)
        .groupBy(
            "match_id", F.expr("bowler_id AS player_id"), F.expr("bowling_team AS team")
        )
        .agg(
            F.sum(rules.bowler_runs()).alias("conceded"),
            F.count_if(rules.is_legal_ball()).alias("bowled"),
        )
    )
    wickets = (
        rules.exclude_super_overs(dismissals)
        .selectExpr(*BALL_KEY, "bowler_id AS player_id", "1L AS wickets")
        .distinct()
    )
    fielding = (
        rules.exclude_super_overs(fielding_events)
        .groupBy("match_id", F.expr("fielder_id AS player_id"))
        .agg(F.count("*").alias("fielded"))
    )
    stat_dfs = [batting, bowling, wickets, fielding]
    # Repartition by match_id once so the downstream join and windows reuse the partitioning.
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stat_dfs)
        .repartition("match_id")
        .groupBy("match_id", "player_id")
        .agg(
            F.max("team").alias("team"),
            F.expr("count(runs) > 0 AS batted"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _MEASURES),
        )
        .where("team IS NOT NULL")
    )


def player_of_match(
    deliveries: DataFrame,
    dismissals: DataFrame,
    fielding_events: DataFrame,
    matches: DataFrame,
    learn_before: str = training.TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict the award winner for matches on or after the cutoff, or with no recorded award.

    Falls back to the top scorer if there are no awards before ``learn_before`` to train on.
    """
    match_window = Window.partitionBy("match_id")
    candidates = (
        _aggregate_performances(deliveries, dismissals, fielding_events)
        .join(matches.withColumn("victor", rules.victor()), "match_id")
        .selectExpr(
            "match_id",
            "match_date",
            "player_of_match",
            "player_id",
            "batted",
            *_MEASURES,
            "team <=> victor AS won",
            f"{_IMPACT_EXPR} AS impact",
        )
        .withColumns(
            {
                "best_impact": F.max("impact").over(match_window),
                "best_winning_impact": F.max(F.expr("if(won, impact, NULL)")).over(
                    match_window
                ),
            }
        )
    )
    label = "player_id = player_of_match"
    split = training.split_by_date(
        candidates, label, _FEATURES, learn_before, score_unlabelled=True
    )
    fallback_score = F.expr("if(batted, runs, double('-inf'))")
    return (
        training.predict_probability(split, "merit", untrained=fallback_score)
        .groupBy("match_id", "player_of_match")
        .agg(F.expr("min_by(player_id, (-merit, player_id)) AS predicted_id"))
    )
