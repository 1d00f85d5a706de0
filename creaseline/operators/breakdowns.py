"""Scoring breakdowns by opponent, venue, phase and other dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.ratios import per_hundred, per_over
from creaseline.functions.rules import BALL_KEY, INNINGS_KEY
from creaseline.operators.batting import batter_scores
from creaseline.runtime.sizing import estimate_num_partitions

# Target number of deliveries per task when expanding scores into the five splits.
BALLS_PER_TASK = 500_000

ALL_VALUES = "*"
# The bit each cube dimension sets in the ``rolled_up`` grouping ID when it is rolled up.
CUBE_BITS = {"season": 8, "batting_team": 4, "venue_id": 2, "phase": 1}

_SPLITS = """stack(5,
    'opponent', bowling_team,
    'venue', venue_id,
    'innings', string(innings_no),
    'phase', phase,
    'result', CASE WHEN victor IS NULL THEN 'undecided'
                   WHEN victor = batting_team THEN 'won' ELSE 'lost' END
) AS (split, split_value)"""


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def batter_vs_bowler(deliveries: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Return head-to-head statistics for each batter-bowler pair."""
    dismissal_counts = (
        rules.exclude_super_overs(dismissals)
        .groupBy(F.expr("player_out_id AS batter_id"), "bowler_id")
        .agg(F.count_distinct(*BALL_KEY).alias("dismissals"))
    )
    return (
        rules.exclude_super_overs(deliveries)
        .groupBy("batter_id", "bowler_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.sum("runs_batter").alias("runs"),
            F.count_if(rules.is_faced()).alias("balls"),
            F.count_if(rules.is_four() | rules.is_six()).alias("boundaries"),
        )
        .join(dismissal_counts, ["batter_id", "bowler_id"], "left")
        .fillna(0, ["dismissals"])
        .withColumn("strike_rate", per_hundred("runs", "balls"))
    )


def batting_splits(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate each batter's statistics by opponent, venue, innings, phase and result.

    Repartitioning by match serves both the join and the per-innings aggregation, so the 5x row
    expansion is aggregated before the next shuffle. The expanded rows are held in memory, so the
    partition count scales with the number of deliveries.
    """
    split_keys = ["player_id", "split", "split_value"]
    return (
        batter_scores(
            deliveries, "batting_team", "bowling_team", rules.phase().alias("phase")
        )
        .repartition(estimate_num_partitions(deliveries, BALLS_PER_TASK), "match_id")
        .join(
            matches.select("match_id", "venue_id", rules.victor().alias("victor")),
            "match_id",
        )
        .selectExpr(*INNINGS_KEY, "player_id", "runs", "balls", _SPLITS)
        .groupBy(*INNINGS_KEY, *split_keys)
        .agg(*_sum_columns("runs", "balls"))
        .groupBy(*split_keys)
        .agg(F.count("*").alias("innings"), *_sum_columns("runs", "balls"))
        .withColumn("strike_rate", per_hundred("runs", "balls"))
    )


def _expand_grouping_sets(
    df: DataFrame, dimension_bits: Mapping[str, int]
) -> DataFrame:
    """Replicate each row once per grouping set (subset) of the given dimensions."""
    for dimension, bit in dimension_bits.items():
        df = df.selectExpr(
            f"* EXCEPT ({dimension}, rolled_up)",
            f"""stack(2, {dimension}, rolled_up, '{ALL_VALUES}', rolled_up + {bit})
                AS ({dimension}, rolled_up)""",
        )
    return df


def scoring_cube(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate scoring over all 16 grouping sets of season, batting team, venue and phase.

    Team and phase are rolled up within each match first. A match has one season and one venue,
    so match counts are additive after that step and no distinct count is needed.
    """
    metric_cols = ("runs", "legal_balls", "fours", "sixes")
    within_match_bits = {name: CUBE_BITS[name] for name in ("batting_team", "phase")}
    cross_match_bits = {name: CUBE_BITS[name] for name in ("season", "venue_id")}
    phase_totals = (
        rules.exclude_super_overs(deliveries)
        .groupBy("match_id", "batting_team", rules.phase().alias("phase"))
        .agg(
            F.sum("runs_total").alias("runs"),
            F.count_if(rules.is_legal_ball()).alias("legal_balls"),
            F.count_if(rules.is_four()).alias("fours"),
            F.count_if(rules.is_six()).alias("sixes"),
        )
        .repartition("match_id")
        .join(
            matches.selectExpr("match_id", "season", "venue_id", "0L AS rolled_up"),
            "match_id",
        )
    )
    match_totals = (
        _expand_grouping_sets(phase_totals, within_match_bits)
        .groupBy("match_id", "rolled_up", *CUBE_BITS)
        .agg(*_sum_columns(*metric_cols))
    )
    return (
        _expand_grouping_sets(match_totals, cross_match_bits)
        .groupBy("rolled_up", *CUBE_BITS)
        .agg(F.count("*").alias("matches"), *_sum_columns(*metric_cols))
        .withColumn("run_rate", per_over("runs", "legal_balls"))
    )
