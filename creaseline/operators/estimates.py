"""Approximate aggregates using mergeable sketches, which stay small regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.operators.breakdowns import ALL_VALUES

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_distinct_matchups(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the number of distinct batters and batter-bowler pairs, per season and overall.

    The overall estimates come from the union of the per-season HyperLogLog sketches.
    """
    matchup_hash = F.xxhash64("batter_id", "bowler_id")
    season_sketches = (
        rules.exclude_super_overs(deliveries)
        .groupBy(
            "match_id",
            F.xxhash64("batter_id").alias("batter"),
            matchup_hash.alias("matchup"),
        )
        .agg(F.count("*").alias("deliveries"))
        .join(matches.select("match_id", "season"), "match_id")
        .groupBy("season")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_agg("batter", HLL_LG_CONFIG_K).alias("batters"),
            F.hll_sketch_agg("matchup", HLL_LG_CONFIG_K).alias("matchups"),
        )
    )
    overall_sketches = season_sketches.agg(
        F.lit(ALL_VALUES).alias("season"),
        F.zeroifnull(F.sum("deliveries")).alias("deliveries"),
        F.hll_union_agg("batters").alias("batters"),
        F.hll_union_agg("matchups").alias("matchups"),
    )
    return (
        season_sketches.selectExpr("'season' AS scope", "*")
        .unionByName(overall_sketches.selectExpr("'all' AS scope", "*"))
        .withColumns(
            {name: F.hll_sketch_estimate(name) for name in ("batters", "matchups")}
        )
    )


def estimate_par_scores(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate low, par and high (p10, p50, p90) first-innings scores by venue and over."""
    cumulative_window = Window.partitionBy("match_id").orderBy("over_no")
    return (
        rules.exclude_super_overs(deliveries)
        .where("innings_no = 1")
        .groupBy("match_id", "over_no")
        .agg(F.sum("runs_total").alias("runs"))
        .withColumn("score", F.sum("runs").over(cumulative_window))
        .join(matches.select("match_id", "venue_id"), "match_id")
        .groupBy("venue_id", "over_no")
        .agg(
            F.count("*").alias("innings"),
            F.percentile_approx("score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr(
            "venue_id",
            "over_no",
            "innings",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
        )
    )
