"""Player ratings adjusted for opposition strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.rules import BALL_KEY
from creaseline.models import linear_system
from creaseline.runtime.scratch import materialize

# Regularisation: each player gets a prior of this many balls at exactly average performance.
PRIOR_BALLS = 100
# Maximum absolute error of a player effect, in runs per ball.
EFFECT_TOLERANCE = 2e-5

DAMPING = 0.85
# Maximum relative error of a PageRank score.
SCORE_TOLERANCE = 8e-4


def adjusted_ratings(
    deliveries: DataFrame, prior_balls: float = PRIOR_BALLS
) -> DataFrame:
    """Estimate each batter's and bowler's runs per 100 balls against average opposition.

    Fits a ridge regression of the runs off each ball on one effect per batter and one per bowler.
    The normal equations need only the ball and run totals of each batter-bowler pair. The diagonal
    exceeds the rest of each row by ``prior_balls``, so the residual gives an error bound.

    Batters are initialised to their effect against average bowling, so only bowlers have a non-zero
    initial residual. Players get numeric node IDs because every solver step shuffles their keys.
    """
    matchups = (
        rules.exclude_super_overs(deliveries)
        .where(rules.is_faced())
        .groupBy("batter_id", "bowler_id")
        .agg(F.count("*").alias("balls"), F.sum("runs_batter").alias("runs"))
    )
    matchups = materialize(matchups, "matchups")
    mean_rate = matchups.selectExpr("sum(runs) / sum(balls)").first()[0] or 0.0
    players = (
        matchups.selectExpr(
            "stack(2, batter_id, 'batter', bowler_id, 'bowler') AS (player_id, role)",
            "balls",
            "runs",
        )
        .where("player_id IS NOT NULL")
        .groupBy("player_id", "role")
        .agg(*(F.sum(name).alias(name) for name in ("balls", "runs")))
        .withColumn("diagonal", F.col("balls") + prior_balls)
        .withColumn("surplus", F.col("runs") - F.col("balls") * mean_rate)
        .withColumn("start", F.expr("if(role = 'batter', surplus / diagonal, 0)"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    players = materialize(players, "rated")
    batters, bowlers = (
        players.where(F.col("role") == role).selectExpr(
            f"player_id AS {role}_id", f"node AS {role}", f"start AS {role}_start"
        )
        for role in ("batter", "bowler")
    )
    edges = matchups.join(batters, "batter_id").join(bowlers, "bowler_id")
    edges = materialize(
        edges.select("batter", "bowler", "balls", "batter_start"), "meetings"
    )
    explained_runs = edges.groupBy(F.col("bowler").alias("node")).agg(
        F.expr("sum(balls * batter_start) AS explained")
    )
    nodes = players.join(explained_runs, "node", "left").selectExpr(
        "node",
        "diagonal",
        "if(role = 'batter', 0, surplus - zeroifnull(explained)) AS constant",
    )
    effects = linear_system.solve(
        nodes=materialize(nodes, "equations"),
        links=edges.selectExpr(
            "stack(2, batter, bowler, bowler, batter) AS (source, target)",
            "-balls AS weight",
        ),
        tolerance=EFFECT_TOLERANCE * prior_balls,
        two_sided=True,
    )
    adjusted_rate = (F.col("start") + F.col("value") + mean_rate) * 100
    player_effects = players.join(effects, "node")
    return player_effects.select(
        "player_id", "role", "balls", adjusted_rate.alias("adjusted_rate")
    )


def dismissal_rank(dismissals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over edges from dismissed players to credited bowlers, scaled to mean 1.

    Redistributing the score of dangling nodes (players who were never dismissed) multiplies all
    scores by the same factor, so the system is solved without that term and then normalised.
    """
    edges = (
        rules.exclude_super_overs(dismissals)
        .where("player_out_id != bowler_id")
        .groupBy(F.expr("player_out_id AS source"), F.expr("bowler_id AS target"))
        .agg(F.count_distinct(*BALL_KEY).alias("times"))
    )
    edges = materialize(edges, "dismissal-links")
    players = (
        edges.selectExpr(
            "stack(2, target, times, 0L, source, 0L, times) AS (node, taken, given)"
        )
        .groupBy("node")
        .agg(F.sum("taken").alias("wickets"), F.sum("given").alias("times_out"))
        .withColumn("diagonal", F.expr("greatest(times_out, 1)"))
    )
    # Solve for score divided by out-degree, which is the contribution of each outgoing edge.
    contributions = linear_system.solve(
        nodes=players.withColumn("constant", F.lit(1.0)),
        links=edges.withColumn("weight", F.col("times") * damping),
        tolerance=SCORE_TOLERANCE / 2,
    )
    scores = players.join(contributions, "node").selectExpr(
        "node AS player_id", "wickets", "times_out", "value * diagonal AS score"
    )
    mean_score = scores.agg(F.avg("score")).first()[0] or 1.0
    return scores.withColumn("score", F.col("score") / mean_score)
