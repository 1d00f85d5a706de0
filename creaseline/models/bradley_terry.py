"""Bradley-Terry model: a team of strength s beats one of strength t with probability s / (s + t).

As a prior, each franchise gets one win and one loss against a virtual team of strength 1, which
keeps an unbeaten team's strength finite. In log space this is a logistic regression with one
sparse, weighted example per team pair and outcome, which Spark fits on the executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.errors import ConvergenceError
from creaseline.operators.results import head_to_head
from creaseline.runtime.scratch import materialize

MAX_ITERATIONS = 2_000
CENTERING_ITERATIONS = 20


def _build_training_examples(
    matchups: DataFrame, team_index: DataFrame, num_teams: int
) -> DataFrame:
    """Build weighted examples with feature +1 for the team and -1 for any non-virtual opponent."""
    observed = (
        matchups.join(
            team_index.selectExpr("franchise_id AS team_id", "slot"), "team_id"
        )
        .join(
            team_index.selectExpr("franchise_id AS opponent_id", "slot AS theirs"),
            "opponent_id",
        )
        .where("slot < theirs")
        .selectExpr(
            "array(slot, theirs) AS indices", "array(1D, -1D) AS values", "won", "lost"
        )
    )
    prior = team_index.selectExpr("array(slot)", "array(1D)", "1L", "1L")
    # Spark SQL has no sparse vector constructor, so parse the vector from its JSON representation.
    vector_json = F.expr(
        f"to_json(struct((0 AS type, {num_teams} AS size, indices, values) AS vector))"
    )
    features = F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ]
    outcomes = F.expr("stack(2, 1D, won, 0D, lost) AS (label, weight)")
    return (
        observed.union(prior)
        .select(features.alias("features"), outcomes)
        .where("weight > 0")
    )


def _center_ratings(ratings: np.ndarray) -> np.ndarray:
    """Shift all ratings so that the mean win probability against the virtual team is 0.5.

    Only the prior matches determine the common offset, and against billions of observed matches
    they carry too little weight for the optimiser to converge on it.
    """
    for _ in range(CENTERING_ITERATIONS):
        win_probs = 1 / (1 + np.exp(-ratings))
        ratings = (
            ratings - (win_probs - 0.5).sum() / (win_probs * (1 - win_probs)).sum()
        )
    return ratings


def _fit_strengths(examples: DataFrame) -> np.ndarray:
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        regParam=0.0,
        tol=0.0,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"Team strengths did not settle in {MAX_ITERATIONS} steps."
        )
    return np.exp(_center_ratings(model.coefficients.toArray()))


def team_strength(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate each franchise's strength from its decided matches against other known franchises.

    The model needs only the win and loss counts of each team pair, so these are aggregated first.
    """
    matchups = head_to_head(matches, teams).where(
        "team_id != opponent_id AND won + lost > 0"
    )
    matchups = materialize(
        matchups.select("team_id", "opponent_id", "won", "lost"), "rivalries"
    )
    team_index = (
        matchups.groupBy(F.col("team_id").alias("franchise_id"))
        .agg(F.expr("sum(won + lost) AS matches"), F.sum("won").alias("won"))
        .withColumn("slot", F.row_number().over(Window.orderBy("franchise_id")) - 1)
    )
    team_index = materialize(team_index, "sides")
    num_teams = team_index.count()
    strengths = (
        _fit_strengths(_build_training_examples(matchups, team_index, num_teams))
        if num_teams
        else np.empty(0)
    )
    strength_table = pa.table({"slot": np.arange(num_teams), "strength": strengths})
    return team_index.join(
        matches.sparkSession.createDataFrame(strength_table), "slot"
    ).drop("slot")
