"""Exact top-k selection by score without a full sort.

A quantile sketch estimates a narrow score bracket around the cutoff. Exact counts of the rows
outside the bracket verify that it contains the cutoff; if not, it is widened. Rows above it are
selected and rows below it are not, so only the rows inside need sorting.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.ordering import add_global_rank

# The sketch's relative error and the initial bracket margin, both as fractions of the row count.
SKETCH_ERROR = 1e-4
WIDENING = 4


class ScoreBracket(NamedTuple):
    """A closed score interval containing the cutoff, and the exact number of rows above it."""

    low: float
    high: float
    above: int


def _candidate_margins(margin: float) -> list[float]:
    return [margin, *_candidate_margins(margin * WIDENING)] if margin < 1 else []


def _proposals(
    rows: DataFrame, quantile: float, error: float
) -> list[tuple[float, float]]:
    """Return widening candidate brackets from one sketch. The last is the exact score range."""
    margins = _candidate_margins(error)
    quantiles = [
        min(max(quantile + sign * margin, 0.0), 1.0)
        for margin in margins
        for sign in (-1, 1)
    ]
    approx_bounds = F.percentile_approx("score", quantiles, round(1 / error))
    bounds, min_score, max_score = rows.agg(
        approx_bounds, F.min("score"), F.max("score")
    ).first()
    return list(
        dict.fromkeys([*zip(bounds[::2], bounds[1::2]), (min_score, max_score)])
    )


def find_cutoff_bracket(
    rows: DataFrame, k: int, total: int, error: float = SKETCH_ERROR
) -> ScoreBracket:
    """Return the narrowest candidate containing the ``k``-th highest ``score`` of ``total`` rows."""
    score = F.col("score")
    for low, high in _proposals(rows, 1 - (k - 0.5) / total, error):
        num_above, num_below = rows.agg(
            F.count_if(score > high), F.count_if(score < low)
        ).first()
        if num_above < k <= total - num_below:
            return ScoreBracket(low, high, num_above)
    raise ValueError(f"There is no place {k} among {total} rows.")


def flag_top_k(
    rows: DataFrame, k: int, ties: Sequence[str], error: float = SKETCH_ERROR
) -> DataFrame:
    """Add a ``chosen`` flag for the top ``k`` rows by ``score``, with ``ties`` as ascending tie-breakers.

    ``rows`` is scanned several times, so it should be materialized. Scores must not be null.
    """
    total = rows.count()
    if not 0 < k < total:
        return rows.withColumn("chosen", F.lit(k > 0))
    bracket = find_cutoff_bracket(rows, k, total, error)
    in_bracket = F.col("score").between(bracket.low, bracket.high)
    inside_df = add_global_rank(rows.where(in_bracket), [F.desc("score"), *ties])
    inside_df = inside_df.withColumn("chosen", F.col("rank") <= k - bracket.above).drop(
        "rank"
    )
    outside_df = rows.where(~in_bracket).withColumn(
        "chosen", F.col("score") > bracket.high
    )
    return outside_df.unionByName(inside_df)
