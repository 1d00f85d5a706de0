"""Update a leaderboard incrementally, without re-ranking all rows.

A reserve is a top-N buffer that extends well past the published cutoff and stores each row's sort
key in ``standing``. Its last row is a boundary marker (``is_bound``): no row outside the reserve
ranks higher than it. A reserve without a boundary row is complete.

A changed row that ranks above the boundary therefore gets its exact position, and removing a row
moves up those below it. A full re-rank is needed only when the boundary enters the leaderboard.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def opened(leaderboard: DataFrame, depth: int) -> DataFrame:
    """Initialize a reserve from a top-``depth`` leaderboard that includes ``standing``."""
    return leaderboard.withColumn("is_bound", F.col("position") == depth)


def updated(unchanged: DataFrame, candidates: DataFrame, depth: int) -> DataFrame:
    """Merge the top ``depth`` changed rows with a reserve's boundary row and unchanged entries."""
    rank_window = Window.orderBy("standing", "is_bound")
    preceding_bounds = F.count_if("is_bound").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        unchanged.unionByName(candidates.withColumn("is_bound", F.lit(False)))
        .orderBy("standing", "is_bound")
        .limit(depth)
        .withColumn(
            "position",
            F.when(
                preceding_bounds == 0, F.row_number().over(rank_window).cast("long")
            ),
        )
        .where("position IS NOT NULL")
        .withColumn("is_bound", F.col("is_bound") | (F.col("position") == depth))
    )


def is_depleted(reserve: DataFrame, size: int) -> bool:
    """Return whether too few entries remain above the boundary to fill a ``size``-row leaderboard."""
    return not reserve.where(F.col("is_bound") & (F.col("position") <= size)).isEmpty()


def board(reserve: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` rows for publishing. The reserve must not be depleted."""
    return reserve.where(F.col("position") <= size).drop("standing", "is_bound")
