"""Snapshot the positions on the five leaderboards and diff them against an earlier snapshot."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.leaderboards import LEADERBOARD_SIZE

_CAREER_KEY_EXPRS = ("string(NULL) AS match_id", "bigint(NULL) AS innings_no")
_INNINGS_KEY_EXPRS = ("standing.match_id", "standing.innings_no")
# Leaderboard name -> (holder id column, figure column, innings key expressions).
_LEADERBOARD_SPECS = {
    "lb_most_runs": ("player_id", "runs", _CAREER_KEY_EXPRS),
    "lb_most_wickets": ("player_id", "wickets", _CAREER_KEY_EXPRS),
    "lb_highest_scores": ("player_id", "score", _INNINGS_KEY_EXPRS),
    "lb_best_bowling": ("player_id", "figures", _INNINGS_KEY_EXPRS),
    "lb_highest_totals": ("standing.batting_team", "total_runs", _INNINGS_KEY_EXPRS),
}
_ENTRY_KEY = ("board", "holder_id", "match_id", "innings_no")


def places(
    leaderboards: Mapping[str, DataFrame], size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Union the leaderboards into ``board, position, holder_id, figure, match_id, innings_no``.

    The innings-level leaderboards must include the ``standing`` column.
    """
    normalized = [
        leaderboards[board_name].selectExpr(
            f"'{board_name}' AS board",
            "position",
            f"{holder_col} AS holder_id",
            f"string({figure_col}) AS figure",
            *key_exprs,
        )
        for board_name, (
            holder_col,
            figure_col,
            key_exprs,
        ) in _LEADERBOARD_SPECS.items()
    ]
    return reduce(DataFrame.union, normalized).where(F.col("position") <= size)


def diff_leaderboards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the career and innings entries that differ between two ``places`` snapshots.

    ``movement`` is 'entered', 'left', 'rose', 'fell', or 'restated' if only the figure changed.
    Each row has the position and figure before and after, null where the entry was absent. Rows
    with a duplicate key, such as a batter stored for both teams, are paired in position order.
    """
    combined = before.selectExpr("*", "'before' AS side").union(
        after.selectExpr("*", "'after'")
    )
    occurrence = F.row_number().over(
        Window.partitionBy(*_ENTRY_KEY, "side").orderBy("position")
    )
    pivot_exprs = [
        F.expr(f"max(if(side = '{side}', {name}, NULL)) AS {name}_{side}")
        for name in ("position", "figure")
        for side in ("before", "after")
    ]
    movement_expr = """CASE
        WHEN position_before IS NULL THEN 'entered' WHEN position_after IS NULL THEN 'left'
        WHEN position_after < position_before THEN 'rose'
        WHEN position_after > position_before THEN 'fell'
        WHEN figure_after != figure_before THEN 'restated' END"""
    return (
        combined.withColumn("copy", occurrence)
        .groupBy(*_ENTRY_KEY, "copy")
        .agg(*pivot_exprs)
        .withColumn("movement", F.expr(movement_expr))
        .where("movement IS NOT NULL")
        .drop("copy")
    )
