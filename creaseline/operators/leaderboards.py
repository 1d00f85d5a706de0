"""All-time leaderboards and season leaders for each competition.

Every leaderboard has a total ordering, so ties break deterministically, including at the cutoff.
Each task keeps only its local top N, and row numbers are assigned after the limit. Pass
``standing`` in ``also`` to include each row's sort key, a struct that sorts in leaderboard order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.labels import format_batting_score, format_bowling_figures
from creaseline.functions.rules import INNINGS_KEY
from creaseline.operators.batting import batter_scores
from creaseline.operators.careers import with_display_name
from creaseline.operators.results import with_franchise_name
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_ids_if_small, is_small

LEADERBOARD_SIZE = 100

_HOLDER_COLUMNS = ("position", "player_id", "display_name")
_MATCH_DATE_COLUMNS = ("season", "match_date")


def _rank_top_n(df: DataFrame, order_by: list[str], size: int) -> DataFrame:
    """Rank the top ``size`` rows by the first sort column descending, then the rest ascending."""
    metric, *tiebreakers = order_by
    sort_keys = [F.desc(metric), *tiebreakers]
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    standing = F.struct(F.negative(metric).alias("shortfall"), *tiebreakers)
    return (
        df.orderBy(*sort_keys)
        .limit(size)
        .withColumns({"position": position, "standing": standing})
    )


def _rank_top_innings(
    innings: DataFrame, players: DataFrame, order_by: list[str], size: int
) -> DataFrame:
    """Rank registered players' top innings and add names, without shuffling all rows by player.

    If the register is too large to broadcast, anti-join on the few unregistered ids instead.
    """
    if is_small(players):
        return _rank_top_n(
            with_display_name(innings, F.broadcast(players)), order_by, size
        )
    unregistered_ids = (
        innings.select("player_id").distinct().join(players, "player_id", "left_anti")
    )
    unregistered_ids = broadcast_ids_if_small(
        materialize(unregistered_ids, "unregistered")
    )
    leaderboard = _rank_top_n(
        innings.join(unregistered_ids, "player_id", "left_anti"), order_by, size
    )
    return with_display_name(leaderboard, players)


def _with_match_date(
    leaderboard: DataFrame, matches: DataFrame, size: int
) -> DataFrame:
    """Join match dates to the top N rows. The extra limit drops nothing but avoids a sort shuffle."""
    with_dates = leaderboard.join(matches.select("match_id", "match_date"), "match_id")
    return with_dates.orderBy("position").limit(size)


def most_runs(
    batting_career: DataFrame, size: int = LEADERBOARD_SIZE, also: Sequence[str] = ()
) -> DataFrame:
    """Return the leading career run scorers."""
    stat_columns = (
        "matches",
        "innings",
        "runs",
        "average",
        "strike_rate",
        "hundreds",
        "fifties",
    )
    return _rank_top_n(batting_career, ["runs", "player_id"], size).select(
        *_HOLDER_COLUMNS, *stat_columns, *also
    )


def most_wickets(
    bowling_career: DataFrame, size: int = LEADERBOARD_SIZE, also: Sequence[str] = ()
) -> DataFrame:
    """Return the leading career wicket takers."""
    best_figures = format_bowling_figures("best_wickets", "best_runs").alias(
        "best_figures"
    )
    return _rank_top_n(bowling_career, ["wickets", "player_id"], size).select(
        *_HOLDER_COLUMNS,
        "matches",
        "innings",
        "wickets",
        "average",
        "economy",
        best_figures,
        *also,
    )


def highest_scores(
    batting_innings: DataFrame,
    players: DataFrame,
    matches: DataFrame,
    size: int = LEADERBOARD_SIZE,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the highest individual scores, breaking ties by fewest balls faced."""
    order_by = ["runs", "balls", *INNINGS_KEY, "player_id", "team"]
    leaderboard = _rank_top_innings(batting_innings, players, order_by, size)
    score = format_batting_score("runs", "is_out").alias("score")
    return _with_match_date(leaderboard, matches, size).select(
        *_HOLDER_COLUMNS, score, "balls", "fours", "sixes", *_MATCH_DATE_COLUMNS, *also
    )


def best_bowling(
    bowling_innings: DataFrame,
    players: DataFrame,
    matches: DataFrame,
    size: int = LEADERBOARD_SIZE,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the best innings figures by most wickets (at least one), then fewest runs."""
    order_by = ["wickets", "runs", *INNINGS_KEY, "player_id"]
    leaderboard = _rank_top_innings(
        bowling_innings.where("wickets > 0"), players, order_by, size
    )
    return _with_match_date(leaderboard, matches, size).select(
        *_HOLDER_COLUMNS,
        format_bowling_figures("wickets", "runs").alias("figures"),
        F.col("legal_balls").alias("balls"),
        *_MATCH_DATE_COLUMNS,
        *also,
    )


def highest_totals(
    innings: DataFrame,
    matches: DataFrame,
    teams: DataFrame,
    size: int = LEADERBOARD_SIZE,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the highest team totals, using the current names of both franchises."""
    totals = rules.exclude_super_overs(innings).join(
        matches.select("match_id", *_MATCH_DATE_COLUMNS), "match_id"
    )
    totals = with_franchise_name(totals, teams, "batting_team", "team")
    totals = with_franchise_name(totals, teams, "bowling_team", "opponent")
    leaderboard = _rank_top_n(
        totals, ["total_runs", *INNINGS_KEY, "batting_team"], size
    )
    score_exprs = ("total_runs", "wickets", "legal_balls AS balls")
    return leaderboard.selectExpr(
        "position", "team", *score_exprs, "opponent", *_MATCH_DATE_COLUMNS, *also
    )


def season_leaders(
    deliveries: DataFrame,
    dismissals: DataFrame,
    matches: DataFrame,
    players: DataFrame,
    max_rank: int = 3,
) -> DataFrame:
    """Return the top run scorers and wicket takers per competition and season. Ties share a rank.

    Spark applies the rank limit within each task before the shuffle, so even the largest
    competition sends only a few rows per task to the final ranking.
    """
    runs = batter_scores(deliveries).selectExpr(
        "match_id", "player_id", "'runs' AS category", "runs AS amount"
    )
    wickets = (
        rules.exclude_super_overs(dismissals)
        .where("bowler_id IS NOT NULL")
        .selectExpr(
            "match_id",
            "bowler_id AS player_id",
            "'wickets' AS category",
            "1L AS amount",
        )
    )
    partition_keys = ["event_name", "season", "category"]
    rank = F.rank().over(Window.partitionBy(*partition_keys).orderBy(F.desc("total")))
    return (
        runs.unionByName(wickets)
        .join(matches.where("event_name IS NOT NULL"), "match_id")
        .groupBy(*partition_keys, "player_id")
        .agg(F.sum("amount").alias("total"))
        .where("total > 0")
        .withColumn("place", rank)
        .where(F.col("place") <= max_rank)
        .join(players, "player_id", "left")
        .selectExpr(
            *partition_keys,
            "player_id",
            "display_name",
            "total",
            "bigint(place) AS place",
        )
    )
