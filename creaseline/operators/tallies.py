"""Mergeable player aggregates that roll up from matches to seasons, and from seasons to careers.

A tally is a row with a ``player_id`` and up to four stat groups (parts): ``batting``, ``bowling``,
``fielding`` and ``squads``. Each is a struct of its operator's output, or null if there is no data.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.labels import season_year
from creaseline.functions.ratios import per_hundred, per_over, rounded
from creaseline.operators import batting, bowling, careers
from creaseline.runtime.sizing import estimate_num_partitions

# A tally compresses to a few bytes in a shuffle, but takes about a kilobyte during aggregation.
TALLIES_PER_TASK = 50_000

# Maps each stat group to its source table and aggregation function.
PARTS = {
    "batting": ("batting_innings", batting.batting_totals),
    "bowling": ("bowling_innings", bowling.bowling_totals),
    "fielding": ("fielding_events", careers.fielding_totals),
    "squads": ("appearances", careers.appearances_career),
}


def _non_additive_aggregates() -> dict[str, Column]:
    """Return the merge expressions for best performances and ratios. All other fields are summed."""
    runs_scored = F.sum("batting.runs")
    balls_faced = F.sum("batting.balls")
    outs = F.expr("sum(batting.innings - batting.not_outs)")
    highest_score = F.max("batting.highest_score")
    highest_not_out_score = F.expr(
        "max(if(batting.highest_not_out, batting.highest_score, NULL))"
    )
    runs_conceded, balls_bowled, wickets = (
        F.sum(f"bowling.{field}") for field in ("runs", "balls", "wickets")
    )
    figures_sort_key = F.expr("shiftleft(bowling.best_wickets, 32) - bowling.best_runs")
    return {
        "batting.highest_score": highest_score,
        "batting.highest_not_out": highest_score.eqNullSafe(highest_not_out_score),
        "batting.average": rounded(F.try_divide(runs_scored, outs)),
        "batting.strike_rate": rounded(per_hundred(runs_scored, balls_faced)),
        "bowling.average": rounded(F.try_divide(runs_conceded, wickets)),
        "bowling.economy": rounded(per_over(runs_conceded, balls_bowled)),
        "bowling.strike_rate": rounded(F.try_divide(balls_bowled, wickets)),
        "bowling.best_wickets": F.max("bowling.best_wickets"),
        "bowling.best_runs": F.max_by("bowling.best_runs", figures_sort_key),
    }


def merge_tallies(tallies: DataFrame, *group_cols: str) -> DataFrame:
    """Merge tallies into one row per player and ``group_cols``. Inputs must cover disjoint innings."""
    non_additive = _non_additive_aggregates()

    def merge_stat_group(part: str) -> Column:
        fields = tallies.schema[part].dataType.names
        agg_exprs = (
            non_additive.get(f"{part}.{field}", F.sum(f"{part}.{field}")).alias(field)
            for field in fields
        )
        return F.when(F.count(part) > 0, F.struct(*agg_exprs)).alias(part)

    stat_groups = [merge_stat_group(part) for part in PARTS if part in tallies.columns]
    return tallies.groupBy("player_id", *group_cols).agg(*stat_groups)


def aggregate_by_match(
    tables: Mapping[str, DataFrame], row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one tally per player and match, with ``season`` and a stat group per source table given.

    Squad and fielding rows are included even if their match is unknown, with an empty season.
    Passing a table's size in ``row_counts`` avoids reading it just to count its rows.
    """
    source_tables = {
        source: tables[source] for source, _ in PARTS.values() if source in tables
    }
    row_counts = row_counts or {}
    num_partitions = {
        name: estimate_num_partitions(
            source_tables[name], TALLIES_PER_TASK, row_counts.get(name)
        )
        for name in source_tables
    }
    stat_group_dfs = [
        agg_fn(
            source_tables[source].repartition(num_partitions[source], "match_id"),
            "match_id",
        ).selectExpr(
            "player_id", "match_id", f"struct(* EXCEPT (player_id, match_id)) AS {part}"
        )
        for part, (source, agg_fn) in PARTS.items()
        if source in source_tables
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stat_group_dfs
    )
    combined = combined.repartition(max(num_partitions.values()), "match_id")
    # Each stat group occurs at most once per player and match, so take the first non-null value.
    agg_exprs = (
        F.first(part, ignorenulls=True).alias(part)
        for part in PARTS
        if part in combined.columns
    )
    tallies = combined.groupBy("player_id", "match_id").agg(*agg_exprs)
    match_seasons = tables["matches"].select("match_id", "season")
    return tallies.join(match_seasons, "match_id", "left").fillna("", ["season"])


def _select_stat_group(
    tallies: DataFrame, part: str, *leading_cols: Column | str
) -> DataFrame:
    return tallies.where(F.isnotnull(part)).select(
        "player_id", *leading_cols, f"{part}.*"
    )


def _build_appearances(seasons: DataFrame, players: DataFrame) -> DataFrame:
    return _select_stat_group(
        merge_tallies(seasons.select("player_id", "squads")), "squads"
    )


def _build_career_stats(part: str, seasons: DataFrame, players: DataFrame) -> DataFrame:
    totals = merge_tallies(seasons.drop(*PARTS.keys() - {part, "squads"}))
    if part != "fielding" and "squads" in totals.columns:
        matches_played = F.coalesce("squads.matches_played", f"{part}.matches")
        totals = totals.withColumn(
            part, F.col(part).withField("matches", matches_played)
        )
    return careers.with_display_name(_select_stat_group(totals, part), players)


def _build_season_stats(
    part: str, omitted: tuple, seasons: DataFrame, players: DataFrame
) -> DataFrame:
    season_stats = _select_stat_group(
        seasons, part, "season", season_year().alias("season_year")
    )
    return careers.with_display_name(season_stats.drop(*omitted), players)


# Builders for the statistics tables derived from the season tallies and the players table.
PLAYER_TABLES = {
    "appearances_career": _build_appearances,
    "batting_career": partial(_build_career_stats, "batting"),
    "bowling_career": partial(_build_career_stats, "bowling"),
    "fielding_career": partial(_build_career_stats, "fielding"),
    "batting_by_season": partial(
        _build_season_stats, "batting", batting.CAREER_ONLY_COLUMNS
    ),
    "bowling_by_season": partial(_build_season_stats, "bowling", bowling.CAREER_ONLY),
}
