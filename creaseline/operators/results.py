"""Aggregate match results into franchise, head-to-head, venue and league tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.labels import season_year
from creaseline.functions.ratios import per_hundred, per_over, rounded

POINTS_PER_WIN = 2


def sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per ``team``, with its ``opponent`` and the ``victor``."""
    return matches.withColumn("victor", rules.victor()).selectExpr(
        "*", "stack(2, team1, team2, team2, team1) AS (team, opponent)"
    )


def with_franchise_name(
    df: DataFrame, teams: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the current name of the franchise in ``id_col``, dropping rows with unknown ids."""
    names = teams.selectExpr(
        f"franchise_id AS {id_col}", f"franchise_name AS {output_col}"
    )
    return names.join(df, id_col)


def _result_aggregates(times: str, lost_if: str) -> list[Column]:
    return [
        F.expr(f"sum({times}) AS matches"),
        F.expr(f"sum(if(victor = team, {times}, 0)) AS won"),
        F.expr(f"sum(if({lost_if}, {times}, 0)) AS lost"),
        F.sum(F.when(rules.is_no_result(), F.expr(times)).otherwise(0)).alias(
            "no_result"
        ),
    ]


def team_records(matches: DataFrame, teams: DataFrame, times: str = "1") -> DataFrame:
    """Return all-time results for every franchise that played, across its rebrands.

    A tie decided by a tie-break counts as tied and also as won or lost. Only no-results are
    excluded from the win percentage. Throughout this module, ``times`` is a SQL expression for the
    row weight: the number of matches each row represents.
    """
    records = (
        sides(matches.withColumn("season_year", season_year()))
        .groupBy(F.col("team").alias("franchise_id"))
        .agg(
            F.min("season_year").alias("first_season"),
            F.max("season_year").alias("last_season"),
            *_result_aggregates(times, lost_if="victor != team"),
            F.expr(f"sum(if(result_type = 'tie', {times}, 0)) AS tied_on_field"),
        )
        .withColumn(
            "win_pct", rounded(per_hundred("won", F.expr("matches - no_result")))
        )
    )
    return with_franchise_name(records, teams, "franchise_id", "franchise_name")


def head_to_head(matches: DataFrame, teams: DataFrame, times: str = "1") -> DataFrame:
    """Return results for every ordered pair of franchises that met, so each matchup has two rows."""
    pairs = (
        sides(matches)
        .groupBy(F.expr("team AS team_id"), F.expr("opponent AS opponent_id"))
        .agg(*_result_aggregates(times, lost_if="victor = opponent"))
    )
    with_names = with_franchise_name(pairs, teams, "team_id", "team")
    with_names = with_franchise_name(with_names, teams, "opponent_id", "opponent")
    return with_names.select("team", "opponent", *pairs.columns)


def get_match_venue_totals(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Return ``venue_id, first_total, highest_total`` per match. Totals are null if there was no play."""
    totals = (
        rules.exclude_super_overs(innings)
        .groupBy("match_id")
        .agg(
            F.expr("max(if(innings_no = 1, total_runs, NULL)) AS first_total"),
            F.max("total_runs").alias("highest_total"),
        )
    )
    return matches.join(totals, "match_id", "left").select(
        "venue_id", *totals.columns[1:]
    )


def aggregate_venue_stats(
    match_totals: DataFrame, venues: DataFrame, times: str = "1"
) -> DataFrame:
    """Aggregate the output of ``get_match_venue_totals`` into ``venue_stats``."""
    weighted_mean = F.expr(
        f"try_divide(sum(first_total * {times}), sum(nvl2(first_total, {times}, 0)))"
    )
    stats = (
        match_totals.groupBy("venue_id")
        .agg(
            F.expr(f"sum({times}) AS matches"),
            rounded(weighted_mean, places=1).alias("avg_first_innings"),
            F.max("highest_total").alias("highest_total"),
        )
        .where("highest_total IS NOT NULL")
    )
    return venues.select("venue_id", "venue_name", "city").join(stats, "venue_id")


def venue_stats(matches: DataFrame, innings: DataFrame, venues: DataFrame) -> DataFrame:
    """Return match count, mean first-innings total and highest total for each venue with any play."""
    return aggregate_venue_stats(get_match_venue_totals(matches, innings), venues)


def venue_toss_effect(matches: DataFrame) -> DataFrame:
    """Return the toss winner's win rate in decided matches per venue, by toss decision and overall."""
    return (
        matches.withColumn("toss_paid_off", rules.victor() == F.col("toss_winner"))
        .where("toss_paid_off IS NOT NULL AND toss_decision IN ('bat', 'field')")
        .withColumn("toss_decision", F.expr("explode(array(toss_decision, 'any'))"))
        .groupBy("venue_id", "toss_decision")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("toss_paid_off").alias("toss_winner_won"),
        )
        .withColumn("win_share", F.expr("toss_winner_won / matches"))
    )


def _compute_net_run_rates(league_matches: DataFrame, innings: DataFrame) -> DataFrame:
    def run_rate(role: str) -> Column:
        return per_over(
            F.expr(f"sum(total_runs) FILTER (WHERE role = '{role}')"),
            F.expr(f"sum(legal_balls) FILTER (WHERE role = '{role}')"),
        )

    return (
        rules.exclude_super_overs(innings)
        .join(league_matches.where(~rules.is_no_result()), "match_id")
        .selectExpr(
            "*", "stack(2, 'bat', batting_team, 'bowl', bowling_team) AS (role, team)"
        )
        .groupBy("event_name", "season", "team")
        .agg((run_rate("bat") - run_rate("bowl")).alias("net_run_rate"))
    )


def points_table(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Build the league table for each competition and season, ranked by points, then net run rate.

    Play-offs are excluded. A match without a winner gives each team one point.
    """
    league_matches = matches.where("event_name IS NOT NULL AND stage IS NULL")
    rank_window = Window.partitionBy("event_name", "season").orderBy(
        F.desc("points"), F.desc_nulls_last("net_run_rate"), "team"
    )
    return (
        sides(league_matches)
        .groupBy("event_name", "season", "team")
        .agg(
            F.count("*").alias("played"),
            F.expr("count_if(victor = team) AS won"),
            F.expr("count_if(victor != team) AS lost"),
            F.expr("count_if(victor IS NULL) AS undecided"),
        )
        .withColumn("points", F.expr(f"{POINTS_PER_WIN} * won + undecided"))
        .join(
            _compute_net_run_rates(league_matches, innings),
            ["event_name", "season", "team"],
            "left",
        )
        .withColumn("position", F.row_number().over(rank_window).cast("bigint"))
    )
