"""Career aggregates: matches played, fielding statistics and player profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.ratios import per_over, rounded
from creaseline.functions.rules import INNINGS_KEY


def with_display_name(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``display_name`` after ``player_id``, dropping IDs that are not in ``players``.

    Call this after aggregating, so that players with many rows do not skew the join.
    """
    return players.select("player_id", "display_name").join(df, "player_id")


def with_squad_matches(careers: DataFrame, appearances_career: DataFrame) -> DataFrame:
    """Replace ``matches`` with the squad appearance count, falling back to the existing value."""
    return (
        careers.join(appearances_career, "player_id", "left")
        .withColumn("matches", F.coalesce("matches_played", "matches"))
        .drop("matches_played")
    )


def appearances_career(appearances: DataFrame, *split_by: str) -> DataFrame:
    """Count the distinct matches each player was selected for."""
    return appearances.groupBy("player_id", *split_by).agg(
        F.count_distinct("match_id").alias("matches_played")
    )


def fielding_totals(fielding_events: DataFrame, *split_by: str) -> DataFrame:
    """Aggregate fielding statistics, grouped by player and any ``split_by`` columns."""
    return (
        rules.exclude_super_overs(fielding_events)
        .groupBy(F.col("fielder_id").alias("player_id"), *split_by)
        .agg(
            F.count_if(rules.is_catch()).alias("catches"),
            F.count_if(rules.is_stumping()).alias("stumpings"),
            F.count_if(rules.is_runout()).alias("runouts"),
            F.count("*").alias("dismissals_involved"),
        )
    )


def fielding_career(fielding_events: DataFrame, players: DataFrame) -> DataFrame:
    """Return career catches, stumpings and run-outs. Every listed fielder gets full credit."""
    return with_display_name(fielding_totals(fielding_events), players)


def summarize_careers(
    deliveries: DataFrame, dismissals: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute each player's ``runs, batting_average, wickets, economy`` in a single scan.

    The values match the batting and bowling career tables. The batting columns are null for
    players who never batted, and the bowling columns for players who never bowled.
    """

    def build_role_struct(role: str, team: Column, runs: Column) -> Column:
        fields = {"player_id": F.col(f"{role}_id"), "bats": F.lit(role == "batter")}
        fields |= {"team": team, "runs": runs}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    batter = build_role_struct("batter", F.col("batting_team"), F.col("runs_batter"))
    bowler = build_role_struct("bowler", F.lit(""), rules.bowler_runs())
    match_dismissals = (
        rules.exclude_super_overs(dismissals)
        .withColumn("out_id", F.when(rules.is_out(), F.col("player_out_id")))
        .groupBy("match_id")
        .agg(F.expr("collect_list((innings_no, out_id, bowler_id)) AS entries"))
    )
    predicate = (
        "e.innings_no = innings_no AND player_id = if(bats, e.out_id, e.bowler_id)"
    )
    # A batter's innings counts once for each dismissal entry, as in ``batting_innings``.
    runs = F.expr("sum(runs * greatest(falls, 1)) FILTER (WHERE bats)")
    bowling_sums = [
        F.expr(f"sum({name}) FILTER (WHERE NOT bats)")
        for name in ("runs", "legal_balls")
    ]
    return (
        rules.exclude_super_overs(deliveries)
        .select("*", F.inline(F.array(batter, bowler)))
        .groupBy(*INNINGS_KEY, "player_id", "bats", "team")
        .agg(
            F.sum("runs").alias("runs"),
            F.count_if(rules.is_legal_ball()).alias("legal_balls"),
        )
        .join(
            matches.select("match_id").join(match_dismissals, "match_id", "left"),
            "match_id",
        )
        .withColumn(
            "falls",
            F.expr(f"coalesce(array_size(filter(entries, e -> {predicate})), 0)"),
        )
        .groupBy("player_id")
        .agg(
            runs.alias("runs"),
            rounded(F.try_divide(runs, F.expr("sum(if(bats, falls, 0))"))).alias(
                "batting_average"
            ),
            F.expr("sum(falls) FILTER (WHERE NOT bats) AS wickets"),
            rounded(per_over(*bowling_sums)).alias("economy"),
        )
    )


def player_profiles(
    players: DataFrame,
    appearances: DataFrame,
    career_summaries: DataFrame,
    fielding_events: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """Return one career profile row per registered player, including those who never played."""
    aggregates = [
        appearances.groupBy("player_id").agg(
            F.count_distinct("match_id").alias("matches"),
            F.sort_array(F.collect_set("team")).alias("teams"),
        ),
        career_summaries,
        fielding_totals(fielding_events).select("player_id", "catches"),
        matches.groupBy(F.col("player_of_match").alias("player_id")).agg(
            F.count("*").alias("awards")
        ),
    ]
    profiles = players.select("player_id", "display_name")
    for aggregate in aggregates:
        profiles = profiles.join(aggregate, "player_id", "left")
    return profiles.fillna(
        0, ["matches", "runs", "wickets", "catches", "awards"]
    ).withColumn("teams", F.coalesce("teams", F.array()))
