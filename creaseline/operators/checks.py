"""Data-quality checks that return the offending rows, so that a failure can be traced."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.functions.rules import INNINGS_KEY

# Maps each leaderboard that a claim can reference to its (record holder, value) columns.
CLAIMED_COLUMNS = {
    "most_runs": ("display_name", "runs"),
    "highest_scores": ("display_name", "score"),
    "best_bowling": ("display_name", "figures"),
    "highest_totals": ("team", "total_runs"),
}


def explode_match_teams(matches: DataFrame) -> DataFrame:
    """Unpivot matches into one row per team, with its ID and the name it played under."""
    return matches.selectExpr(
        "match_id",
        "stack(2, 1L, team1, team1_name, 2L, team2, team2_name) AS (side, team, team_name)",
    )


def orphan_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return match IDs that appear in ``deliveries`` but not in ``matches``."""
    return (
        deliveries.groupBy("match_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("innings_no").alias("innings"),
        )
        .join(matches.select("match_id"), "match_id", "left_anti")
    )


def player_refs(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Return batter, bowler and non-striker IDs that are missing from ``players``."""
    return (
        deliveries.selectExpr(
            "match_id",
            """stack(3, 'batter', batter_id, 'bowler', bowler_id, 'non_striker', non_striker_id)
                AS (role, player_id)""",
        )
        .groupBy("role", "player_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("match_id").alias("matches"),
        )
        .join(players.select("player_id"), "player_id", "left_anti")
        .select("role", "player_id", "deliveries", "matches")
    )


def team_refs(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return match teams whose ID is not a known franchise."""
    return explode_match_teams(matches).join(
        teams, F.expr("team = franchise_id"), "left_anti"
    )


def innings_totals(innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return innings whose total differs from the sum of their deliveries, skipping empty ones."""
    run_totals = deliveries.groupBy(*INNINGS_KEY).agg(
        F.sum("runs_total").alias("delivery_runs")
    )
    return (
        innings.select(*INNINGS_KEY, "total_runs")
        .join(run_totals, list(INNINGS_KEY))
        .withColumn("difference", F.expr("total_runs - delivery_runs"))
        .where("difference != 0")
    )


def innings_counts(
    innings: DataFrame, deliveries: DataFrame, dismissals: DataFrame
) -> DataFrame:
    """Return innings whose legal ball or wicket counts do not reconcile with the fact tables.

    This catches errors that leave run totals intact, such as a missing dot ball or a duplicate
    wicket.
    """
    ball_counts = deliveries.groupBy(*INNINGS_KEY).agg(
        F.count_if(rules.is_legal_ball()).alias("balls_found")
    )
    wicket_counts = dismissals.groupBy(*INNINGS_KEY).agg(
        F.count("*").alias("wickets_found")
    )
    return (
        innings.select(*INNINGS_KEY, "legal_balls", "wickets")
        .join(ball_counts, list(INNINGS_KEY), "left")
        .join(wicket_counts, list(INNINGS_KEY), "left")
        .fillna(0)
        .where("legal_balls != balls_found OR wickets != wickets_found")
    )


def win_margins(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Return wins by runs whose margin disagrees with the totals, skipping rain-rule results."""
    totals = (
        rules.exclude_super_overs(innings)
        .groupBy("match_id")
        .agg(
            F.expr("max(total_runs) FILTER (WHERE innings_no = 1) AS first_total"),
            F.expr("max(total_runs) FILTER (WHERE innings_no = 2) AS second_total"),
        )
    )
    return (
        matches.where("result_method IS NULL")
        .select("match_id", "win_by_runs")
        .join(totals, "match_id")
        .withColumn("actual_margin", F.expr("first_total - second_total"))
        .where("actual_margin != win_by_runs")
    )


def franchise_set(
    teams: DataFrame, expected_count: int, required_ids: Collection[str]
) -> DataFrame:
    """Check the franchise count and that each required ID occurs exactly once, one row per check.

    Requiring both franchises from the same city catches a policy edit that merges them by mistake,
    or that replaces one without changing the count.
    """

    def build_check(name: str, subject: str, expected: int, observed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(subject).alias("subject"),
            F.lit(expected).cast("bigint").alias("expected"),
            observed.alias("observed"),
            (observed == expected).alias("passed"),
        )

    checks = [
        build_check("franchise_count", "team_policy", expected_count, F.count("*"))
    ] + [
        build_check(
            "required_franchise",
            team_id,
            1,
            F.count_if(F.col("franchise_id") == team_id),
        )
        for team_id in sorted(set(required_ids))
    ]
    return teams.agg(F.array(*checks).alias("findings")).select(F.inline("findings"))


def franchise_merges(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Check that all of a franchise's name variants, and no other names, map to its ID.

    ``split_sides`` counts match teams with one of its names but a different ID. ``foreign_sides``
    counts match teams with its ID but a name that is not one of its variants.
    """
    name_counts = (
        explode_match_teams(matches)
        .groupBy("team", "team_name")
        .agg(F.count("*").alias("sides"))
    )
    counts_by_id = (
        teams.join(name_counts, F.expr("franchise_id = team"), "left")
        .groupBy("franchise_id")
        .agg(
            F.sum("sides").alias("matches"),
            F.count("team_name").alias("names_used"),
            F.expr(
                "sum(if(array_contains(name_variants, team_name), 0, sides)) AS foreign_sides"
            ),
        )
    )
    id_mismatches = (
        teams.selectExpr(
            "franchise_id", "explode(array_distinct(name_variants)) AS team_name"
        )
        .join(name_counts, "team_name")
        .where("team != franchise_id")
        .groupBy("franchise_id")
        .agg(F.sum("sides").alias("split_sides"))
    )
    return (
        counts_by_id.join(id_mismatches, "franchise_id", "left")
        .fillna(0)
        .select("franchise_id", "matches", "names_used", "split_sides", "foreign_sides")
        .withColumn("passed", F.expr("split_sides = 0 AND foreign_sides = 0"))
    )


def super_over_leak(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count, per super over, the batters and runs that unflagged deliveries leak into the stats."""
    return (
        deliveries.groupBy(
            *INNINGS_KEY, F.expr("if(is_super_over, NULL, batter_id) AS batter")
        )
        .agg(F.count("*").alias("balls"), F.sum("runs_batter").alias("runs"))
        .groupBy(*INNINGS_KEY)
        .agg(
            F.expr("sum(if(batter IS NULL, balls, 0)) AS super_over_balls"),
            F.expr("count(batter) AS batters"),
            F.expr("sum(if(batter IS NULL, 0, runs)) AS runs"),
        )
        .where("super_over_balls > 0")
        .join(matches.selectExpr("match_id", "true AS is_counted"), "match_id", "left")
        .selectExpr(
            *INNINGS_KEY,
            "super_over_balls",
            "if(is_counted, batters, 0) AS leaked_batters",
            "if(is_counted, runs, 0) AS leaked_runs",
            "leaked_batters = 0 AS passed",
        )
    )


def non_negative(
    tables: Mapping[str, DataFrame], columns: Mapping[str, str]
) -> DataFrame:
    """Check each table-column pair in ``columns`` for negative values."""
    results = [
        tables[table].agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.col(column) < 0).alias("negative_rows"),
            F.min(column).alias("least_value"),
        )
        for table, column in columns.items()
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.expr("negative_rows = 0")
    )


def known_records(
    claims: DataFrame, leaderboards: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate claims that a record holder leads, or appears on, a leaderboard with a given value.

    ``leaderboards`` has the same keys as ``CLAIMED_COLUMNS``. A null ``figure`` matches any value.
    Leaderboards are first aggregated to one row per join key, so the join never duplicates claims.
    """
    entries = [
        leaderboard.select(
            F.lit(name).alias("board"),
            F.col(CLAIMED_COLUMNS[name][0]).alias("holder"),
            F.expr(
                f"explode(array(string({CLAIMED_COLUMNS[name][1]}), NULL)) AS figure"
            ),
            "position",
        )
        for name, leaderboard in leaderboards.items()
    ]
    claim_key = F.struct("board", "holder", "figure").alias("claim")
    claim_lookup = (
        reduce(DataFrame.unionByName, entries)
        .groupBy(claim_key)
        .agg(F.count("*").alias("hits"), F.min("position").alias("best_position"))
    )
    verdict = (
        F.when(
            F.expr("best_position = 1 OR (hits > 0 AND must_lead IS NOT TRUE)"),
            "confirmed",
        )
        .when(F.col("board").isin(*leaderboards), "refuted")
        .otherwise("unknown_board")
    )
    return (
        claims.select("*", claim_key)
        .join(claim_lookup, "claim", "left")
        .fillna(0, ["hits"])
        .select("claim_id", "hits", "best_position", verdict.alias("verdict"))
    )
