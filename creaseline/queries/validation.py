"""Data quality checks on the stored tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import (
    batting,
    careers,
    checks,
    inventory,
    leaderboards,
    quality,
)
from creaseline.queries import records
from creaseline.runtime.scratch import materialize
from creaseline.sources.dataset import Dataset

# Default thresholds for the league these queries validate. Other leagues pass their own thresholds
# to ``quality.validate`` or ``plans.rebuild``.
LEAGUE = quality.Thresholds(
    franchises=120,
    rebranded_franchise="brolimo_her",
    rebranded_floor=200,
    matches_floor=1200,
    deliveries_floor=290_000,
)
# The most frequently rebranded franchise, plus same-city franchises that must not be merged.
REQUIRED_FRANCHISES = ("brolimo_her", "xyeskib_gla", "xyeskib_jac", "xyeskib_nom")


def quality_report(
    spark: SparkSession, data_dir: str, thresholds: quality.Thresholds = LEAGUE
) -> DataFrame:
    """Return the observed count and pass/fail result of the nine checks that gate an export."""
    return quality.build_quality_report(
        Dataset(spark, data_dir).base_tables(), thresholds
    )


def check_row_counts(
    spark: SparkSession, data_dir: str, exact: Mapping[str, int] | None = None
) -> DataFrame:
    """Check each base table's row count against the league threshold or its ``exact`` count."""
    row_count_floors = {
        "matches": LEAGUE.matches_floor,
        "deliveries": LEAGUE.deliveries_floor,
    }
    exact = {"teams": LEAGUE.franchises, **(exact or {})}
    return inventory.check_row_counts(
        Dataset(spark, data_dir).base_tables(), row_count_floors, exact
    )


def check_franchise_set(
    spark: SparkSession,
    data_dir: str,
    expected: int = LEAGUE.franchises,
    required_ids: Collection[str] = REQUIRED_FRANCHISES,
) -> DataFrame:
    """Check that the team policy has the expected row count and every required franchise."""
    return checks.franchise_set(Dataset(spark, data_dir).teams, expected, required_ids)


def check_orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries that reference a missing match, grouped by match id."""
    dataset = Dataset(spark, data_dir)
    return checks.orphan_deliveries(dataset.deliveries, dataset.matches)


def check_player_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batters, bowlers and non-strikers missing from the players table."""
    dataset = Dataset(spark, data_dir)
    return checks.player_refs(dataset.deliveries, dataset.players)


def check_team_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams in stored matches that do not reference a known franchise."""
    dataset = Dataset(spark, data_dir)
    return checks.team_refs(dataset.matches, dataset.teams)


def check_innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return innings whose stored total differs from the sum of their deliveries."""
    dataset = Dataset(spark, data_dir)
    return checks.innings_totals(dataset.innings, dataset.deliveries)


def check_innings_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return innings whose ball or wicket counts differ from their deliveries and dismissals."""
    dataset = Dataset(spark, data_dir)
    return checks.innings_counts(
        dataset.innings, dataset.deliveries, dataset.dismissals
    )


def check_win_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins by runs whose margin is inconsistent with the two innings totals."""
    dataset = Dataset(spark, data_dir)
    return checks.win_margins(dataset.matches, dataset.innings)


def check_franchise_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each franchise's name variants, and no other names, are stored under its id."""
    dataset = Dataset(spark, data_dir)
    return checks.franchise_merges(dataset.matches, dataset.teams)


def check_super_over_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each super over for deliveries that leak into the batting records."""
    dataset = Dataset(spark, data_dir)
    return checks.super_over_leak(dataset.deliveries, dataset.matches)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that career totals of runs, wickets and catches are non-negative."""
    dataset = Dataset(spark, data_dir)
    summary_df = careers.summarize_careers(
        dataset.deliveries, dataset.dismissals, dataset.matches
    )
    summary_df = materialize(
        careers.with_display_name(summary_df, dataset.players), "careers"
    )
    tables = {
        "batting_career": summary_df.where("runs IS NOT NULL"),
        "bowling_career": summary_df.where("wickets IS NOT NULL"),
        "fielding_career": records.fielding_career(spark, data_dir),
    }
    columns = {
        "batting_career": "runs",
        "bowling_career": "wickets",
        "fielding_career": "catches",
    }
    return checks.non_negative(tables, columns)


def check_known_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reader-submitted record claim against the leaderboards."""
    dataset = Dataset(spark, data_dir)
    innings = materialize(records.batting_innings(spark, data_dir), "batting-innings")
    appearances = records.appearances_career(spark, data_dir)
    boards = {
        "most_runs": leaderboards.most_runs(
            batting.batting_career(innings, dataset.players, appearances)
        ),
        "highest_scores": leaderboards.highest_scores(
            innings, dataset.players, dataset.matches
        ),
        "best_bowling": records.lb_best_bowling(spark, data_dir),
        "highest_totals": records.lb_highest_totals(spark, data_dir),
    }
    return checks.known_records(dataset.record_claims, boards)
