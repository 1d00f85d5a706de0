"""Incrementally refresh statistics and quality checks, at a cost proportional to the change.

This relies on auxiliary state tables: per-match check counts, per-player aggregates, result counts
and the leaderboard reserves. They are computed in full once and then maintained incrementally.
"""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.errors import ConfigurationError
from creaseline.operators.quality import Thresholds, Validation
from creaseline.plans import boards, check_counts, player_records, team_records
from creaseline.plans.changes import ChangeSet
from creaseline.plans.rebuild import QUALITY_REPORT
from creaseline.plans.tables import STAT_TABLES, UPDATE_KEYS, build_innings_tables
from creaseline.runtime.parallel import parallel_map, run_in_parallel
from creaseline.sinks.warehouse import Release, Warehouse
from creaseline.sources.policies import Policies


def _compute_dependency_fingerprint(teams: DataFrame, thresholds: Thresholds) -> str:
    """Return a fingerprint of everything the state tables depend on besides warehouse tables."""
    row_hash = F.xxhash64(F.to_json(F.struct("franchise_id", "franchise_name")))
    return (
        f"{teams.agg(F.bit_xor(row_hash)).first()[0]} {thresholds.rebranded_franchise}"
    )


def _has_statistics(release: Release) -> bool:
    missing = [name for name in STAT_TABLES if name not in release]
    if 0 < len(missing) < len(STAT_TABLES):
        raise ConfigurationError(
            f"{release.published.root} lacks {', '.join(missing)}."
        )
    return not missing


def open_ledgers(
    warehouse: Warehouse, policies: Policies, thresholds: Thresholds
) -> None:
    """Prepare a warehouse for incremental updates: bucket large tables and build the state tables.

    Does nothing if the state tables are current. They become stale when another job writes to the
    warehouse, or when the franchises or the rebranded franchise setting change.
    """

    def bucket_table(name: str) -> None:
        bucketing = warehouse.bucketed_like(name, UPDATE_KEYS[name])
        if bucketing.count > 1:
            release.write(name, warehouse[name], bucketing)

    warehouse.refresh()
    fingerprint = _compute_dependency_fingerprint(policies.teams, thresholds)
    if warehouse.seal == fingerprint:
        return
    unbucketed = [
        n for n in UPDATE_KEYS if n in warehouse and not warehouse.bucketing(n)
    ]
    with warehouse.release(seal=fingerprint) as release:
        steps = [
            lambda: parallel_map(warehouse.spark, bucket_table, unbucketed),
            lambda: check_counts.initialize_check_counts(
                release, policies.teams, thresholds
            ),
        ]
        if _has_statistics(release):
            steps += [
                lambda: player_records.initialize_player_records(release),
                lambda: team_records.initialize_team_records(release),
                lambda: boards.initialize_leaderboards(release, policies.teams),
            ]
        run_in_parallel(warehouse.spark, steps)


def begin_incremental_release(
    warehouse: Warehouse, policies: Policies, thresholds: Thresholds
) -> AbstractContextManager[Release]:
    """Open a release with up-to-date state tables. The ``with`` block must end with ``recount``."""
    open_ledgers(warehouse, policies, thresholds)
    return warehouse.release(seal=warehouse.seal)


def _refresh_player_stats(change: ChangeSet, teams: DataFrame) -> None:
    spark = change.release.spark
    tables = build_innings_tables(change.arrived)
    written = parallel_map(
        spark, lambda name: change.matches.replace(name, tables[name]), tables
    )
    change = replace(change, arrived={**change.arrived, **written})
    boards.refresh_leaderboards(
        change, player_records.refresh_player_records(change), teams
    )
    boards.publish_rank_changes(change.release)


def recount(
    change: ChangeSet, policies: Policies, thresholds: Thresholds
) -> Validation:
    """Refresh the quality report, and any statistics tables, in the change's release."""
    steps = [
        lambda: check_counts.refresh_check_counts(change, policies.teams, thresholds)
    ]
    if _has_statistics(change.release):
        steps += [
            lambda: _refresh_player_stats(change, policies.teams),
            lambda: team_records.refresh_team_records(change, policies),
        ]
    report, *_ = run_in_parallel(change.release.spark, steps)
    return Validation.of(change.release.write(QUALITY_REPORT, report), thresholds)
