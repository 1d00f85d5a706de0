"""Merge new and corrected match files into published tables without a full rebuild.

Each merge rewrites only the affected buckets and commits as a single release. Merges are atomic
and idempotent: an interrupted merge changes nothing, and a repeated one produces the same rows.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.errors import ConfigurationError
from creaseline.operators import flatten, people
from creaseline.operators.batting import batter_scores
from creaseline.operators.quality import Thresholds, Validation
from creaseline.plans.changes import ChangeSet
from creaseline.plans.check_counts import MATCH_CHECKS
from creaseline.plans.intake import QUARANTINE, Intake
from creaseline.plans.recount import begin_incremental_release, recount
from creaseline.plans.tables import MATCH_TABLES, MENTIONS, UPDATE_KEYS
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.layout import (
    Bucketing,
    choose_bucketing,
    estimate_num_buckets,
    id_prefix,
)
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release, Warehouse
from creaseline.sources.policies import Policies

# Change logs for the matches and players affected by the latest merge.
MATCH_CHANGES = "match_changes"
PLAYER_CHANGES = "player_changes"
# Scores per innings, subtotals per batter and match id prefix, and career totals.
BATTER_SCORES = "batter_scores"
BATTER_SUBTOTALS = "batter_subtotals"
BATTING_TOTALS = "batting_totals"


def update_quarantine(intake: Intake, release: Release) -> None:
    """Upsert rejected files into the quarantine. A resubmitted file supersedes its old entry."""
    if QUARANTINE in release.published:
        Upsert(release, intake.screened.select("file_name")).replace(
            QUARANTINE, intake.rejects
        )
    else:
        release.write(QUARANTINE, intake.rejects)


def replace_match_rows(matches: Upsert, documents: DataFrame) -> dict[str, DataFrame]:
    """Replace the matches' rows with those built from staged documents, and return them by table."""

    def replace_in_table(name: str) -> DataFrame:
        spec = MATCH_TABLES[name]
        source = None if spec.is_sparse else documents
        return matches.replace(name, spec.build(documents), source)

    return parallel_map(documents.sparkSession, replace_in_table, MATCH_TABLES)


def _find_existing_match_ids(matches: Upsert) -> DataFrame:
    """Return the upserted ids that already had a row in any match table."""
    tables = list(MATCH_TABLES)
    # If ``seal`` is set, the check counts are current and list every id with a match or delivery.
    if matches.release.published.seal:
        tables = [
            MATCH_CHECKS,
            *(name for name in tables if name not in ("matches", "deliveries")),
        ]
    id_dfs = (matches.old_rows(name).select("match_id") for name in tables)
    return reduce(DataFrame.union, id_dfs).distinct()


def _replace_matches(intake: Intake, release: Release) -> ChangeSet:
    documents = intake.documents
    match_ids = documents.select("match_id")
    matches = Upsert.staged(release, match_ids)
    new_rows = replace_match_rows(matches, documents)
    replaced = _find_existing_match_ids(matches).withColumn("action", F.lit("replaced"))
    change_log = match_ids.join(replaced, "match_id", "left").fillna(
        "inserted", ["action"]
    )
    release.write(MATCH_CHANGES, change_log)
    change = ChangeSet(matches, new_rows)
    if MENTIONS in release:
        _replace_mentions(change, release.stage(people.mentions_by_match(documents)))
    return change


def _replace_mentions(change: ChangeSet, mentions: DataFrame) -> None:
    old_refs = people.extract_player_refs(change.departed())
    players = change.touching(
        old_refs.select("player_id"), mentions.select("player_id")
    )
    unchanged = change.matches.apart_from(players.old_rows(MENTIONS))
    players.replace(MENTIONS, unchanged.unionByName(mentions))


def _update_register(intake: Intake, release: Release) -> None:
    incoming_players = people.players(intake.documents)
    changes = people.compute_register_changes(
        release.published["players"], incoming_players
    )
    changes = release.write(PLAYER_CHANGES, changes)
    Upsert(release, changes.select("player_id")).replace("players", changes)


def _compute_innings_scores(deliveries: DataFrame) -> DataFrame:
    return batter_scores(deliveries).drop("fours", "sixes")


def _subtotal_key() -> list[Column]:
    return [F.col("player_id"), id_prefix("match_id").alias("stem")]


def _aggregate_subtotals(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*_subtotal_key()).agg(
        F.count("*").alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.max("runs").alias("highest_score"),
    )


def _aggregate_career_totals(subtotals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("innings", "runs", "balls"))
    return subtotals.groupBy("player_id").agg(
        *sums, F.max("highest_score").alias("highest_score")
    )


def publish_batting_totals(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Compute all career batting totals from scratch. Later merges update them incrementally."""
    num_buckets = estimate_num_buckets(deliveries.select("match_id", "batter_id"))
    by_match = Bucketing("match_id", num_buckets)
    by_player = Bucketing("player_id", num_buckets)
    with warehouse.release() as release:
        scores = release.write(
            BATTER_SCORES, _compute_innings_scores(deliveries), by_match
        )
        subtotals = release.write(
            BATTER_SUBTOTALS, _aggregate_subtotals(scores), by_player
        )
        release.write(BATTING_TOTALS, _aggregate_career_totals(subtotals), by_player)


def refresh_batting_totals(matches: Upsert, deliveries: DataFrame) -> None:
    """Recompute totals for the changed matches' batters, reading only those matches' score buckets.

    Applying a delta is not enough, because a correction can remove a batter's highest score. Each
    affected subtotal is re-aggregated from its scores, and then each career from its subtotals.
    """
    release = matches.release
    if BATTER_SUBTOTALS not in release:
        raise ConfigurationError(
            f"Publish the batting totals of {release.published.root} again."
        )
    new_scores = matches.replace(BATTER_SCORES, _compute_innings_scores(deliveries))
    changed_keys = (
        matches.old_rows(BATTER_SCORES).unionByName(new_scores).select(*_subtotal_key())
    )
    affected = Upsert(release, release.stage(changed_keys.distinct()))
    subtotals = _aggregate_subtotals(release.near(BATTER_SCORES, matches.ids))
    affected.replace(BATTER_SUBTOTALS, affected.among(subtotals))
    batters = Upsert(release, affected.ids.select("player_id"))
    batters.replace(
        BATTING_TOTALS, _aggregate_career_totals(batters.new_rows(BATTER_SUBTOTALS))
    )


def _update_batting_totals(intake: Intake, release: Release) -> None:
    matches = Upsert(release, intake.documents.select("match_id"))
    refresh_batting_totals(matches, flatten.deliveries(intake.documents))


def import_tables(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Publish bucketed copies of existing match tables or a player register, ready for merges."""

    def copy_table(name: str) -> None:
        df = (
            people.normalize_aliases(tables[name])
            if name == "players"
            else tables[name]
        )
        release.write(
            name, df, choose_bucketing(tables[name], UPDATE_KEYS[name]), tables[name]
        )

    with warehouse.release() as release:
        parallel_map(warehouse.spark, copy_table, tables)


def _run_merge_steps(release: Release, intake: Intake) -> dict:
    """Run the merge steps for the published tables, and return their results by table."""
    all_steps = {
        "matches": _replace_matches,
        "players": _update_register,
        BATTING_TOTALS: _update_batting_totals,
    }
    steps = {
        table: step for table, step in all_steps.items() if table in release.published
    }
    if not steps:
        raise ConfigurationError(
            f"{release.published.root} holds no tables to merge into."
        )
    steps[QUARANTINE] = update_quarantine
    return parallel_map(
        release.published.spark, lambda table: steps[table](intake, release), steps
    )


def merge(intake: Intake, warehouse: Warehouse) -> None:
    """Merge validated files into whichever of the following tables exist in the warehouse.

    * The six match tables: a file's rows replace all rows with its match id, even if the file has
      fewer rows or none. A rejected correction leaves the stored match unchanged.
    * The player register: new players are inserted and new spellings become aliases.
    * The batting totals: affected batters are updated, inserted or deleted.

    If the warehouse also has the statistics tables, use ``merge_and_refresh``.
    """
    with warehouse.release() as release:
        _run_merge_steps(release, intake)


def merge_and_refresh(
    intake: Intake, warehouse: Warehouse, policies: Policies, thresholds: Thresholds
) -> Validation:
    """Merge validated files, then refresh the nine quality checks and any statistics tables.

    Facts, statistics and the quality report are committed in one release, so they stay consistent.
    A failed check is reported but does not roll back the merge. Only the first merge scans the
    full archive.
    """
    if missing := [
        name for name in (*MATCH_TABLES, "players") if name not in warehouse
    ]:
        raise ConfigurationError(f"{warehouse.root} lacks {', '.join(missing)}.")
    with begin_incremental_release(warehouse, policies, thresholds) as release:
        change = _run_merge_steps(release, intake)["matches"]
        new_player_ids = (
            release[PLAYER_CHANGES].where("action = 'inserted'").select("player_id")
        )
        validation = recount(
            replace(change, renamed=new_player_ids), policies, thresholds
        )
    validation.log()
    return validation
