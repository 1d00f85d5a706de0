"""Rebuild selected seasons from their source files, leaving the rest of the archive unchanged."""

from pyspark.sql import DataFrame

from creaseline.errors import NoMatchFilesError
from creaseline.operators import people
from creaseline.operators.quality import Thresholds, Validation
from creaseline.plans.changes import ChangeSet
from creaseline.plans.intake import Intake
from creaseline.plans.merges import (
    BATTING_TOTALS,
    MATCH_CHANGES,
    refresh_batting_totals,
    replace_match_rows,
    update_quarantine,
)
from creaseline.plans.recount import begin_incremental_release, recount
from creaseline.plans.withdrawal import require_mentions, recompute_register_entries
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_ids_if_small
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.policies import Policies

SEASONS_IN_AN_ERROR = 20


def compute_season_changes(
    documents: DataFrame, seasons: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return ``match_id, action`` for each match whose stored or incoming season is in ``seasons``.

    The action is ``inserted`` if the match has a file but is not stored, ``withdrawn`` if it has
    no file, and ``replaced`` otherwise.
    """
    selected = broadcast_ids_if_small(
        seasons.select("season").distinct().selectExpr("*", "true AS named")
    )
    incoming = documents.select("match_id", "info.season").join(
        selected, "season", "left"
    )
    stored = matches.select("match_id", "season").join(selected, "season", "left")
    return (
        incoming.selectExpr("match_id", "named IS TRUE AS by_file")
        .join(
            stored.selectExpr("match_id", "named IS TRUE AS as_stored"),
            "match_id",
            "full",
        )
        .where("by_file OR as_stored")
        .selectExpr(
            "match_id",
            """CASE WHEN as_stored IS NULL THEN 'inserted' WHEN by_file IS NULL THEN 'withdrawn'
                ELSE 'replaced' END AS action""",
        )
    )


def _require_files(documents: DataFrame, seasons: DataFrame) -> None:
    missing_seasons = seasons.select("season").subtract(
        documents.select("info.season").distinct()
    )
    if labels := [
        row.season
        for row in missing_seasons.orderBy("season").take(SEASONS_IN_AN_ERROR)
    ]:
        raise NoMatchFilesError(f"No accepted file is of the seasons {labels}.")


def rebuild_seasons(
    intake: Intake,
    seasons: DataFrame,
    warehouse: Warehouse,
    policies: Policies,
    thresholds: Thresholds,
) -> Validation:
    """Overwrite the seasons in the ``season`` column from the accepted files and refresh aggregates.

    Unlike a merge, this deletes matches whose file is missing or rejected, and recomputes their
    players' names. All 26 tables end up identical to a full rebuild with these files. A file can
    move its match into or out of the selected seasons; other seasons' files are ignored.

    Only the ids and seasons in ``matches`` and the affected buckets are read from the archive. All
    writes form one atomic release, so an interrupted run changes nothing. A season with no accepted
    file raises ``NoMatchFilesError``, so a mistyped label or wrong folder can't empty a season.
    """
    require_mentions(warehouse)
    seasons = materialize(seasons.select("season").distinct(), "seasons")
    _require_files(intake.documents, seasons)
    with begin_incremental_release(warehouse, policies, thresholds) as release:
        changes = compute_season_changes(
            intake.documents, seasons, warehouse["matches"]
        )
        match_upsert = Upsert(
            release, release.write(MATCH_CHANGES, changes).select("match_id")
        )
        documents = match_upsert.among(intake.documents)
        incoming_tables = replace_match_rows(match_upsert, documents)
        update_quarantine(intake, release)
        if BATTING_TOTALS in release:
            refresh_batting_totals(match_upsert, incoming_tables["deliveries"])
        mentions = release.stage(people.mentions_by_match(documents))
        renamed_ids = recompute_register_entries(
            ChangeSet(match_upsert, incoming_tables), mentions
        )
        validation = recount(
            ChangeSet(match_upsert, incoming_tables, renamed_ids), policies, thresholds
        )
    warehouse.register()
    validation.log()
    return validation
