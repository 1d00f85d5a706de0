"""Ingest match files as they land and incrementally update each batter's season totals.

Every file is treated as a new match. Corrections to an already ingested match go through
``plans.merges``, which can also delete rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators import flatten
from creaseline.operators.batting import batter_scores
from creaseline.plans.intake import QUARANTINE, Intake, screen_for_intake
from creaseline.runtime import direct_files
from creaseline.runtime.parallel import ActionPool
from creaseline.runtime.sizing import spread
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release, Warehouse
from creaseline.sources.match_files import LandingZone
from creaseline.sources.policies import Policies
from creaseline.streaming.upkeep import merge_into, start_incremental_query

DELIVERIES = "deliveries"
SEASON_TOTALS = "season_totals"
# Staging table, overwritten by each micro-batch so a long-running stream accumulates no temp data.
LATEST_FILES = "latest_files"
# Files already ingested by the fallback reader. Spark's checkpoint tracks all the others.
SEEN_FILES = "seen_files"

_BATTING_METRICS = ("runs", "balls", "sixes")


def _compute_season_totals(
    deliveries_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    return (
        batter_scores(deliveries_df)
        .join(documents_df.select("match_id", "info.season"), "match_id")
        .groupBy("season", "player_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            *(F.sum(c).alias(c) for c in _BATTING_METRICS),
        )
    )


def _sum_season_totals(totals: DataFrame) -> DataFrame:
    """Sum partial totals. A match never spans micro-batches, so match counts are additive too."""
    sum_exprs = [F.sum(name).alias(name) for name in ("matches", *_BATTING_METRICS)]
    return totals.groupBy("season", "player_id").agg(*sum_exprs)


def _get_new_files(
    batch_df: DataFrame, fallback_folder: str | None, release: Release
) -> DataFrame | None:
    """Return the batch's files plus any new ones that Spark skipped, or None if there are none."""
    if not fallback_folder:
        return spread(batch_df, "file_name")
    skipped_df = direct_files.list_skipped_files(batch_df.sparkSession, fallback_folder)
    if SEEN_FILES in release:
        skipped_df = skipped_df.join(release[SEEN_FILES], "file_name", "left_anti")
    if skipped_df.isEmpty():
        return None if batch_df.isEmpty() else batch_df
    return batch_df.union(
        direct_files.read_files(release.append(SEEN_FILES, skipped_df), fallback_folder)
    )


def start(
    landing_zone: LandingZone,
    policies: Policies,
    warehouse: Warehouse,
    *,
    buckets: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ingestion. Rejected files are quarantined and don't stop the stream."""

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        new_files_df = _get_new_files(batch_df, landing_zone.side_folder, release)
        if new_files_df is None:
            return
        intake = Intake(
            release.write(LATEST_FILES, screen_for_intake(new_files_df, policies))
        )
        with ActionPool(warehouse.spark) as pool:
            quarantine_future = pool.submit(release.append, QUARANTINE, intake.rejects)
            deliveries_df = release.append(
                DELIVERIES, flatten.deliveries(intake.documents)
            )
            totals_df = _compute_season_totals(deliveries_df, intake.documents)
            batter_upsert = Upsert(
                release, deliveries_df.selectExpr("batter_id AS player_id"), buckets
            )
            merge_into(batter_upsert, SEASON_TOTALS, totals_df, _sum_season_totals)
            quarantine_future.result()

    return start_incremental_query(
        landing_zone.files, warehouse, process_batch, interval
    )
