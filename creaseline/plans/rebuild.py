"""Build the warehouse from the match files, validate it and export it."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.quality import (
    CHECKED_TABLES,
    Thresholds,
    Validation,
    build_quality_report,
)
from creaseline.plans.intake import QUARANTINE, Intake, raise_on_rejected_files, take_in
from creaseline.plans.tables import (
    BASE_TABLES,
    MENTIONS,
    MENTIONS_TABLE,
    STAT_TABLES,
    UPDATE_KEYS,
    TableSpec,
    write_tables,
)
from creaseline.sinks.database import estimate_database_buckets, new_edition
from creaseline.sinks.exports import Export, export_tables
from creaseline.sinks.layout import Bucketing
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.match_files import open_match_files
from creaseline.sources.policies import Policies

logger = logging.getLogger(__name__)

# Warehouse table with the quality check results of the latest rebuild or merge.
QUALITY_REPORT = "rebuild_checks"


def _log_progress(table: str, rows: DataFrame) -> None:
    logger.info("Wrote %s", table)


def load_tables(
    files: DataFrame | Intake,
    policies: Policies,
    warehouse: Warehouse,
    specs: Mapping[str, TableSpec] = BASE_TABLES,
    *,
    strict: bool = False,
    buckets: int | Mapping[str, int] | None = None,
    on_written: Callable[[str, DataFrame], None] = _log_progress,
) -> dict[str, DataFrame]:
    """Replace the warehouse's tables with those built from the files, and register them for SQL.

    Rejected files go to the quarantine table; with ``strict`` they fail the load instead. Pass
    ``buckets``, for all tables or per table name, so that the first merge does not have to rewrite
    large tables into buckets. Files that were already ingested are not parsed again. An interrupted
    load leaves the previous tables in place.
    """
    intake = files if isinstance(files, Intake) else take_in(files, policies)
    if strict:
        raise_on_rejected_files(intake.screened)
    inputs = {
        "documents": intake.documents,
        "rejects": intake.rejects,
        **policies.as_tables(),
    }
    num_buckets = (
        buckets if isinstance(buckets, Mapping) else dict.fromkeys(UPDATE_KEYS, buckets)
    )
    bucketing = {
        name: Bucketing(UPDATE_KEYS[name], n) for name, n in num_buckets.items() if n
    }
    quarantine_spec = {
        QUARANTINE: TableSpec(lambda rejects: rejects, ["rejects"], is_sparse=True)
    }

    with warehouse.release(keep_others=False) as release:

        def write_table(name: str, rows: DataFrame) -> DataFrame:
            source = intake.documents if name == "deliveries" else None
            written = release.write(name, rows, bucketing.get(name), source)
            on_written(name, written)
            return written

        tables = write_tables({**specs, **quarantine_spec}, inputs, write_table)
    warehouse.register(tables)
    return {name: tables[name] for name in specs}


def load_base_tables(
    input_path: str, policies: Policies, warehouse: Warehouse, *, strict: bool = False
) -> dict[str, int]:
    """Publish only the ten base tables from a directory of match files, and return row counts."""
    load_tables(
        open_match_files(warehouse.spark, input_path),
        policies,
        warehouse,
        strict=strict,
    )
    row_counts = warehouse.recorded_counts()
    for name, row_count in row_counts.items():
        logger.info("%s has %d rows", name, row_count)
    return row_counts


def build_stat_tables(
    base_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Build and publish the 16 statistics tables. ``base_tables`` may be the warehouse itself."""
    with warehouse.release() as release:
        write_tables(STAT_TABLES, base_tables, release.write)
    warehouse.register()


def build_database(
    files: DataFrame,
    policies: Policies,
    database: str,
    path: str,
    buckets: int | None = None,
) -> None:
    """Build the 26 tables from the accepted files directly into a Spark catalog database.

    Each match table is shuffled once, into its buckets. The innings statistics are then aggregated
    and joined within those buckets.
    """
    documents = take_in(files, policies).documents
    inputs = {"documents": documents, **policies.as_tables()}
    buckets = buckets or estimate_database_buckets(documents)
    with new_edition(files.sparkSession, database, path, buckets) as edition:
        write_tables(BASE_TABLES | STAT_TABLES, inputs, edition.write)


def export_if_valid(
    validation: Validation, tables: Mapping[str, DataFrame], path: str
) -> bool:
    """Log every check, export the tables only if all passed, and return whether they passed.

    Nothing is written if a check failed, so any previous export is left unchanged.
    """
    validation.log()
    if not validation.failed:
        export_tables(tables, path)
    return not validation.failed


@dataclass(frozen=True)
class RebuildResult:
    """The output of a rebuild: the warehouse, the check results and the export path, if any."""

    warehouse: Warehouse
    validation: Validation
    export_path: str | None


def rebuild(
    spark: SparkSession,
    input_path: str,
    policies: Policies,
    thresholds: Thresholds,
    output_path: str,
    *,
    strict: bool = False,
    buckets: int | None = None,
    keep_mentions: bool = False,
) -> RebuildResult:
    """Build all 26 tables from a directory of match files, validate them and export them.

    The tables and the quality report are written to ``<output_path>/warehouse`` even if checks
    fail, so that failures can be investigated. The tables are exported to ``<output_path>/export``
    only if all nine checks pass; from then on, each is exported as soon as it is built. With
    ``keep_mentions``, the warehouse also gets the mentions table needed to withdraw a match.
    """

    def run_checks(*dfs: DataFrame) -> DataFrame:
        return build_quality_report(dict(zip(CHECKED_TABLES, dfs)), thresholds)

    def export_table(name: str, rows: DataFrame) -> None:
        nonlocal validation
        if name == QUALITY_REPORT:
            validation = Validation.of(rows, thresholds)
            validation.log()
            if not validation.failed:
                export.begin()
        elif name not in (QUARANTINE, MENTIONS):
            export.add(name, rows)

    files, validation = open_match_files(spark, input_path), None
    warehouse, export_path = (
        Warehouse(spark, f"{output_path}/warehouse"),
        f"{output_path}/export",
    )
    specs = (
        BASE_TABLES
        | {QUALITY_REPORT: TableSpec(run_checks, list(CHECKED_TABLES))}
        | STAT_TABLES
    )
    specs |= MENTIONS_TABLE if keep_mentions else {}
    with Export(spark, export_path, source=warehouse) as export:
        load_tables(
            files,
            policies,
            warehouse,
            specs,
            strict=strict,
            buckets=buckets,
            on_written=export_table,
        )
    return RebuildResult(
        warehouse, validation, export_path if export.has_begun else None
    )
