"""Queries that run a batch job end to end in a scratch folder and report on its output."""

import uuid
from collections.abc import Collection, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import differences, inventory, quality, scorecards, screening
from creaseline.plans import (
    merges,
    preview,
    rebuild,
    restatement,
    restoration,
    triage,
    withdrawal,
)
from creaseline.plans.boards import BOARD_MOVEMENTS
from creaseline.plans.check_counts import MATCH_CHECKS
from creaseline.plans.intake import take_in
from creaseline.plans.recount import open_ledgers
from creaseline.plans.restart_drill import simulate_restart
from creaseline.plans.season_rebuild import rebuild_seasons
from creaseline.plans.tables import (
    BASE_TABLES,
    MATCH_TABLES,
    MENTIONS_TABLE,
    STAT_TABLES,
    build_innings_tables,
)
from creaseline.queries.records import lb_most_runs
from creaseline.queries.validation import LEAGUE
from creaseline.runtime.parallel import ActionPool, parallel_map
from creaseline.runtime.scratch import create_scratch_folder
from creaseline.sinks import database, exports, name_index, season_export
from creaseline.sinks.layout import estimate_num_buckets
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.dataset import STORED_TABLE_NAMES, Dataset

# The restart and late-data simulations initially load only files modified before this timestamp.
DRILL_CUT_OFF = "2020-01-01 00:00:00Z"


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _build_row_count_report(
    spark: SparkSession, names: Collection[str], **counts: Mapping[str, int]
) -> DataFrame:
    """Return one row per table and one column per count mapping, with null for missing counts."""
    columns = {
        column: pa.array([row_counts.get(name) for name in names], pa.int64())
        for column, row_counts in counts.items()
    }
    return spark.createDataFrame(pa.table({"table_name": list(names), **columns}))


def _with_stored_names(report: DataFrame) -> DataFrame:
    return report.replace(STORED_TABLE_NAMES, subset=["table_name"])


def _summarize_table_changes(
    before: Mapping[str, DataFrame], counts_before: Mapping[str, int], after: Warehouse
) -> DataFrame:
    def summarize_table(name: str) -> DataFrame:
        row_counts = counts_before[name], after.layouts[name].rows
        changes = differences.change_summary(before[name], after[name], row_counts)
        return changes.selectExpr(f"'{name}' AS table_name", "*")

    return reduce(
        DataFrame.union, parallel_map(after.spark, summarize_table, before).values()
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, validate and export all 26 tables, and report built and exported row counts.

    If a check fails, nothing is exported and both export counts are null.
    """
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark, "rebuild")
    thresholds = LEAGUE.without_floors()
    result = rebuild.rebuild(
        spark, data.match_files_path, data.policies, thresholds, output_dir
    )

    def count_exported(file_format: str) -> dict[str, int]:
        path = result.export_path
        return exports.count_exported_rows(spark, path, file_format) if path else {}

    count_fns = {
        "row_count": result.warehouse.recorded_counts,
        "parquet_rows": partial(count_exported, "parquet"),
        "csv_rows": partial(count_exported, "csv"),
    }
    counts = parallel_map(spark, lambda column: count_fns[column](), count_fns)
    return _build_row_count_report(spark, BASE_TABLES | STAT_TABLES, **counts)


def load_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten base tables from the match files and summarize them by season."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    rebuild.load_base_tables(data.match_files_path, data.policies, warehouse)
    return inventory.contents_by_season(warehouse)


def build_stat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 16 statistics tables from the stored tables and report their row counts."""
    warehouse = _create_scratch_warehouse(spark)
    rebuild.build_stat_tables(Dataset(spark, data_dir).base_tables(), warehouse)
    return _build_row_count_report(spark, STAT_TABLES, row_count=warehouse.row_counts())


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables and policies as Parquet and CSV, and profile the exported data."""
    data = Dataset(spark, data_dir)
    tables = data.stored_tables() | {
        "team_policy": data.teams,
        "venue_policy": data.venues,
    }
    path = create_scratch_folder(spark, "export")
    exports.export_tables(tables, path)
    profiles = [
        inventory.column_profiles(exports.read_export(spark, path, file_format)).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format in exports.FORMATS
    ]
    return reduce(DataFrame.unionByName, profiles)


def gated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables only if all nine quality checks pass, and report any failures."""
    data = Dataset(spark, data_dir)
    tables = data.stored_tables()
    path = create_scratch_folder(spark, "export")
    validation = quality.validate(data.base_tables(), LEAGUE.without_floors())
    is_exported = rebuild.export_if_valid(validation, tables, path)
    row_counts = dict(inventory.row_counts(tables).collect())
    export_counts = (
        exports.count_exported_rows(spark, path, "parquet") if is_exported else {}
    )
    return _build_row_count_report(
        spark, tables, row_count=row_counts, exported_rows=export_counts
    ).select(
        "table_name",
        "row_count",
        F.lit(",".join(validation.failed)).alias("failed_checks"),
        "exported_rows",
    )


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a rebuild; report published base table row counts before and after."""
    data = Dataset(spark, data_dir)
    files = data.match_files
    initial_files = files.where(f"modified_at < TIMESTAMP '{DRILL_CUT_OFF}'")
    result = simulate_restart(
        initial_files, files, data.policies, _create_scratch_warehouse(spark)
    )
    return _build_row_count_report(
        spark, BASE_TABLES, rows_before=result.before, rows_after=result.after
    )


def upsert_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six stored match tables, upsert the match files, and summarize each match."""
    data = Dataset(spark, data_dir)
    stored_tables = {name: getattr(data, name) for name in MATCH_TABLES}
    warehouse = _create_scratch_warehouse(spark)
    merges.import_tables(stored_tables, warehouse)
    merges.merge(take_in(data.match_files, data.policies), warehouse)
    return (
        warehouse[merges.MATCH_CHANGES]
        .join(inventory.contents_by_match(warehouse), "match_id", "right")
        .fillna("kept", ["action"])
    )


def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert players from the match files into the stored players table and return the result."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    merges.import_tables({"players": data.players}, warehouse)
    merges.merge(take_in(data.match_files, data.policies), warehouse)
    actions = warehouse[merges.PLAYER_CHANGES].select("player_id", "action")
    return (
        warehouse["players"]
        .join(actions, "player_id", "left")
        .fillna("kept", ["action"])
    )


def refresh_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish career batting totals, then refresh them from the match files."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    merges.publish_batting_totals(data.deliveries, warehouse)
    before = warehouse[merges.BATTING_TOTALS].selectExpr(
        "player_id", "runs AS runs_before"
    )
    merges.merge(take_in(data.match_files, data.policies), warehouse)
    return warehouse[merges.BATTING_TOTALS].join(before, "player_id", "left")


def _create_warehouse_with_stats(spark: SparkSession, data: Dataset) -> Warehouse:
    """Return a scratch warehouse with the stored tables and their statistics, ready for a merge."""
    warehouse = _create_scratch_warehouse(spark)
    policies = data.policies
    merges.import_tables(
        {name: getattr(data, name) for name in STORED_TABLE_NAMES}, warehouse
    )
    rebuild.build_stat_tables({**policies.as_tables(), **warehouse}, warehouse)
    open_ledgers(warehouse, policies, LEAGUE)
    return warehouse


def merge_and_refresh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match files into the stored tables and summarize changes per statistics table."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_stats(spark, data)
    policies = data.policies
    before = {name: warehouse[name] for name in STAT_TABLES}
    counts_before = warehouse.recorded_counts()
    merges.merge_and_refresh(
        take_in(data.match_files, policies), warehouse, policies, LEAGUE
    )
    return _summarize_table_changes(before, counts_before, warehouse)


def leaderboard_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match files and report entries, exits and rank changes on each leaderboard."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_stats(spark, data)
    policies = data.policies
    merges.merge_and_refresh(
        take_in(data.match_files, policies), warehouse, policies, LEAGUE
    )
    return warehouse[BOARD_MOVEMENTS]


def refresh_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-match check counts, merge the files, and report fixed, open or new violations."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    policies = data.policies
    with ActionPool(spark) as pool:
        intake_future = pool.submit(take_in, data.match_files, policies)
        merges.import_tables(
            {name: getattr(data, name) for name in STORED_TABLE_NAMES}, warehouse
        )
        open_ledgers(warehouse, policies, LEAGUE)
    before = warehouse[MATCH_CHECKS]
    merges.merge_and_refresh(intake_future.result(), warehouse, policies, LEAGUE)
    return (
        quality.diff_faults(before, warehouse[MATCH_CHECKS])
        .join(warehouse[merges.MATCH_CHANGES], "match_id", "left")
        .selectExpr("* EXCEPT (action)", "action IS NOT NULL AS has_file")
    )


def withdraw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 26 tables, remove duplicate matches, and summarize the changes per table."""
    data = Dataset(spark, data_dir)
    names = BASE_TABLES | STAT_TABLES
    files = data.match_files
    policies = data.policies
    thresholds = LEAGUE.without_floors()
    warehouse = _create_scratch_warehouse(spark)
    intake = take_in(screening.with_body_digests(files), policies)
    buckets = {"deliveries": estimate_num_buckets(intake.screened)}
    rebuild.load_tables(
        intake, policies, warehouse, names | MENTIONS_TABLE, buckets=buckets
    )
    open_ledgers(warehouse, policies, thresholds)
    before = {name: warehouse[name] for name in names}
    counts_before = warehouse.recorded_counts()
    duplicates = screening.find_duplicate_files(intake.documents).where(
        "match_id != keep_match_id"
    )
    withdrawal.withdraw_matches(duplicates, warehouse, policies, thresholds)
    return _summarize_table_changes(before, counts_before, warehouse)


def rebuild_late_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 26 tables as of 2020, rebuild seasons with late files, and summarize changes."""
    data = Dataset(spark, data_dir)
    names = BASE_TABLES | STAT_TABLES
    files = data.match_files
    policies = data.policies
    thresholds = LEAGUE.without_floors()
    is_late = F.expr(f"modified_at >= TIMESTAMP '{DRILL_CUT_OFF}'")
    warehouse = _create_scratch_warehouse(spark)
    intake = take_in(files, policies)
    # Staged documents are mostly delivery data, so their size approximates the deliveries table's.
    initial_intake = intake.where(~is_late)
    buckets = {"deliveries": estimate_num_buckets(intake.screened)}
    rebuild.load_tables(
        initial_intake, policies, warehouse, names | MENTIONS_TABLE, buckets=buckets
    )
    open_ledgers(warehouse, policies, thresholds)
    before = {name: warehouse[name] for name in names}
    counts_before = warehouse.recorded_counts()
    late_seasons = screening.accepted(intake.screened.where(is_late)).select(
        "info.season"
    )
    rebuild_seasons(intake, late_seasons, warehouse, policies, thresholds)
    return _summarize_table_changes(before, counts_before, warehouse)


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26 tables in a catalog database and return its manifest as a new session sees it."""
    data = Dataset(spark, data_dir)
    db_name = f"cricket_{uuid.uuid4().hex}"
    rebuild.build_database(
        data.match_files,
        data.policies,
        db_name,
        create_scratch_folder(spark, "database"),
    )
    return database.build_manifest(spark, db_name)


def innings_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored tables bucketed by match, then summarize each innings without a shuffle."""
    data = Dataset(spark, data_dir)
    db_name = f"cricket_{uuid.uuid4().hex}"
    stored_tables = {
        n: getattr(data, n) for n in ("matches", "innings", "deliveries", "dismissals")
    }
    database.publish_database(
        stored_tables, db_name, create_scratch_folder(spark, "database")
    )
    tables = database.open_database(spark, db_name)
    return scorecards.summarize_innings(
        tables["innings"], **build_innings_tables(tables)
    )


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match files and report row counts recorded on write alongside those read back."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    merges.import_tables(
        {name: getattr(data, name) for name in STORED_TABLE_NAMES}, warehouse
    )
    counts = {"rows_before": warehouse.recorded_counts()}
    merges.merge(take_in(data.match_files, data.policies), warehouse)
    counts |= {
        "recorded_rows": warehouse.recorded_counts(),
        "read_rows": warehouse.row_counts(),
    }
    return _build_row_count_report(spark, STORED_TABLE_NAMES, **counts)


def _build_partition_report(
    export: season_export.SeasonExport, *also: Column
) -> DataFrame:
    """Return the row count, match count and control total per exported table and partition."""
    tables = {name: export.whole(name) for name in export.tables}
    row_totals = [
        table.selectExpr(
            f"'{name}' AS table_name",
            "portion",
            "match_id",
            f"{differences.row_total(table, 'bigint')} AS total",
        )
        for name, table in tables.items()
    ]
    return (
        reduce(DataFrame.union, row_totals)
        .groupBy("table_name", "portion")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("match_id").alias("matches"),
            F.sum("total").alias("bigint_sum"),
        )
        .join(export.portions, "portion")
        .select(
            "table_name",
            "season",
            "orphans",
            "row_count",
            "matches",
            "bigint_sum",
            *also,
        )
    )


def export_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored match tables partitioned by season and summarize each written partition."""
    data = Dataset(spark, data_dir)
    path = create_scratch_folder(spark, "export")
    tables = {STORED_TABLE_NAMES[name]: getattr(data, name) for name in MATCH_TABLES}
    season_export.export_by_season(tables, data.matches, path)
    return _build_partition_report(season_export.SeasonExport(spark, path))


def refresh_season_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables by season, then rewrite only the seasons the match files affect.

    Return a summary of each partition as read back after the refresh, with a ``rewritten`` flag.
    """
    data = Dataset(spark, data_dir)
    path = create_scratch_folder(spark, "export")
    season_export.export_by_season(
        {n: getattr(data, n) for n in MATCH_TABLES}, data.matches, path
    )
    documents = take_in(data.match_files, data.policies).documents
    incoming_tables = {
        name: spec.build(documents) for name, spec in MATCH_TABLES.items()
    }
    affected_partitions = season_export.refresh_seasons(
        incoming_tables, documents, path
    )
    is_rewritten = F.col("portion").isin(affected_partitions).alias("rewritten")
    return _with_stored_names(
        _build_partition_report(season_export.SeasonExport(spark, path), is_rewritten)
    )


def restore_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a file for each stored match that round-trips exactly, and count its contents."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark, "restored")
    documents = restoration.restore_match_files(
        data.base_tables(), data.policies, output_dir
    ).documents
    flattened = {name: spec.build(documents) for name, spec in MATCH_TABLES.items()}
    match_counts = inventory.contents_by_match(flattened, runs="total")
    return match_counts.join(
        data.matches.select("match_id"), "match_id", "right"
    ).selectExpr(
        "match_id",
        "match_rows IS NOT NULL AS restored",
        "* EXCEPT (match_id, match_rows, total_runs)",
        "total_runs AS runs",
    )


def look_up_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the players table by name and look up each name on the most-runs leaderboard."""
    path = f"{create_scratch_folder(spark, 'names')}/index"
    name_index.write_name_index(Dataset(spark, data_dir).players, path)
    names = {row.display_name for row in lb_most_runs(spark, data_dir).collect()}
    return name_index.look_up_names(spark, path, names)


def diff_corrected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and columns a merge would change, per corrected match and stored table."""
    data = Dataset(spark, data_dir)
    intake = take_in(data.match_files, data.policies)
    report = preview.preview_corrections(
        intake, data.base_tables(), _create_scratch_warehouse(spark)
    )
    return _with_stored_names(report)


def quarantine_broken_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored matches that fail a check; report each match's status and row counts."""
    tables = Dataset(spark, data_dir).base_tables()
    output_dir = create_scratch_folder(spark, "triage")
    result = triage.quarantine_broken_matches(
        tables, LEAGUE.without_floors(), output_dir
    )
    failures = [
        result.quarantined[name].select("match_id", "failed_checks")
        for name in MATCH_TABLES
    ]
    quarantined = (
        reduce(DataFrame.union, failures)
        .distinct()
        .selectExpr("match_id", "'quarantined' AS status", "failed_checks")
        .join(inventory.contents_by_match(result.quarantined), "match_id")
    )
    released_columns = {"status": F.lit("released"), "failed_checks": F.lit("")}
    released = inventory.contents_by_match(result.released).withColumns(
        released_columns
    )
    return quarantined.unionByName(released).drop("batter_runs")


def restate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored tables with current franchise and player IDs, and count each change."""
    data = Dataset(spark, data_dir)
    report = restatement.restate_identities(
        data.base_tables(), data.teams, _create_scratch_warehouse(spark)
    )
    return _with_stored_names(report)
