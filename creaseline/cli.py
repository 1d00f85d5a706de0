"""Build, merge, validate, export and query ball-by-ball cricket tables."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from creaseline.errors import ConfigurationError, CreaselineError, QualityError
from creaseline.operators.quality import Thresholds, Validation, validate
from creaseline.plans import merges, rebuild, restoration, season_rebuild, withdrawal
from creaseline.plans.intake import take_in
from creaseline.plans.tables import BASE_TABLES, MATCH_TABLES, STAT_TABLES
from creaseline.queries.catalogue import get_all_queries
from creaseline.runtime.session import build_session
from creaseline.sinks import database, exports, name_index, season_export
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.match_files import open_match_files
from creaseline.sources.policies import read_policies


def _parse_thresholds(args: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )


def _print_row_counts(warehouse: Warehouse) -> None:
    for name, row_count in warehouse.recorded_counts().items():
        print(f"{row_count:>15,}  {name}")


def _print_export_paths(spark: SparkSession, path: str) -> None:
    for file_format in exports.FORMATS:
        folder = min(exports.get_table_folders(spark, path, file_format).values())
        print(f"Exported to {folder.rpartition('/')[0]}")


def _get_serving_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the consumer-facing tables, excluding the ledger and quarantine tables."""
    return {
        name: warehouse[name] for name in BASE_TABLES | STAT_TABLES if name in warehouse
    }


def _print_validation_report(validation: Validation) -> None:
    validation.raise_on_failure()
    print(validation)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all 26 tables from the match files, then validate and export them."""
    policies = read_policies(spark, args.teams, args.venues)
    result = rebuild.rebuild(
        spark,
        args.matches,
        policies,
        _parse_thresholds(args),
        args.output,
        strict=args.strict,
        buckets=args.buckets,
        keep_mentions=args.keep_mentions,
    )
    _print_row_counts(result.warehouse)
    _print_validation_report(result.validation)
    _print_export_paths(spark, result.export_path)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new and corrected matches, recompute affected statistics and validate the result."""
    warehouse = Warehouse.open(spark, args.warehouse)
    policies = read_policies(spark, args.teams, args.venues)
    ingested = take_in(open_match_files(spark, args.matches), policies, args.strict)
    validation = merges.merge_and_refresh(
        ingested, warehouse, policies, _parse_thresholds(args)
    )
    _print_row_counts(warehouse)
    _print_validation_report(validation)


def _delete_matches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete matches, recompute affected statistics and validate the result."""
    warehouse = Warehouse.open(spark, args.warehouse)
    policies = read_policies(spark, args.teams, args.venues)
    match_ids = spark.createDataFrame(zip(args.match_id), "match_id string")
    validation = withdrawal.withdraw_matches(
        match_ids, warehouse, policies, _parse_thresholds(args)
    )
    _print_row_counts(warehouse)
    _print_validation_report(validation)


def _rebuild_seasons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the given seasons from their files, recompute affected statistics and validate."""
    warehouse = Warehouse.open(spark, args.warehouse)
    policies = read_policies(spark, args.teams, args.venues)
    ingested = take_in(open_match_files(spark, args.matches), policies, args.strict)
    seasons = spark.createDataFrame(zip(args.season), "season string")
    if args.dry_run:
        changes = season_rebuild.compute_season_changes(
            ingested.documents, seasons, warehouse["matches"]
        )
        _save_or_show(changes.orderBy(changes.action.desc(), "match_id"), args)
        return
    thresholds = _parse_thresholds(args)
    validation = season_rebuild.rebuild_seasons(
        ingested, seasons, warehouse, policies, thresholds
    )
    _print_row_counts(warehouse)
    _print_validation_report(validation)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a warehouse, choosing file and bucket counts for its current size."""
    Warehouse.open(spark, args.warehouse).compact()


def _list_orphan_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphan files from earlier runs in a warehouse or export."""
    export_orphans = exports.leftovers(spark, args.export) if args.export else []
    for path in Warehouse(spark, args.warehouse).leftovers() + export_orphans:
        print(path)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a warehouse's tables for missing rows and run the nine data-quality checks."""
    warehouse = Warehouse.open(spark, args.warehouse)
    if mismatches := warehouse.damaged().items():
        lines = (
            f"{name} has {actual} rows of {expected} written."
            for name, (expected, actual) in mismatches
        )
        raise QualityError("\n".join(lines))
    _print_validation_report(validate(warehouse, _parse_thresholds(args)))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a warehouse's tables as Parquet and CSV if all checks pass."""
    warehouse = Warehouse.open(spark, args.warehouse)
    validation = validate(warehouse, _parse_thresholds(args))
    rebuild.export_if_valid(validation, _get_serving_tables(warehouse), args.output)
    _print_validation_report(validation)
    _print_export_paths(spark, args.output)


def _export_seasons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the six match tables as Parquet, partitioned by season."""
    warehouse = Warehouse.open(spark, args.warehouse)
    tables = {name: warehouse[name] for name in MATCH_TABLES}
    season_export.export_by_season(tables, tables["matches"], args.output)


def _refresh_seasons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-export the season partitions of the given matches (default: those of the latest merge)."""
    warehouse = Warehouse.open(spark, args.warehouse)
    if args.match_id:
        match_ids = spark.createDataFrame(zip(args.match_id), "match_id string")
    elif merges.MATCH_CHANGES in warehouse:
        match_ids = warehouse[merges.MATCH_CHANGES]
    else:
        raise ConfigurationError(
            f"Nothing was merged into {warehouse.root}. Name the matches."
        )
    tables = {name: warehouse.near(name, match_ids) for name in MATCH_TABLES}
    print(*season_export.refresh_seasons(tables, match_ids, args.output), sep="\n")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the tables to a Spark catalog database, bucketed by match."""
    tables = _get_serving_tables(Warehouse.open(spark, args.warehouse))
    database.publish_database(tables, args.database, args.output)
    manifest = database.build_manifest(spark, args.database).drop(
        "column_names", "column_types"
    )
    manifest.orderBy("table_name").show(len(tables), truncate=False)


def _restore_match_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconstruct match files from a warehouse and show the matches that can't be restored."""
    policies = read_policies(spark, args.teams, args.venues)
    tables = Warehouse.open(spark, args.warehouse)
    restoration.restore_match_files(tables, policies, args.output).unrestored.show(
        truncate=False
    )


def _index_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the index of player names and aliases used by the find command."""
    name_index.write_name_index(
        Warehouse.open(spark, args.warehouse)["players"], args.output
    )


def _find_players(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up players by exact name or alias."""
    _save_or_show(name_index.look_up_names(spark, args.index, args.name), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on a warehouse's tables."""
    Warehouse.open(spark, args.warehouse).register()
    _save_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    _save_or_show(get_all_queries()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    policies = argparse.ArgumentParser(add_help=False)
    policies.add_argument(
        "--teams", required=True, help="team policy, as .json or Parquet"
    )
    policies.add_argument(
        "--venues", required=True, help="venue policy, as .json or Parquet"
    )

    files = argparse.ArgumentParser(add_help=False, parents=[policies])
    files.add_argument(
        "--matches", required=True, help="folder of match files, or packed .parquet"
    )
    files.add_argument(
        "--strict", action="store_true", help="stop if any file is rejected"
    )

    checks = argparse.ArgumentParser(add_help=False)
    checks.add_argument(
        "--franchises", required=True, type=int, help="exact number of franchises"
    )
    checks.add_argument(
        "--rebranded-franchise", required=True, help="id of one that was renamed"
    )
    floor_labels = {
        "rebranded": "matches of that franchise",
        "matches": "matches",
        "deliveries": "balls",
    }
    for name, label in floor_labels.items():
        checks.add_argument(
            f"--{name}-floor",
            type=int,
            default=0,
            metavar="N",
            help=f"require over N {label}",
        )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the <output>/warehouse of a rebuild"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="folder to write to")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--rows", type=int, default=20, help="rows to print")
    result.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="creaseline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        command.set_defaults(run=handler)
        return command

    add_arg = add_command("rebuild", _rebuild, files, checks, output).add_argument
    add_arg(
        "--buckets", type=int, help="split tables now instead of at the first merge"
    )
    add_arg(
        "--keep-mentions", action="store_true", help="for withdraw and rebuild-seasons"
    )
    add_command("merge", _merge, files, warehouse, checks)
    add_command("withdraw", _delete_matches, policies, warehouse, checks).add_argument(
        "match_id", nargs="+"
    )
    add_arg = add_command(
        "rebuild-seasons", _rebuild_seasons, files, warehouse, checks, result
    ).add_argument
    add_arg("season", nargs="+", help="exact label, such as 2007/08")
    add_arg(
        "--dry-run",
        action="store_true",
        help="only show what would happen to each match",
    )
    add_command("compact", _compact, warehouse)
    add_command("leftovers", _list_orphan_files, warehouse).add_argument(
        "--export", help="an export's folder"
    )
    add_command("validate", _validate, warehouse, checks)
    add_command("export", _export, warehouse, checks, output)
    add_command("export-seasons", _export_seasons, warehouse, output)
    add_command("refresh-seasons", _refresh_seasons, warehouse, output).add_argument(
        "match_id", nargs="*"
    )
    add_arg = add_command("publish", _publish, warehouse, output).add_argument
    add_arg("--database", required=True, help="name of the database")
    add_command("restore", _restore_match_files, warehouse, policies, output)
    add_command("index-names", _index_names, warehouse, output)
    add_arg = add_command("find", _find_players, result).add_argument
    add_arg("name", nargs="+")
    add_arg("--index", required=True, help="the output of index-names")
    add_command("sql", _sql, warehouse, result).add_argument("statement")
    query = add_command("query", _query, result)
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--data", required=True, help="folder with one Parquet table per input"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the input is rejected or a check fails."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except CreaselineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
