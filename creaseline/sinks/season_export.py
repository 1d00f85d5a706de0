"""An export partitioned by table and season, so readers fetch only the data they need.

A label such as '2007/08' is not a valid folder name, and a store may not distinguish '2007 ' from
'2007'. Tables are therefore partitioned by a path-safe ``portion`` column, and the small
``portions`` lookup table maps each partition value to its exact label.

Files are immutable. A refresh writes the affected seasons to a new folder, then updates the index
to point readers there for those seasons.
"""

import uuid
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.errors import ConfigurationError, IncompleteExportError
from creaseline.functions.labels import season_year
from creaseline.runtime.filesystem import Folder, OwnedEntries
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_ids_if_small, broadcast_if_small

# Records the schemas and folder of the latest full export, and folders of seasons refreshed since.
INDEX_FILE = "by_season.json"
PARTITIONS = "portions"
# Partition value and display label for rows whose match is not stored.
ORPHANS, NO_SEASON = "orphans", "*"


def _season_partition_value(label: Column) -> Column:
    """Return '2007-08' for the season '2007/08', or a hash for a nonstandard label."""
    sanitized = F.translate(label, "/", "-")
    digest = F.concat(F.lit("other-"), F.sha2(label, 256))
    return F.nvl2(season_year(label), sanitized, digest)


def _with_season_partition(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the ``portion`` partition column, derived from the season of each row's match."""
    match_partitions = matches.select(
        "match_id", _season_partition_value(F.col("season")).alias("portion")
    )
    joined_df = df.join(broadcast_if_small(match_partitions), "match_id", "left")
    return joined_df.fillna(ORPHANS, ["portion"]).select(*df.columns, "portion")


def _write(
    folder: Folder, partitioned_tables: Mapping[str, DataFrame], seasons: DataFrame
) -> str:
    """Write the tables and the labels of all ``seasons`` to a new folder, and return its name."""
    spark = seasons.sparkSession
    export_dir = f"export-{uuid.uuid4().hex}"
    OwnedEntries(folder, "seasons").add(export_dir)

    def write_table(name: str) -> None:
        df = partitioned_tables[name].hint("rebalance", "portion")
        df.write.parquet(f"{folder.path}/{export_dir}/{name}", partitionBy="portion")

    parallel_map(spark, write_table, partitioned_tables)
    labels = (
        seasons.select("season")
        .distinct()
        .withColumn("portion", _season_partition_value(F.col("season")))
    )
    labels = labels.union(spark.range(1).select(F.lit(NO_SEASON), F.lit(ORPHANS)))
    derived_columns = {
        "season_year": season_year(),
        "orphans": F.col("portion") == ORPHANS,
    }
    labels.withColumns(derived_columns).write.parquet(
        f"{folder.path}/{export_dir}/{PARTITIONS}"
    )
    return export_dir


def _publish_index(folder: Folder, index: dict) -> None:
    folder.write_json(INDEX_FILE, index)
    referenced_dirs = [index["folder"], index["labels"], *index["revised"].values()]
    OwnedEntries(folder, "seasons").retire(keep=referenced_dirs)


def export_by_season(
    tables: Mapping[str, DataFrame], matches: DataFrame, path: str
) -> None:
    """Export tables that have a ``match_id``, unchanged and partitioned by the match's season.

    Files are written to a new folder, ``<path>/export-<id>/<table>/portion=<season>``, which
    replaces the previous export once complete. That export is deleted only if this process wrote it.
    """
    folder = Folder(matches.sparkSession, path)
    export_dir = _write(
        folder,
        {name: _with_season_partition(df, matches) for name, df in tables.items()},
        matches,
    )
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    _publish_index(
        folder,
        {"folder": export_dir, "labels": export_dir, "revised": {}, "tables": schemas},
    )


def refresh_seasons(
    tables: Mapping[str, DataFrame], match_ids: DataFrame, path: str
) -> list[str]:
    """Incrementally refresh an export with inserted, updated or deleted matches.

    ``tables`` must be the exported tables, including ``matches``, but need only contain the current
    rows for ``match_ids``. Only the old and new partitions of those matches are rewritten, and
    their names are returned. From other partitions, only the match IDs are read. The refresh is
    atomic and idempotent, and preserves the export's existing columns.
    """
    spark = match_ids.sparkSession
    export = SeasonExport(spark, path)
    folder = Folder(spark, path)
    if "matches" not in tables or set(tables) != set(export.tables):
        raise ConfigurationError(
            f"A refresh needs matches and all tables of {folder.path}."
        )
    changed_ids = broadcast_ids_if_small(
        materialize(match_ids.select("match_id").distinct(), "changed")
    )

    def filter_changed(df: DataFrame) -> DataFrame:
        return df.join(changed_ids, "match_id", "left_semi")

    def stage_updates(name: str) -> DataFrame:
        return materialize(
            _with_season_partition(filter_changed(tables[name]), matches), "arrived"
        )

    def merge_updates(name: str) -> DataFrame:
        existing_df = export.whole(name).where(
            F.col("portion").isin(affected_partitions)
        )
        unchanged_df = existing_df.join(changed_ids, "match_id", "left_anti").select(
            *existing_df.columns
        )
        return unchanged_df.union(updates[name].select(*existing_df.columns))

    matches = materialize(
        filter_changed(tables["matches"]).select("match_id", "season"), "arrived"
    )
    updates = parallel_map(spark, stage_updates, tables)
    # A match's existing rows are in the same partition as its matches row, or in the orphans one.
    orphan_dfs = [
        export.whole(name).where(F.col("portion") == ORPHANS) for name in tables
    ]
    changed_dfs = [
        *updates.values(),
        *map(filter_changed, [export.whole("matches"), *orphan_dfs]),
    ]
    partitions_df = reduce(
        DataFrame.union, (df.select("portion") for df in changed_dfs)
    ).distinct()
    affected_partitions = sorted(row.portion for row in partitions_df.collect())
    if affected_partitions:
        merged_tables = {name: merge_updates(name) for name in tables}
        other_seasons = export.portions.where(
            ~F.col("portion").isin(ORPHANS, *affected_partitions)
        ).select("season")
        export_dir = _write(
            folder,
            merged_tables,
            other_seasons.union(merged_tables["matches"].select("season")),
        )
        partition_dirs = export.revised | dict.fromkeys(affected_partitions, export_dir)
        _publish_index(
            folder, export.index | {"labels": export_dir, "revised": partition_dirs}
        )
    return affected_partitions


class SeasonExport:
    """Reader for a completed season export that restores the original column types."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        if not folder.exists(INDEX_FILE):
            raise IncompleteExportError(
                f"{folder.path} holds no finished export by season."
            )
        self._spark = spark
        self._path = folder.path
        self.index = folder.read_json(INDEX_FILE)
        self.tables: list[str] = list(self.index["tables"])
        self.revised: dict[str, str] = self.index.get("revised", {})
        labels_dir = self.index.get("labels", self.index["folder"])
        self.portions = spark.read.parquet(f"{self._path}/{labels_dir}/{PARTITIONS}")

    def whole(self, table: str) -> DataFrame:
        """Read all rows of a table, including the ``portion`` partition column."""
        schema = StructType.fromJson(self.index["tables"][table]).add(
            "portion", "string"
        )

        def read_table(export_dir: str) -> DataFrame:
            return self._spark.read.schema(schema).parquet(
                f"{self._path}/{export_dir}/{table}"
            )

        df = read_table(self.index["folder"]).where(
            ~F.col("portion").isin(list(self.revised))
        )
        for export_dir in sorted(set(self.revised.values())):
            partitions = [
                partition
                for partition, location in self.revised.items()
                if location == export_dir
            ]
            df = df.union(
                read_table(export_dir).where(F.col("portion").isin(partitions))
            )
        return df

    def of_seasons(self, table: str, labels: Collection[str]) -> DataFrame:
        """Read a table's rows for these exact season labels, without opening any other files."""
        partition_values = [_season_partition_value(F.lit(label)) for label in labels]
        return (
            self.whole(table)
            .where(F.col("portion").isin(partition_values))
            .drop("portion")
        )

    def where(self, table: str, condition: Column | str) -> DataFrame:
        """Read a table's partitions that satisfy a condition on ``season, season_year, orphans``.

        Spark finds the matching partitions first and skips the rest (dynamic partition pruning).
        """
        matching_partitions = broadcast_if_small(
            self.portions.where(condition).select("portion")
        )
        return (
            self.whole(table)
            .join(matching_partitions, "portion", "left_semi")
            .drop("portion")
        )
