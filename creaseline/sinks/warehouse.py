"""Named Parquet tables that are published together atomically.

Spark writes to uniquely named folders, and a small numbered manifest in ``_releases`` then commits
them. Until that manifest exists, readers see the previous release. A job that fails at any point
therefore needs no rollback, and readers never see uncommitted rows. Each full build has its own
parent folder for its tables, so a table path never mixes rows from two builds.

A process deletes the superseded folders that it wrote itself, one release later. Files written by
an earlier process are never deleted; ``leftovers`` lists them for manual cleanup.

A warehouse supports only one writer at a time.
"""

import math
import uuid
from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from creaseline.errors import ConfigurationError
from creaseline.runtime.filesystem import Folder, OwnedEntries
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.session import with_settings
from creaseline.runtime.sizing import planned_bytes
from creaseline.sinks.counting import count_rows, counted
from creaseline.sinks.layout import (
    BUCKET_BYTES,
    MOST_OPEN_FILES,
    Bucketing,
    Layout,
    estimate_num_buckets,
    version_folder,
    partition_folder,
)

# Rows per bucket at which a separate Spark job becomes cheaper than shuffling and sorting them.
ROWS_WORTH_A_JOB = 250_000

_ALL_BUCKETS_AT_ONCE = {
    # Spark falls back to sorting as soon as it reaches this number of open files.
    "spark.sql.maxConcurrentOutputFileWriters": MOST_OPEN_FILES + 1,
    # Each open file buffers one row group in memory.
    "parquet.block.size": 4 * 1024 * 1024,
}


def _release_file_path(release_number: int) -> str:
    return f"_releases/{release_number:010d}.json"


class BuildTables(Mapping[str, DataFrame]):
    """Maps a build's table names to DataFrames read from the folders listed in their layouts."""

    def __init__(
        self, spark: SparkSession, folder: Folder, build: str, layouts: Mapping
    ):
        self.spark = spark
        self.folder = folder
        self.build = build
        self.layouts: Mapping[str, Layout] = layouts

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.layouts[name])

    def __contains__(self, name: object) -> bool:
        return name in self.layouts

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.layouts))

    def __len__(self) -> int:
        return len(self.layouts)

    def recorded_counts(self) -> dict[str, int]:
        """Return each table's row count as recorded at write time."""
        return {name: self.layouts[name].rows for name in self}

    def bucketing(self, name: str) -> Bucketing | None:
        """Return the table's bucketing spec, or None if it is unbucketed or doesn't exist yet."""
        return self.layouts[name].bucketing if name in self else None

    def bucketed_like(self, name: str, key: str, by_season: bool = False) -> Bucketing:
        """Return a bucketing spec on ``key`` for a table of about the same size as ``name``."""
        current = self.bucketing(name)
        return Bucketing(
            key,
            max(current.count if current else 1, estimate_num_buckets(self[name])),
            by_season,
        )

    def buckets_of(self, name: str, buckets: Collection[int]) -> DataFrame:
        """Read only the given buckets of a table."""
        return self._read(name, self.layouts[name].only(buckets))

    def near(self, name: str, ids: DataFrame) -> DataFrame:
        """Read only the buckets that can contain ``ids``, or the whole table if unbucketed."""
        bucketing = self.bucketing(name)
        return (
            self.buckets_of(name, bucketing.touched_by(ids))
            if bucketing
            else self[name]
        )

    def _read(self, name: str, layout: Layout) -> DataFrame:
        return layout.read(self.spark, f"{self.folder.path}/{self.build}/{name}")


class Warehouse(BuildTables):
    """The tables under ``root``, as of the latest release loaded by this instance.

    A reader that falls more than one release behind the writer must reopen the warehouse.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, Folder(spark, root), build="", layouts={})
        self.root = self.folder.path
        self.own = OwnedEntries(self.folder, "warehouse")
        self.seal: str | None = None
        self._number = 0
        self._last_batch = -1
        self._views: set[str] = set()
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse, raising if it has no published tables."""
        warehouse = cls(spark, root)
        if not warehouse:
            raise ConfigurationError(f"No tables have been published in {root}.")
        return warehouse

    def folders(self, name: str) -> list[str]:
        """Return the fully qualified paths of the folders containing a table's Parquet files."""
        return self.layouts[name].folders(self.folder.address(f"{self.build}/{name}"))

    def row_counts(self) -> dict[str, int]:
        """Count the rows that can be read back from each table."""
        folders = {name: self.folders(name) for name in self}
        return count_rows(self.spark.read.format("parquet"), folders, depth=3)

    def damaged(self) -> dict[str, tuple[int, int]]:
        """Return the recorded and actual row counts of each table where the two differ."""
        recorded = self.recorded_counts()
        actual = self.row_counts()
        return {n: (recorded[n], actual[n]) for n in self if recorded[n] != actual[n]}

    def register(self, open_tables: Mapping[str, DataFrame] | None = None) -> None:
        """Register the tables as temp views for ``spark.sql``, now and after each release.

        DataFrames in ``open_tables`` are reused to avoid listing their files again.
        """
        self._name(self.keys(), ChainMap(open_tables or {}, self))

    def refresh(self) -> None:
        """Load the latest release if it is newer than the one currently loaded."""
        latest_path = max(
            self.folder.find("_releases/*.json"), default=_release_file_path(0)
        )
        release_number = int(
            latest_path.removeprefix("_releases/").removesuffix(".json")
        )
        if release_number > self._number:
            self._adopt(release_number, self.folder.read_json(latest_path))

    def has_applied(self, batch: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        self.refresh()
        return batch <= self._last_batch

    def leftovers(self) -> list[str]:
        """List orphaned folders and manifests. Call this only while no job is writing."""
        version_glob = f"{self.build}/*/{version_folder('*')}"
        patterns = ("_releases/*.json", "build-*", version_glob, f"{version_glob}/*=*")
        unused = {name for pattern in patterns for name in self.folder.find(pattern)}
        unused -= self._entries()
        return sorted(
            f"{self.root}/{n}" for n in unused if n.rpartition("/")[0] not in unused
        )

    def compact(self) -> None:
        """Rewrite every table, merging appended parts and adding buckets to fit its size."""

        def compact_table(name: str) -> None:
            if current := self.bucketing(name):
                release.write(
                    name,
                    self[name],
                    self.bucketed_like(name, current.key, current.by_season),
                )
            else:
                release.write(name, self[name].hint("rebalance"))

        self.refresh()
        with self.release(keep_others=False, seal=self.seal) as release:
            parallel_map(self.spark, compact_table, self)

    @contextmanager
    def release(
        self,
        keep_others: bool = True,
        batch: int | None = None,
        seal: str | None = None,
    ) -> Iterator["Release"]:
        """Atomically publish the tables written in the block, or none of them if it raises.

        With ``keep_others=False`` they form a new build that replaces all existing tables. A stream
        passes its ``batch`` ID, which is saved in the manifest. A job can mark the tables as
        validated with a ``seal``, which the next release invalidates.
        """
        self.refresh()
        if keep_others and self.build:
            release = Release(self, self.build, self.layouts)
        else:
            release = Release(self, f"build-{uuid.uuid4().hex}", {})
        yield release
        if keep_others and not release.written:
            return
        previous_entries = self._entries() if keep_others else set()
        manifest = {
            "build": release.build,
            "last_batch": self._last_batch if batch is None else batch,
            "seal": seal,
            "tables": {
                name: layout.to_json() for name, layout in release.layouts.items()
            },
        }
        self.folder.add_json(_release_file_path(self._number + 1), manifest)
        self._adopt(self._number + 1, manifest)
        self.own.add(_release_file_path(self._number))
        if self._views:
            self._name(release.written, self)
        self.own.retire(keep=previous_entries | self._entries())

    def _adopt(self, release_number: int, manifest: dict) -> None:
        if "build" not in manifest:
            raise ConfigurationError(
                f"{self.root} has an older layout. Rebuild in a new folder."
            )
        self._number, self._last_batch = release_number, manifest["last_batch"]
        self.build, self.seal = manifest["build"], manifest["seal"]
        self.layouts = {
            name: Layout.from_json(table) for name, table in manifest["tables"].items()
        }

    def _name(self, names: Collection[str], tables: Mapping[str, DataFrame]) -> None:
        for name in self._views - self.keys():
            self.spark.catalog.dropTempView(name)
        self._views = set(self)
        parallel_map(
            self.spark, lambda name: tables[name].createOrReplaceTempView(name), names
        )

    def _entries(self) -> set[str]:
        """Return the relative paths referenced by the current release."""
        paths = {_release_file_path(self._number), self.build}
        for table, layout in self.layouts.items():
            table_path = f"{self.build}/{table}"
            part_paths = layout.folders(table_path)
            paths.update(
                [table_path],
                part_paths,
                (part.rpartition("/")[0] for part in part_paths),
            )
        return paths


class Release(BuildTables):
    """The pending tables of a warehouse's next release. Each table may be written only once.

    Every write method returns the rows that it wrote, read back from the new files. Until the
    release is committed, ``published`` still exposes the previous state of the tables.

    Rows are shuffled by bucket before writing. The shuffle can be skipped if the caller passes a
    ``source``: a scan of similar size from which the rows are derived without a shuffle.
    """

    def __init__(
        self, published: Warehouse, build: str, base_layouts: Mapping[str, Layout]
    ):
        self.published = published
        self.written: dict[str, Layout] = {}
        layouts = ChainMap(self.written, base_layouts)
        super().__init__(published.spark, published.folder, build, layouts)
        if build != published.build:
            published.own.add(build, shared=True)

    def write(
        self,
        name: str,
        rows: DataFrame,
        bucketing: Bucketing | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Create or fully overwrite a table."""
        return self._read(
            name, self._record(name, self._store(name, rows, bucketing, source))
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unbucketed table as a new part, creating the table if needed."""
        if self.bucketing(name):
            raise ValueError(f"{name} has buckets; rewrite them instead of appending.")
        existing = self.layouts.get(name)
        part = max(existing.copies) + 1 if existing else 0
        return self._read(
            name, self._record(name, self._store(name, rows, part=part), existing)
        )

    def rewrite(
        self,
        name: str,
        rows: DataFrame,
        buckets: Collection[int],
        retain_filter: Callable[[DataFrame, int | None], DataFrame] | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the given buckets of a published table with ``rows``.

        Existing rows in those buckets are retained only if they pass ``retain_filter``. The filter
        also receives the bucket number when it is applied to one bucket at a time, otherwise None.
        The returned DataFrame may or may not include the retained rows.
        """
        if not self.bucketing(name):
            raise ValueError(f"{name} is not a table with buckets.")
        old_layout, new_df = self.layouts[name], None
        if retain_filter:
            written, new_df = self._store_beside(
                name, rows, buckets, retain_filter, source
            )
        else:
            written = self._store(name, rows, old_layout.bucketing, source)
        if written.copies.keys() - buckets:
            raise ValueError(
                f"A row of {name} falls outside the buckets being rewritten."
            )
        unchanged = old_layout.only(old_layout.copies.keys() - buckets)
        unchanged_count = (
            old_layout.rows - self.buckets_of(name, buckets).count()
            if unchanged.copies
            else 0
        )
        self._record(name, written, replace(unchanged, rows=unchanged_count))
        return self._read(name, written) if new_df is None else new_df

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result. It is deleted when the release is published."""
        return self._read("staged", self._store("staged", rows))

    def _record(
        self, name: str, written: Layout, retained: Layout | None = None
    ) -> Layout:
        if name in self.written:
            raise ValueError(f"{name} was already written in this release.")
        versions, row_count = (retained.copies, retained.rows) if retained else ({}, 0)
        versions = versions | written.copies
        row_count = row_count + written.rows
        self.written[name] = replace(written, copies=versions, rows=row_count)
        return written

    def _store_beside(
        self,
        name: str,
        rows: DataFrame,
        buckets: Collection[int],
        retain_filter: Callable[[DataFrame, int | None], DataFrame],
        source: DataFrame | None,
    ) -> tuple[Layout, DataFrame]:
        """Write new and retained rows; return their layout and a scan of the files with new rows.

        The retained rows of large buckets are written to separate files to avoid reshuffling them.
        """
        old_layout = self.layouts[name]
        existing_df = self.buckets_of(name, buckets)
        has_large_buckets = (
            1 < old_layout.bucketing.count <= old_layout.rows // ROWS_WORTH_A_JOB
        )
        if not has_large_buckets or rows.dtypes != existing_df.dtypes:
            merged_layout = self._store(
                name, retain_filter(existing_df, None).union(rows), old_layout.bucketing
            )
            return merged_layout, self._read(name, merged_layout)

        def write_retained_rows(bucket: int) -> int:
            bucket_df = self.buckets_of(name, [bucket])
            num_files = max(math.ceil(planned_bytes(bucket_df) / BUCKET_BYTES), 1)
            observed_df, get_count = counted(
                retain_filter(bucket_df, bucket).coalesce(num_files)
            )
            part_path = f"{self.build}/{name}/{partition_folder(bucket, version)}"
            self.published.own.add(part_path)
            observed_df.write.parquet(f"{self.folder.path}/{part_path}", mode="append")
            return get_count()

        version = uuid.uuid4().hex
        new_layout = self._store(name, rows, old_layout.bucketing, source, copy=version)
        # Spark lists files when the DataFrame is created, so this excludes those appended below.
        new_df = self._read(name, new_layout)
        retained_counts = parallel_map(
            self.spark, write_retained_rows, old_layout.only(buckets).copies
        )
        versions = new_layout.copies | dict.fromkeys(retained_counts, version)
        total_rows = new_layout.rows + sum(retained_counts.values())
        return (
            Layout(existing_df.schema, old_layout.bucketing, versions, total_rows),
            new_df,
        )

    def _store(
        self,
        name: str,
        rows: DataFrame,
        bucketing: Bucketing | None = None,
        source: DataFrame | None = None,
        part: int = 0,
        copy: str | None = None,
    ) -> Layout:
        """Write rows to a new version folder, as a single part or partitioned by bucket."""
        table_path, copy = f"{self.build}/{name}", copy or uuid.uuid4().hex
        version_path = f"{table_path}/{version_folder(copy)}"
        if not self.folder.exists(table_path):
            self.published.own.add(table_path, shared=True)
        self.published.own.add(version_path)
        if not bucketing or bucketing.count == 1:
            observed_df, get_count = counted(rows)
            observed_df.write.parquet(
                f"{self.folder.path}/{table_path}/{partition_folder(part, copy)}"
            )
            return Layout(rows.schema, bucketing, {part: copy}, get_count())
        bucketed_df = rows.withColumn("table_part", bucketing.bucket())
        if source is not None and bucketing.can_be_filled_from(source):
            bucketed_df = with_settings(bucketed_df, _ALL_BUCKETS_AT_ONCE)
        else:
            bucketed_df = bucketed_df.hint("rebalance", "table_part")
        observed_df, get_count = counted(bucketed_df)
        observed_df.write.parquet(
            f"{self.folder.path}/{version_path}", partitionBy="table_part"
        )
        part_paths = self.folder.find(f"{version_path}/table_part=*")
        self.published.own.add(*part_paths)
        versions = {int(folder.rpartition("=")[2]): copy for folder in part_paths}
        return Layout(rows.schema, bucketing, versions, get_count())
