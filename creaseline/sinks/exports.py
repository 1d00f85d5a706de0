"""Exports for other tools: ``parquet/<table>/`` for analysis and ``csv/<table>/`` for download.

CSV files have a header and escape quotes by doubling them. Nulls are written as empty fields, empty
strings as ``""`` and arrays as JSON, so every value round-trips exactly.

Output from another process is never overwritten. If it occupies those folders, the export is
written to a new ``edition-<n>/`` alongside them, and ``index.json`` marks that version as current.
"""

import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType, StructField, StructType

from creaseline.errors import IncompleteExportError
from creaseline.runtime import direct_files
from creaseline.runtime.filesystem import Folder, OwnedEntries
from creaseline.runtime.parallel import ActionPool
from creaseline.runtime.sizing import planned_bytes, spread
from creaseline.sinks.counting import count_rows
from creaseline.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")
# Records an export's version, formats and table schemas. Blank while the export is being replaced.
INDEX_FILE = "index.json"
# Values may contain newlines, so CSV files are not splittable and each is read by a single task.
CSV_ROWS_PER_FILE = 250_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _nested_columns(schema: StructType) -> dict[str, DataType]:
    return {
        f.name: f.dataType for f in schema if not isinstance(f.dataType, AtomicType)
    }


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _write_csv(rows: DataFrame, path: str) -> None:
    json_columns = {name: F.to_json(name) for name in _nested_columns(rows.schema)}
    flat_df = spread(rows, rows.columns[0]).withColumns(json_columns)
    flat_df.write.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(
        path, **_CSV_DIALECT
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    nested_types = _nested_columns(schema)
    fields = [
        StructField(f.name, StringType() if f.name in nested_types else f.dataType)
        for f in schema
    ]
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    flat_df = spark.read.csv(
        path,
        StructType(fields),
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **_CSV_DIALECT,
    )
    return flat_df.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in nested_types.items()}
    )


_WRITERS = {"parquet": _write_parquet, "csv": _write_csv}
_READERS = {"parquet": _read_parquet, "csv": _read_csv}
_BLANK_INDEX = {"edition": None, "formats": [], "tables": {}}


def _read_index(folder: Folder) -> dict:
    return _BLANK_INDEX | (
        folder.read_json(INDEX_FILE) if folder.exists(INDEX_FILE) else {}
    )


def _entry_path(edition: str | None, file_format: str, name: str) -> str:
    return "/".join(filter(None, (edition, file_format, name)))


def _list_unversioned_entries(folder: Folder) -> set[str]:
    return {
        entry for file_format in FORMATS for entry in folder.find(f"{file_format}/*")
    }


def _list_versions(folder: Folder) -> dict[str, int]:
    suffixes = {
        name: name.removeprefix("edition-") for name in folder.find("edition-*")
    }
    return {
        name: int(suffix) for name, suffix in suffixes.items() if suffix.isdecimal()
    }


def _current_entries(index: dict) -> set[str]:
    edition = index["edition"]
    entries = {
        _entry_path(edition, fmt, name)
        for fmt in index["formats"]
        for name in index["tables"]
    }
    return entries | {edition} if edition else entries


def _find_unused_entries(folder: Folder, index: dict) -> list[str]:
    return sorted(
        {*_list_unversioned_entries(folder), *_list_versions(folder)}
        - _current_entries(index)
    )


class Export:
    """An export that accepts tables as they become ready and defers all writes until ``begin``.

    If the tables come from a ``source`` warehouse, their completed Parquet files are copied
    without being decoded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        formats: Sequence[str] = FORMATS,
        source: Warehouse | None = None,
    ):
        self._folder = Folder(spark, path)
        self._formats = formats
        self._source = source
        self._edition: str | None = None
        self._own = OwnedEntries(self._folder, "export")
        self._pool = ActionPool(spark)
        self._lock = threading.Lock()
        self._tables: dict[str, DataFrame] = {}
        self._writes: list[Future] = []
        self._to_copy: list[str] = []
        self.has_begun = False

    def add(self, name: str, rows: DataFrame) -> None:
        """Add a table, and start writing it immediately if the export has begun."""
        with self._lock:
            self._tables[name] = rows
            if self.has_begun:
                self._start(name)

    def begin(self) -> None:
        """Prepare the output folder and start writing.

        A previous export from this process is removed. If another process wrote it, a new version
        is created alongside it.
        """
        with self._lock:
            self._make_room()
            if self._source is not None:
                locations = self._source.folder.address(), self._folder.address()
                self._source = (
                    self._source if direct_files.is_reachable(*locations) else None
                )
            self.has_begun = True
            for name in self._tables:
                self._start(name)

    def _make_room(self) -> None:
        if all(entry in self._own for entry in _list_unversioned_entries(self._folder)):
            self._folder.write_json(INDEX_FILE, _BLANK_INDEX)
            self._own.retire(keep=[])
        else:
            self._edition = (
                f"edition-{max(_list_versions(self._folder).values(), default=1) + 1}"
            )
            self._own.add(self._edition)

    def _claim(self, name: str, file_format: str) -> str:
        entry = _entry_path(self._edition, file_format, name)
        if self._folder.exists(entry):
            raise FileExistsError(f"{self._folder.path}/{entry}")
        self._own.add(entry)
        return entry

    def _can_copy(self, name: str) -> bool:
        return self._source is not None and planned_bytes(self._tables[name]) > 0

    def _start(self, name: str) -> None:
        for file_format in self._formats:
            if file_format == "parquet" and self._can_copy(name):
                self._to_copy.append(name)
            else:
                self._writes.append(self._pool.submit(self._write, name, file_format))

    def _write(self, name: str, file_format: str) -> None:
        path = f"{self._folder.path}/{self._claim(name, file_format)}"
        _WRITERS[file_format](self._tables[name], path)

    def _copy(self) -> None:
        entries = {
            self._claim(n, "parquet"): self._source.folders(n) for n in self._to_copy
        }
        targets = {
            self._folder.subfolder(entry): folders for entry, folders in entries.items()
        }
        direct_files.copy_data_files(self._source.spark, targets)

    def _finish(self) -> None:
        if self._to_copy:
            self._copy()
        for future in self._writes:
            future.result()
        schemas = {name: df.schema.jsonValue() for name, df in self._tables.items()}
        index = {
            "edition": self._edition,
            "formats": list(self._formats),
            "tables": schemas,
        }
        self._folder.write_json(INDEX_FILE, index)
        self._own.retire(keep=_current_entries(index))
        if unused_entries := _find_unused_entries(self._folder, index):
            export_path = f"{self._folder.path}/{self._edition or ''}"
            logger.warning(
                "The export is in %s. An earlier run left %s",
                export_path,
                unused_entries,
            )

    def __enter__(self) -> "Export":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if self.has_begun and error is None:
                self._finish()
        finally:
            self._pool.shutdown(cancel_futures=True)


def export_tables(
    tables: Mapping[str, DataFrame], path: str, formats: Sequence[str] = FORMATS
) -> None:
    """Write every table in every format, replacing any existing export.

    The previous export is deleted if this process wrote it. Otherwise it remains current until the
    new version is complete, and is then reported in a warning and by ``leftovers``.
    """
    source = tables if isinstance(tables, Warehouse) else None
    with Export(
        next(iter(tables.values())).sparkSession, path, formats, source
    ) as export:
        export.begin()
        for name, df in tables.items():
            export.add(name, df)


def _get_exported_tables(
    folder: Folder, file_format: str
) -> dict[str, tuple[str, StructType]]:
    index = _read_index(folder)
    if file_format not in index["formats"]:
        raise IncompleteExportError(
            f"{folder.path} holds no finished {file_format} export."
        )
    base_path = f"{folder.path}/{_entry_path(index['edition'], file_format, '')}"
    return {
        n: (f"{base_path}/{n}", StructType.fromJson(schema))
        for n, schema in index["tables"].items()
    }


def get_table_folders(
    spark: SparkSession, path: str, file_format: str
) -> dict[str, str]:
    """Return the path of each table in a completed export, for other tools to read."""
    return {
        name: location
        for name, (location, _) in _get_exported_tables(
            Folder(spark, path), file_format
        ).items()
    }


def leftovers(spark: SparkSession, path: str) -> list[str]:
    """Return unused folders from previous exports. Call only while no export is running."""
    folder = Folder(spark, path)
    return [
        f"{folder.path}/{entry}"
        for entry in _find_unused_entries(folder, _read_index(folder))
    ]


def read_export(
    spark: SparkSession, path: str, file_format: str
) -> dict[str, DataFrame]:
    """Read one format of a completed export, restoring the original column types."""
    tables = _get_exported_tables(Folder(spark, path), file_format)
    return {
        name: _READERS[file_format](spark, *table) for name, table in tables.items()
    }


def count_exported_rows(
    spark: SparkSession, path: str, file_format: str
) -> dict[str, int]:
    """Count the readable data rows in each table of a completed export."""
    folders = get_table_folders(spark, path, file_format)
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(multiLine=True, **_CSV_DIALECT)
    return count_rows(
        reader, {name: [location] for name, location in folders.items()}, depth=1
    )
