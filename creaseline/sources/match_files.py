"""Read match files as rows of ``file_name, modified_at, body``, in batch or streaming mode.

Two formats are supported: a folder with one JSON document per file, or the same files packed into
a Parquet table, which is used for archives too large to list. A path ending in ``.parquet`` is
treated as packed. Bodies are left as raw text so that validation can quarantine a malformed file
unchanged; the validation step parses them with the declared document schema.

Each file directly inside the folder produces one row. Files are read with Spark's file source, on
any Hadoop file system. That source skips empty files and certain file names, so only those are
read through a fallback reader.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from creaseline.errors import NoMatchFilesError
from creaseline.runtime import direct_files
from creaseline.runtime.filesystem import Folder
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import spread
from creaseline.sources import schemas

logger = logging.getLogger(__name__)

# Keep row groups small: Spark decodes up to 4,096 rows at once, and each is a whole document.
ROW_GROUP_BYTES = 4 * 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingZone(NamedTuple):
    """A stream of incoming files, and the folder to check for files that Spark skips."""

    files: DataFrame
    side_folder: str | None = None


def _is_packed(folder: Folder) -> bool:
    return folder.path.endswith(".parquet")


def _require_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise NoMatchFilesError(f"{path} does not exist.")
    return folder


def _load_files(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    if _is_packed(folder):
        return reader.schema(schemas.MATCH_FILES).parquet(folder.path)
    # Recursive lookup stops Spark from inferring partitions from subfolders such as year=2020.
    files_df = reader.load(
        folder.path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    segments, top_level_segments = (
        F.split(path, "/+")
        for path in ("_metadata.file_path", F.lit(folder.address("x")))
    )
    has_regular_name = ~F.element_at(segments, -1).rlike(
        direct_files.SKIPPED_NAME_PATTERN
    )
    return files_df.where(
        (F.size(segments) == F.size(top_level_segments)) & has_regular_name
    ).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def _skipped_files_folder(folder: Folder) -> str | None:
    if _is_packed(folder):
        return None
    if not direct_files.is_reachable(folder.address()):
        logger.warning(
            "Hidden and empty files, and names with ':', are missed in %s", folder.path
        )
        return None
    return folder.address()


def _open(spark: SparkSession, path: str, allow_empty: bool) -> DataFrame:
    folder = _require_folder(spark, path)
    files_df = _load_files(spark.read, folder)
    if fallback_folder := _skipped_files_folder(folder):
        skipped_df = materialize(
            direct_files.list_skipped_files(spark, fallback_folder), "skipped"
        )
        files_df = (
            files_df
            if skipped_df.isEmpty()
            else files_df.union(direct_files.read_files(skipped_df, fallback_folder))
        )
    if not allow_empty and files_df.where("endswith(file_name, '.json')").isEmpty():
        raise NoMatchFilesError(f"{path} holds no .json match file.")
    return spread(files_df, "file_name") if _is_packed(folder) else files_df


def scan_match_files(spark: SparkSession, path: str) -> DataFrame:
    """Read match files from a folder, ignoring subfolders, or from a packed Parquet table."""
    return _open(spark, path, allow_empty=True)


def open_match_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``scan_match_files``, but raise if there are no ``.json`` files."""
    return _open(spark, path, allow_empty=False)


def pack_match_files(files_df: DataFrame, path: str) -> None:
    """Write match files as a packed table. ``path`` must be new and end in ``.parquet``."""
    files_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_match_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> LandingZone:
    """Read a landing zone as a stream, for use with ``streaming.match_files.start``.

    Each file, or part file of a packed table, is read once, with at most ``files_per_batch`` per
    micro-batch. Move files into the landing zone only after they are fully written.
    """
    folder = _require_folder(spark, path)
    # By default, a file stream ignores files over a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = _load_files(reader, folder)
    fallback_folder = _skipped_files_folder(folder)
    if not fallback_folder:
        return LandingZone(files_df)
    # Skipped files don't start a micro-batch, so add an empty source that forces one per trigger.
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    empty_df = rate_df.where("value < 0").select()
    return LandingZone(
        files_df.unionByName(empty_df, allowMissingColumns=True), fallback_folder
    )
