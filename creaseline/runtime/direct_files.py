"""Direct file access for reading files that Spark's file sources skip and copying files verbatim.

Tasks access storage through pyarrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import math
import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from creaseline.runtime.shipping import ship_package
from creaseline.runtime.sizing import planned_bytes

# Spark treats these names as hidden or in-progress files, and Hadoop fails on names with a colon.
SKIPPED_NAME_PATTERN = r"^[._]|:|\._COPYING_$"
FILES_PER_BATCH = 100
COPY_BYTES_PER_TASK = 256 * 1024 * 1024

_FILE_CONTENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "body": pa.binary(),
    }
)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a pyarrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def is_reachable(*folders: str) -> bool:
    """Return whether all folders are accessible through pyarrow and on the same file system."""
    try:
        resolved = [resolve_filesystem(folder) for folder in folders]
        return all(
            fs == resolved[0][0] and fs.get_file_info(path).type == FileType.Directory
            for fs, path in resolved
        )
    except (OSError, pa.ArrowException):
        return False


def _sizes(folder: str) -> Iterator[tuple[str, int]]:
    fs, path = resolve_filesystem(folder)
    if isinstance(fs, LocalFileSystem):
        for entry in filter(os.DirEntry.is_file, os.scandir(path)):
            yield os.fsencode(entry.name).decode(errors="replace"), entry.stat().st_size
    else:
        entries = fs.get_file_info(FileSelector(path))
        yield from ((entry.base_name, entry.size) for entry in entries if entry.is_file)


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each file in a folder that is empty or has a name Spark skips."""

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skipped = (
            name
            for name, size in _sizes(folder)
            if not size or re.search(SKIPPED_NAME_PATTERN, name)
        )
        return (
            pa.record_batch({"file_name": names})
            for names in batched(skipped, FILES_PER_BATCH)
        )

    ship_package(spark)
    return spark.range(1, numPartitions=1).mapInArrow(scan_folder, "file_name string")


def _read_file(fs: FileSystem, folder: str, name: str) -> dict:
    info = fs.get_file_info(f"{folder}/{name}")
    if not info.is_file:
        return {"file_name": name, "body": b""}
    with fs.open_input_stream(info.path, compression=None) as stream:
        return {"file_name": name, "modified_at": info.mtime, "body": stream.read()}


def read_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Read the named files as ``file_name, modified_at, body``. Missing files get an empty body."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location = resolve_filesystem(folder)
        records = (
            _read_file(*location, n)
            for batch in batches
            for n in batch["file_name"].to_pylist()
        )
        for chunk in batched(records, FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _FILE_CONTENT_SCHEMA)

    ship_package(names_df.sparkSession)
    partitioned_df = names_df.repartition(
        names_df.sparkSession.sparkContext.defaultParallelism, "file_name"
    )
    files_df = partitioned_df.mapInArrow(
        read_partition, "file_name string, modified_at timestamp, body binary"
    )
    return files_df.withColumn("body", files_df.body.cast("string"))


def copy_data_files(
    spark: SparkSession, sources_by_target: Mapping[str, Sequence[str]]
) -> None:
    """Copy the data files from each target's source folders into the target, in a single job.

    Each file is written atomically, so task retries are safe.
    """
    targets_by_source = {
        source: (target, source_index)
        for target, folders in sources_by_target.items()
        for source_index, source in enumerate(folders)
    }

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                source, _, name = uri.rpartition("/")
                target, source_index = targets_by_source[source]
                fs, folder = resolve_filesystem(target)
                temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
                fs.copy_file(resolve_filesystem(uri)[1], temp_path)
                fs.move(temp_path, f"{folder}/{source_index}-{name}")
            yield batch

    ship_package(spark)
    files_df = spark.read.format("binaryFile").load(list(targets_by_source))
    num_partitions = math.ceil(planned_bytes(files_df) / COPY_BYTES_PER_TASK) or 1
    copied_df = (
        files_df.select("path")
        .coalesce(num_partitions)
        .mapInArrow(copy_partition, "path string")
    )
    copied_df.write.format("noop").mode("append").save()
