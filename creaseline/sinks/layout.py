"""Partitioning and file layout of warehouse tables."""

import math
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.runtime.sizing import planned_bytes

# Target maximum and minimum bucket sizes on disk.
BUCKET_BYTES = 32 * 1024 * 1024
SMALLEST_BUCKET_BYTES = 256 * 1024
# The release file lists every bucket, so past this limit buckets grow in size instead of number.
MOST_BUCKETS = 4096
# Each open Parquet file uses a few megabytes of task memory on top of its compressed rows.
MOST_OPEN_FILES = 96
# Seasons share buckets only if their start years differ by a multiple of this.
YEARS = 32


def estimate_num_buckets(stored_df: DataFrame) -> int:
    """Estimate a bucket count. Bucket size scales with the square root of table size, up to a cap."""
    size_bytes = planned_bytes(stored_df)
    num_buckets = max(
        math.isqrt(size_bytes // SMALLEST_BUCKET_BYTES),
        math.ceil(size_bytes / BUCKET_BYTES),
        1,
    )
    return min(num_buckets, MOST_BUCKETS)


def id_prefix(key: str) -> Column:
    """Return the ID without its last two characters. IDs with the same prefix share a bucket."""
    return F.expr(f"left({key}, len({key}) - 2)")


@dataclass(frozen=True)
class Bucketing:
    """Hash-partitions a table by a string ID so that a merge rewrites only the affected partitions.

    With ``by_season``, rows are partitioned by the year of the ``season`` column first, then by ID.
    """

    key: str
    count: int
    by_season: bool = False

    def bucket(self) -> Column:
        """Return each row's bucket. Consecutive IDs, such as one day's matches, are co-located."""
        prefix_hash = F.xxhash64(id_prefix(self.key))
        if not self.by_season:
            return F.pmod(prefix_hash, self.count).cast("int")
        year_offset = F.expr(
            f"pmod(coalesce(try_cast(left(season, 4) AS int), 0), {YEARS})"
        )
        return (
            F.pmod(prefix_hash, math.ceil(self.count / YEARS)) * YEARS + year_offset
        ).cast("int")

    def touched_by(self, rows: DataFrame) -> set[int]:
        """Return the buckets that the given rows map to."""
        return (
            set(rows.agg(F.collect_set(self.bucket())).first()[0])
            if self.count > 1
            else {0}
        )

    def holding_seasons(self, rows: DataFrame) -> set[int]:
        """With ``by_season``, return all buckets for the rows' seasons and for a missing season."""
        season_buckets = self.touched_by(rows.withColumn(self.key, F.lit("")))
        year_offsets = {0} | {bucket % YEARS for bucket in season_buckets}
        return {
            base + offset
            for base in range(0, self.count, YEARS)
            for offset in year_offsets
        }

    def can_be_filled_from(self, source: DataFrame) -> bool:
        """Return whether each task scanning ``source`` can write a large enough file per bucket."""
        if self.count > MOST_OPEN_FILES or not source.inputFiles():
            return False
        files_per_bucket = planned_bytes(source) // (self.count * SMALLEST_BUCKET_BYTES)
        return (
            files_per_bucket > 0 and source.rdd.getNumPartitions() <= files_per_bucket
        )


def choose_bucketing(stored_df: DataFrame, key: str) -> Bucketing:
    """Return a bucketing on ``key`` sized for the stored data."""
    return Bucketing(key, estimate_num_buckets(stored_df))


def version_folder(copy: str) -> str:
    """Return the folder name for one version of a table."""
    return f"table_copy={copy}"


def partition_folder(part: int, copy: str) -> str:
    """Return the relative path of one partition within a table version."""
    return f"{version_folder(copy)}/table_part={part}"


@dataclass(frozen=True)
class Layout:
    """A table's schema, bucketing, partition-to-version mapping and row count."""

    schema: StructType
    bucketing: Bucketing | None
    copies: dict[int, str]
    rows: int

    def only(self, partitions: Collection[int]) -> "Layout":
        """Return a layout that reads only the given partitions."""
        return replace(
            self,
            copies={
                p: version for p, version in self.copies.items() if p in partitions
            },
        )

    def folders(self, table_folder: str) -> list[str]:
        """Return the path of each partition."""
        return [
            f"{table_folder}/{partition_folder(part, version)}"
            for part, version in self.copies.items()
        ]

    def read(self, spark: SparkSession, table_folder: str) -> DataFrame:
        """Read the layout's partitions into a DataFrame."""
        if not self.copies:
            # limit(0) tells the optimizer that the relation is empty.
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*self.folders(table_folder))

    def to_json(self) -> dict:
        """Serialize the layout for a release file."""
        return {
            "schema": self.schema.jsonValue(),
            "bucketing": self.bucketing and asdict(self.bucketing),
            "copies": sorted(self.copies.items()),
            "rows": self.rows,
        }

    @classmethod
    def from_json(cls, data: dict) -> "Layout":
        """Deserialize a layout produced by ``to_json``."""
        bucketing = data["bucketing"] and Bucketing(**data["bucketing"])
        schema = StructType.fromJson(data["schema"])
        return cls(schema, bucketing, dict(data["copies"]), data["rows"])
