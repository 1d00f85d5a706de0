"""Publish tables as a database in the Spark catalog so later sessions can query them with SQL.

Match-level tables are bucketed and sorted by ``match_id``, and the catalog records this. Grouping
them by match or innings, or joining them to each other, therefore needs no shuffle.
"""

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.errors import ConfigurationError
from creaseline.runtime.filesystem import Folder, OwnedEntries
from creaseline.runtime.parallel import parallel_map
from creaseline.runtime.sizing import MIN_BYTES_PER_TASK, planned_bytes
from creaseline.sinks.counting import counted

BUCKET_KEY = "match_id"
BUCKET_BYTES = 128 * 1024 * 1024
# Table property that records the row count at write time.
ROW_COUNT_PROPERTY = "creaseline.rows"
# DDL for the current tables, for applications without a shared metastore.
DDL_FILE = "tables.sql"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ConfigurationError(
            f"{name!r} is not a name of lower-case letters, digits and '_'."
        )
    return name


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the names of the non-temporary tables in a database."""
    return [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]


def _get_recorded_row_count(spark: SparkSession, table: str) -> int | None:
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    return (
        int(properties[ROW_COUNT_PROPERTY])
        if ROW_COUNT_PROPERTY in properties
        else None
    )


def create_bucketed_join_session(spark: SparkSession) -> SparkSession:
    """Clone the session and enable bucketed joins on keys that are a superset of ``match_id``.

    The setting is isolated from other sessions, where it could undo the salting of a hot key.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
    return session


def open_database(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a database's tables by name, set up for shuffle-free joins in library operators."""
    session = create_bucketed_join_session(spark)
    return {
        name: session.table(f"{database}.{name}")
        for name in list_tables(session, database)
    }


def estimate_database_buckets(largest_df: DataFrame) -> int:
    """Estimate a bucket count for the largest table that uses all cores and limits bucket size."""
    spark = largest_df.sparkSession
    size_bytes = planned_bytes(largest_df)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(2, parallelism, math.ceil(size_bytes / BUCKET_BYTES)), max_buckets)


class DatabaseVersion:
    """A new version of a database's tables, staged in its own folder."""

    def __init__(
        self, spark: SparkSession, database: str, folder: Folder, buckets: int
    ):
        self.name = f"{database}_{uuid.uuid4().hex}"
        self.place = folder.address(self.name)
        self.declarations: dict[str, str] = {}
        self._database = database
        self._buckets = buckets
        self._session = create_bucketed_join_session(spark)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return it read back from the catalog with its bucketing."""
        is_bucketed = BUCKET_KEY in df.columns
        location = f"{self.place}/{_validate_identifier(table)}"
        df, get_row_count = counted(
            df.repartition(self._buckets, BUCKET_KEY) if is_bucketed else df
        )
        writer, bucket_clause = df.write, ""
        if is_bucketed:
            writer = writer.bucketBy(self._buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
            bucket_clause = f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY})"
            bucket_clause += f" INTO {self._buckets} BUCKETS"
        writer.saveAsTable(f"{self.name}.{table}", "parquet", path=location)
        written_df = self._session.table(f"{self.name}.{table}")
        self.declarations[table] = (
            f"CREATE TABLE {self._database}.{table} ({written_df.schema.toDDL()})\n"
            f"USING parquet {bucket_clause}\n"
            f"LOCATION {_quote_literal(location)} TBLPROPERTIES ('{ROW_COUNT_PROPERTY}' = '{get_row_count()}')"
        )
        return written_df


@contextmanager
def new_edition(
    spark: SparkSession, database: str, path: str, buckets: int
) -> Iterator[DatabaseVersion]:
    """Replace all tables in a database with those written in the block, unless the block raises.

    Tables are swapped only after all files are written, but one at a time, because the catalog has
    no transactions. A database containing tables not published by this library is rejected. The
    previous version's files are deleted only if this process wrote them.
    """
    folder = Folder(spark, path)
    exists = spark.catalog.databaseExists(_validate_identifier(database))
    existing_tables = (
        [f"{database}.{name}" for name in list_tables(spark, database)]
        if exists
        else []
    )
    if unowned_tables := [
        table
        for table in existing_tables
        if _get_recorded_row_count(spark, table) is None
    ]:
        raise ConfigurationError(
            f"Not published by this library: {', '.join(unowned_tables)}."
        )
    version = DatabaseVersion(spark, database, folder, buckets)
    owned_entries = OwnedEntries(folder, database)
    owned_entries.add(version.name)
    # Bucketed writes require a catalog table, so stage the version in a temporary database.
    spark.sql(
        f"CREATE DATABASE {version.name} LOCATION {_quote_literal(f'{version.place}/_draft')}"
    )
    try:
        yield version
    finally:
        spark.sql(f"DROP DATABASE {version.name} CASCADE")

    location = _quote_literal(folder.address("_database"))
    statements = [f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"]
    for table, ddl in sorted(version.declarations.items()):
        statements += [
            ddl,
            f"ANALYZE TABLE {database}.{table} COMPUTE STATISTICS NOSCAN",
        ]
    for statement in [
        *(f"DROP TABLE {table}" for table in existing_tables),
        *statements,
    ]:
        spark.sql(statement)
    folder.write_bytes(DDL_FILE, "".join(f"{s};\n" for s in statements).encode())
    owned_entries.retire(keep=[version.name])


def publish_database(tables: Mapping[str, DataFrame], database: str, path: str) -> None:
    """Copy stored tables, such as warehouse tables, into a new version of a database."""
    largest_df = max(tables.values(), key=planned_bytes)
    spark = largest_df.sparkSession
    with new_edition(
        spark, database, path, estimate_database_buckets(largest_df)
    ) as version:
        parallel_map(spark, lambda name: version.write(name, tables[name]), tables)


def build_manifest(spark: SparkSession, database: str) -> DataFrame:
    """Return each table's schema and recorded and actual row counts, as seen by a new session."""
    session = spark.newSession()

    def describe_table(name: str) -> DataFrame:
        df = session.table(f"{database}.{name}")
        recorded_count = _get_recorded_row_count(session, f"{database}.{name}")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(df.columns).alias("column_names"),
            F.lit([dtype for _, dtype in df.dtypes]).alias("column_types"),
            F.lit(recorded_count).cast("bigint").alias("recorded_rows"),
            F.count("*").alias("queried_rows"),
        )

    return reduce(
        DataFrame.union,
        parallel_map(spark, describe_table, list_tables(session, database)).values(),
    )


def find_row_count_mismatches(spark: SparkSession, database: str) -> DataFrame:
    """Return the manifest rows for tables whose row count has changed since they were written."""
    return build_manifest(spark, database).where(
        "recorded_rows IS DISTINCT FROM queried_rows"
    )
