"""Exact deduplication against a persistent digest index. No Python runs on the executors."""

import hashlib
import math
import uuid
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.documents import row_key, text_or_empty
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.filesystem import Folder
from creaseline.runtime.scratch import materialize

TEXTS_PER_BUCKET = 10_000_000


class _Layout(NamedTuple):
    """The directory and bucket count of one generation of the index."""

    folder: str
    buckets: int

    @classmethod
    def fresh(cls, buckets: int) -> "_Layout":
        return cls(f"digests-{uuid.uuid4().hex}", buckets)


def _layout_filename(generation: int) -> str:
    return f"layout-{generation}.json"


def _split_by_id_desc(groups: DataFrame, loads: int) -> list[DataFrame]:
    """Split rows into roughly equal-sized ``keep_id`` ranges, in descending order, nulls last."""
    probabilities = [n / loads for n in range(loads - 1, 0, -1)]
    boundaries = (
        groups.approxQuantile("keep_id", probabilities, 0.01) if probabilities else []
    )
    above_boundary = [
        F.coalesce(F.col("keep_id") > int(boundary), F.lit(False))
        for boundary in boundaries
    ]
    ranges = pairwise([F.lit(False), *above_boundary, F.lit(True)])
    return [
        groups.where(~above_upper & above_lower) for above_upper, above_lower in ranges
    ]


class DigestIndex:
    """A persistent index from the SHA-256 of each text seen to the id of its retained document.

    The index is a table at ``path``, bucketed and sorted by digest. A load shuffles only its own
    digests and sort-merge joins them with the index, which is not shuffled. Later sessions can
    reopen the index, but concurrent loads are not supported. ``buckets`` applies only when the
    index is created and defaults to the session's shuffle partitions. Each load adds one file per
    bucket, so call ``compact`` periodically.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._generations():
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._folder.add_json(_layout_filename(0), _Layout.fresh(buckets)._asdict())
        self._layout = _Layout(
            **self._folder.read_json(_layout_filename(self._generations() - 1))
        )
        self._table = self._declare(self._layout)

    def _generations(self) -> int:
        return next(n for n in count() if not self._folder.exists(_layout_filename(n)))

    def _declare(self, layout: _Layout) -> str:
        """Register a generation in the catalog so Spark can use its bucketing. Return its name."""
        location = self._folder.subfolder(layout.folder)
        table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id bigint)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {layout.buckets:d} BUCKETS
            LOCATION '{escaped_location}'"""
        )
        return table

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        """Drop the catalog entry. The data files, and DataFrames that read them, remain valid."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return the current contents of the index as ``digest, keep_id``."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return the unindexed rows of ``groups`` (one per digest), partitioned by index bucket."""
        new_groups = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        return new_groups.select("digest", "keep_id").repartition(
            self._layout.buckets, "digest"
        )

    def compact(self, texts_per_bucket: int = TEXTS_PER_BUCKET) -> str:
        """Rewrite the index as one sorted file per bucket, adding buckets if it has grown.

        The new generation is committed only after all files are written, so an interruption loses
        no data. Returns the superseded directory, which the caller may delete once no earlier
        ``deduplicate`` results are being read.
        """
        entries = self.entries()
        required_buckets = math.ceil(entries.count() / texts_per_bucket)
        layout = _Layout.fresh(max(self._layout.buckets, required_buckets))
        inactive_table = self._declare(layout)
        try:
            # Read the Parquet files directly. With the table, Spark would optimize away the shuffle
            # and then the bucketed scan, leaving each bucket's rows spread across several tasks.
            superseded_path = self._folder.address(self._layout.folder)
            unbucketed_entries = self._spark.read.schema(entries.schema).parquet(
                superseded_path
            )
            unbucketed_entries.repartition(layout.buckets, "digest").write.insertInto(
                inactive_table
            )
            self._folder.add_json(
                _layout_filename(self._generations()), layout._asdict()
            )
            self._layout, self._table, inactive_table = (
                layout,
                inactive_table,
                self._table,
            )
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {inactive_table}")
        return superseded_path

    def deduplicate(self, docs: DataFrame, loads: int = 1) -> DataFrame:
        """Append the new texts in ``docs`` to the index and return a keep/drop decision per row.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256, row_key``. Only identical texts
        are duplicates. An already indexed text keeps its indexed id; among new duplicates, the
        largest id is kept. ``group_size`` is the number of rows in ``docs`` with the same text.

        Writes are append-only and idempotent, so an interrupted call can be retried with the same
        result. A large backlog can be split into several ``loads``, each committed separately.
        They run in descending id order, so splitting doesn't affect the result.

        Null text is treated as empty, and long texts are hashed in full. A null id is kept only if
        no duplicate has an id. Duplicate rows get the same decision; use
        ``filter_by_decisions(..., once=True)`` to keep just one. Other columns are ignored, and
        empty input produces empty output.
        """
        digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
        rows = materialize(docs.select("doc_id", row_key(), digest), "digests")
        groups = rows.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize, or the planner would join first and send all copies of a text to one task.
        groups = materialize(groups, "copies")
        for batch in _split_by_id_desc(groups, loads):
            self.unseen(batch).write.insertInto(self._table)

        groups = groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        return with_summary(
            rows, groups, ["digest"], size="group_size", salt_by="row_key"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.expr("doc_id <=> keep_id AS kept"),
            F.expr("lower(hex(digest)) AS text_sha256"),
            "row_key",
        )
