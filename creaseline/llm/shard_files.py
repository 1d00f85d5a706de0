"""Write documents to their assigned shards and slots. No Python runs on executors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.llm.sharding import text_fingerprint_columns
from creaseline.runtime.scratch import materialize

ROWS_PER_FILE = 100_000

_KEY_SCHEMA = "struct<doc_id: bigint, size: bigint, text_crc32: bigint>"


def _disambiguate_keys(df: DataFrame, order_col: str) -> DataFrame:
    """Make ``key`` unique by appending each row's number among the rows with the same key."""
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json(order_col))
    )
    return df.withColumn("key", F.struct("key", row_number.alias("count")))


def write_shards(
    docs: DataFrame,
    assignment: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``docs`` to the new directory ``path``, using the assignment from ``assign_shards``.

    Each ``<path>/shard=<s>/part=<p>`` partition holds one Parquet file, sorted by slot and starting
    at slot ``p * rows_per_file``. This lets multiple tasks write a shard in parallel, and lets
    readers locate a slot without an index. Input columns are preserved and ``slot`` is added; any
    existing ``shard``, ``part`` or ``slot`` column is replaced.

    Every row is written exactly once and in full, preserving null ids and texts. Rows with the same
    id and text are matched to their slots deterministically. Empty input produces a directory with
    no shards.
    """

    def add_join_key(
        df: DataFrame, fingerprint_cols: list, struct_name: str, *columns: str
    ) -> DataFrame:
        join_key = F.struct("doc_id", *fingerprint_cols).cast(_KEY_SCHEMA).alias("key")
        return df.select(join_key, F.struct(*columns).alias(struct_name))

    keyed_docs = add_join_key(
        docs.drop("shard", "part", "slot"), text_fingerprint_columns(), "row", "*"
    )
    keyed_slots = add_join_key(
        assignment, ["size", "text_crc32"], "place", "shard", "slot"
    )
    keyed_slots = materialize(keyed_slots, "places")
    # Numbering rows costs an extra shuffle of the texts, so only do it if there are duplicate keys.
    if not keyed_slots.groupBy("key").count().where("count > 1").isEmpty():
        keyed_docs = _disambiguate_keys(keyed_docs, "row")
        keyed_slots = _disambiguate_keys(keyed_slots, "place")
    (
        keyed_docs.join(keyed_slots, "key")
        .selectExpr("row.*", "place.*", f"place.slot div {rows_per_file:d} AS part")
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )
