"""Shared helpers for reading, keying and filtering the rows of a ``doc_id, text`` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import broadcast_ids_if_small


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> Column:
    """Return a compact ``row_key`` that distinguishes rows even when ids are null or duplicated.

    Keys sort by id, with nulls last. Rows with the same id and text share a key.
    """
    # Cast to the stored schema. Otherwise a join would add a cast and lose its partitioning.
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty()))
    return key.cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("row_key")


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, *, once: bool = False
) -> DataFrame:
    """Drop the rows of ``docs`` that ``decisions`` doesn't mark as ``kept``, keeping all columns.

    ``decisions`` must have one row per input row, with its ``row_key``. If ``once`` is set, rows
    are also deduplicated by key. Texts are not shuffled as long as the excluded keys are small
    enough to broadcast.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.expr("bool_or(kept) AS kept"), F.expr("count(*) n")
    )
    excluded_keys = materialize(
        key_stats.where(f"kept IS NOT TRUE OR ({once} AND n > 1)"), "dropped"
    )
    rows = docs.select(row_key(), F.struct("*").alias("row"))
    retained = rows.join(
        broadcast_ids_if_small(excluded_keys.select("row_key")), "row_key", "left_anti"
    )
    if not (duplicate_keys := excluded_keys.where("kept").select("row_key")).isEmpty():
        duplicates = rows.join(
            broadcast_ids_if_small(duplicate_keys), "row_key", "left_semi"
        )
        retained = retained.union(duplicates.dropDuplicates(["row_key"]))
    return retained.select("row.*")
