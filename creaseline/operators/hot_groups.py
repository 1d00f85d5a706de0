"""Skew-aware joins that salt hot keys so that no single task processes a very large group.

A window or a plain join would send a whole group to one task: Spark's built-in skew handling
doesn't split a join whose other side has just been aggregated by the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.runtime.sizing import is_small

ROWS_PER_SHARD = 500_000


def with_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    salt_by: str,
    shard_size: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner-join ``rows`` to ``summary``, which has one row per group and a row count in ``size``.

    Groups larger than a shard are salted by the ``salt_by`` column, and their summary row is
    replicated to each shard. Only hot keys are broadcast: at most one per ``shard_size`` rows.
    """
    num_shards = F.expr(f"ceil({size} / {shard_size})")
    hot_keys = summary.select(*keys, num_shards.alias("shards")).where("shards > 1")
    salt = F.expr(f"pmod(xxhash64({salt_by}), coalesce(shards, 1))")
    replicated_summary = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        rows.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("salt", salt)
        .join(replicated_summary, [*keys, "salt"])
        .drop("shards", "salt")
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    salt_by: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Left-, semi- or anti-join ``rows`` to a ``lookup`` of any size, such as the player register.

    A small lookup is left for Spark to broadcast. Otherwise rows are counted per key, and keys
    with more rows than a shard are salted, including null and unmatched keys. Pass ``counted_in``
    to take the counts from a table with the same keys that is cheaper to read than ``rows``.
    """
    if is_small(lookup):
        return rows.join(lookup, key, how)
    grouped = (rows if counted_in is None else counted_in).groupBy(
        F.col(key).alias("hot_key")
    )
    hot_keys = grouped.agg(
        F.expr(f"ceil(count(*) / {ROWS_PER_SHARD}) AS shards")
    ).where("shards > 1")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_shards = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )
        return with_shards.withColumn("salt", F.expr(salt_expr)).drop(
            "hot_key", "shards"
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({salt_by}), coalesce(shards, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(shards, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")
