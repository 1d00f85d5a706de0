"""Skew-safe running totals, streaks and lags over long match histories.

A window over the full history of a team or player would send all rows of a hot key, possibly a
third of the data, to one task. Matches are instead split into equal-sized time buckets (``era``).
Windows are partitioned by key and bucket, and only one summary row per bucket is carried across
the key's history.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.runtime.scratch import materialize

MATCHES_PER_TIME_BUCKET = 20_000
MATCH_ORDER = ("match_date", "match_id")


def assign_time_buckets(
    matches: DataFrame,
    era_size: int = MATCHES_PER_TIME_BUCKET,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``era``, a time bucket of about ``era_size`` rows, increasing with date and match id.

    Any ``first_by`` columns precede the date in the sort order. Range boundaries are sampled from
    the matches, so even a single date with many matches is split. The result is materialized
    because recomputing it could sample different boundaries.
    """
    num_buckets = math.ceil(matches.count() / era_size)
    if num_buckets <= 1:
        return matches.withColumn("era", F.lit(0))
    partitioned = matches.repartitionByRange(num_buckets, *first_by, *MATCH_ORDER)
    return materialize(partitioned.withColumn("era", F.spark_partition_id()), "eras")


def with_prior_bucket_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    combine: Callable[[str], Column],
    **aggregates: Column,
) -> DataFrame:
    """Add each aggregate over all prior time buckets of the row's key, null in its first bucket.

    ``combine`` merges the per-bucket aggregates: ``F.sum`` for counts and sums, ``F.max`` for
    maxima.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        rows.groupBy(*keys, "era")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns({name: combine(name).over(window) for name in aggregates})
    )
    return rows.join(prior_aggregates, [*keys, "era"])


def with_lagged_values(
    rows: DataFrame, key: str, index: str, steps: int, block_size: int, **columns: str
) -> DataFrame:
    """Add each given column lagged by ``steps`` rows, defaulting to 0 if there is no such row.

    ``index`` must number each key's rows without gaps. Rows are partitioned into blocks, and the
    last ``steps`` rows of each block are replicated into the next.
    """
    size = max(block_size, steps)
    own_block = f"{index} div {size}"
    overlap_block = f"({index} + {steps}) div {size}"
    window = Window.partitionBy(key, "block").orderBy(index)
    return (
        rows.selectExpr(
            "*", f"explode(sequence({own_block}, {overlap_block})) AS block"
        )
        .withColumns(
            {name: F.lag(col, steps, 0).over(window) for name, col in columns.items()}
        )
        .where(f"block = {own_block}")
        .drop("block")
    )


def find_streaks(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Group each key's consecutive matches with the same ``value`` into streaks (gaps and islands).

    Returns the 1-based ``run_no``, the streak's ``length``, its ``first`` and ``last`` match (date
    and id) and ``next_date``, the start date of the following streak.
    """
    match_window = Window.partitionBy(key, "era").orderBy(*MATCH_ORDER, value)
    match = F.struct(*MATCH_ORDER)
    segments = (
        rows.withColumn(
            "opens", ~F.lag(value).over(match_window).eqNullSafe(F.col(value))
        )
        .withColumn("piece", F.count_if("opens").over(match_window))
        .groupBy(key, "era", "piece", value)
        .agg(
            F.count("*").alias("length"),
            F.min(match).alias("first"),
            F.max(match).alias("last"),
        )
    )
    # A bucket's first segment continues the previous streak if both have the same value.
    bucket_window = Window.partitionBy(key).orderBy("era")
    continues_streak = (
        F.lag("closing").over(bucket_window).eqNullSafe(F.col("opening")).cast("int")
    )
    bucket_offsets = (
        segments.groupBy(key, "era")
        .agg(
            F.max("piece").alias("pieces"),
            F.min_by(value, "piece").alias("opening"),
            F.max_by(value, "piece").alias("closing"),
            F.min("first.match_date").alias("opened_on"),
        )
        .withColumn("new_runs", F.col("pieces") - continues_streak)
        .select(
            key,
            "era",
            (F.sum("new_runs").over(bucket_window) - F.col("pieces")).alias(
                "runs_before"
            ),
            F.lead("opened_on").over(bucket_window).alias("next_era_date"),
        )
    )
    segment_window = Window.partitionBy(key, "era").orderBy("piece")
    next_date = F.coalesce(
        F.lead("first.match_date").over(segment_window), "next_era_date"
    )
    return (
        segments.join(bucket_offsets, [key, "era"])
        .withColumn("next_date", next_date)
        .groupBy(key, F.expr("runs_before + piece AS run_no"), value)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next_date", "era").alias("next_date"),
        )
    )
