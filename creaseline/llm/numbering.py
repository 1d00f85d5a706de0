"""Assign row numbers within large groups without sorting a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket count and bucket size both grow with the square root of the row count, up to this size.
ROWS_PER_RUN = 100_000


def add_row_numbers(
    rows: DataFrame,
    *,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
    shuffled_by: Sequence[str],
    at_most: int,
) -> DataFrame:
    """Add a consecutive, zero-based ``number`` to each ``within`` group of up to ``at_most`` rows.

    Rows are ordered by the low-cardinality ``first_by`` columns, then by a hash of ``shuffled_by``.
    The hash splits each group into buckets that are numbered independently, so only the bucket
    counts are gathered in a single task. ``rows`` is scanned twice.
    """
    row_hash = F.xxhash64(*shuffled_by)
    num_buckets = max(1, math.isqrt(at_most), math.ceil(at_most / ROWS_PER_RUN))
    bucketed_df = rows.withColumn(
        "run", F.struct(*within, *first_by, F.pmod(row_hash, num_buckets).alias("lot"))
    )
    cumulative_window = (
        Window.partitionBy(*(f"run.{name}" for name in within))
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.sum("count").over(cumulative_window) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("run").count().select("run", offset.alias("offset"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("run").orderBy(row_hash, *shuffled_by))
        - 1
    )
    row_number = (F.col("offset") + index_in_bucket).alias("number")
    return bucketed_df.join(offsets_df, "run").select(*rows.columns, row_number)
