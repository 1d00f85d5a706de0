"""Size-based heuristics for broadcast joins and partitioning."""

import math

from pyspark.sql import DataFrame

MIN_BYTES_PER_TASK = 256 * 1024
# On-disk size. Decompressed, a table of this size is still only tens of megabytes.
BROADCAST_BYTES = 4 * 1024 * 1024
BROADCAST_IDS = 1_000_000


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, or a huge value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    return planned_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is known to be small; otherwise a join shuffles it."""
    return rows.hint("broadcast") if is_small(rows) else rows


def broadcast_ids_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small id table, counting rows if the size estimate is too large.

    AQE would also detect a small join side, but only after it starts shuffling the large one.
    """
    return (
        ids_df.hint("broadcast")
        if is_small(ids_df) or ids_df.count() <= BROADCAST_IDS
        else ids_df
    )


def estimate_num_partitions(
    rows: DataFrame, rows_per_task: int, row_count: int | None = None
) -> int:
    """Estimate the shuffle partitions needed for at most about ``rows_per_task`` rows per task.

    Spark sizes partitions by compressed bytes, a poor proxy for task memory use. Small tables are
    not counted; their partition count is capped by their estimated size. The count is also skipped
    if ``row_count`` is given.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if is_small(rows):
        return max(min(cores, planned_bytes(rows) // MIN_BYTES_PER_TASK), 1)
    row_count = rows.count() if row_count is None else row_count
    return max(cores * math.ceil(row_count / (cores * rows_per_task)), 1)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has enough data and would leave most cores idle.

    Spark sizes scan tasks by compressed bytes, and match data compresses about 20x. An input that
    is tiny, or large enough to saturate the cluster, is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, planned_bytes(rows) // MIN_BYTES_PER_TASK)
    if num_partitions <= 2 or num_partitions <= 2 * rows.rdd.getNumPartitions():
        return rows
    return rows.repartition(num_partitions, key)
