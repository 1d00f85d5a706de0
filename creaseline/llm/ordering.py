"""Rank all rows of a table without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.runtime.scratch import materialize


def add_global_rank(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    ranges_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Materialize the rows sorted by ``sort_keys`` and add a consecutive ``rank`` starting at 1.

    Each task sorts one range partition, and only the partition sizes are gathered. Spark samples
    the keys to find range boundaries, so if the keys are long, pass a coarser form of the same
    ordering as ``ranges_by``.
    """
    sorted_df = df.repartitionByRange(*(ranges_by or sort_keys)).sortWithinPartitions(
        *sort_keys
    )
    position_cols = {
        "range_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(position_cols), "ordered")
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("range_no"))
    offsets_df = materialized_df.groupBy("range_no").agg(
        (cumulative_count - F.max("place")).alias("shift")
    )
    rank = (F.col("place") + F.col("shift")).alias("rank")
    return materialized_df.join(F.broadcast(offsets_df), "range_no").select(
        *df.columns, rank
    )
