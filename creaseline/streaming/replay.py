"""Backfill a streaming job's tables by replaying archived input."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.runtime.scratch import create_scratch_folder
from creaseline.sources.match_files import ROW_GROUP_BYTES


def replay(
    archive_df: DataFrame,
    arrival_col: str,
    start_query: Callable[[str], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay the whole archive through a streaming job, unchanged and in arrival order.

    Rows are appended to a scratch folder in ``batches`` chunks of roughly equal size. After each
    chunk, ``start_query`` is called with that folder. It must return a query that terminates once
    it has processed all available data, so each chunk after the first resumes from the checkpoint.
    """
    landing_path = (
        f"{create_scratch_folder(archive_df.sparkSession, 'replay')}/landing.parquet"
    )
    arrival_seconds = F.coalesce(F.unix_seconds(arrival_col), F.lit(0))
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = (
        archive_df.agg(F.percentile_approx(arrival_seconds, quantiles)).first()[0] or []
    )
    for lower, upper in pairwise([float("-inf"), *boundaries[:-1], float("inf")]):
        chunk_df = archive_df.where(
            (arrival_seconds > lower) & (arrival_seconds <= upper)
        )
        chunk_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            landing_path, mode="append"
        )
        start_query(landing_path).awaitTermination()
