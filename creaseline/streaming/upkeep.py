"""Apply each micro-batch of a stream to a warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release, Warehouse


def start_incremental_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Release], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits one release per micro-batch, or resume it from its checkpoint.

    Spark retries a batch if the query stopped before checkpointing it. The release records the
    batch ID, so retries are idempotent: they are either skipped or run against unmodified tables.
    A warehouse therefore supports only one stream, and stores that stream's checkpoint.

    With an ``interval`` such as '10 seconds', the query runs until it is stopped. Without one, it
    terminates after processing all available data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.has_applied(batch_id):
            with warehouse.release(batch=batch_id) as release:
                process_batch(batch_df, release)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class Folded:
    """The result of merging a batch into a table: the changed keys and their old and new rows."""

    upsert: Upsert
    before: DataFrame
    after: DataFrame


def merge_into(
    upsert: Upsert,
    table_name: str,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> Folded:
    """Upsert the changed keys by applying ``combine`` to the union of their old and new rows."""
    existing_df = upsert.old_rows(table_name, initial=updates_df.limit(0))
    merged_df = combine(
        updates_df.unionByName(existing_df.selectExpr(*updates_df.columns))
    )
    return Folded(upsert, existing_df, after=upsert.replace(table_name, merged_df))
