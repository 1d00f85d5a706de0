"""Apply Python functions to the rows or bounded-size groups of a DataFrame using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.runtime.shipping import ship_package

# Python objects and results can take ten times the memory of their source text.
SLICE_BYTES = 5 * 1024 * 1024
SLICE_ROWS = 10_000
# By default, Spark sends batches of up to 64 MB and also buffers them off-heap.
ARROW_BATCH_BYTES = 3584 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            half = batch.num_rows // 2
            yield from _split_batches(
                [batch.slice(0, half), batch.slice(half)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _to_arrow_arrays(columns: Iterable[Sequence], schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]


def _map_partition_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    returns: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batch slices while keeping off-heap memory usage low.

    Sets the session's Arrow batch byte limit if none is configured. Unused memory is released as
    the task runs, because Arrow's pool would retain it and Python workers are reused across tasks.
    """
    spark = df.sparkSession
    ship_package(spark)
    if not spark.conf.get(_ARROW_BATCH_BYTES_CONF, None):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def release_memory_after_each(
        slices: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            yield batch
            pa.default_memory_pool().release_unused()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(release_memory_after_each(_split_batches(batches, slice_bytes)))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, returns)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to zero or more output batches, without a shuffle."""

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            yield from func(batch)

    return _map_partition_slices(df, process_partition, returns, slice_bytes)


def map_columns(
    df: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    *,
    reads: Sequence[str],
    keeps: Sequence[str],
    adds: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``func`` with the ``reads`` columns of each batch slice, without a shuffle.

    The result has the ``keeps`` columns, followed by the returned columns with DDL schema ``adds``.
    """
    added_schema = StructType.fromDDL(adds)
    added_arrow_schema = to_arrow_schema(added_schema)

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            results = _to_arrow_arrays(
                func(*batch.select(reads).columns), added_arrow_schema
            )
            yield pa.record_batch(
                batch.select(keeps).columns + results, [*keeps, *added_schema.names]
            )

    schema = StructType([*(df.schema[name] for name in keeps), *added_schema])
    return _map_partition_slices(
        df.select(*dict.fromkeys([*keeps, *reads])),
        process_partition,
        schema,
        slice_bytes,
    )


def vectorize_row_function(
    func: Callable[..., tuple],
) -> Callable[..., Iterable[Sequence]]:
    """Adapt a row-wise function to the columnar interface of ``map_columns``."""
    return lambda *columns: zip(*map(func, *(column.to_pylist() for column in columns)))


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], returns: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples."""
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in slices for row in _iter_rows(batch))
        for chunk in batched(results, SLICE_ROWS):
            yield pa.record_batch(_to_arrow_arrays(zip(*chunk), schema), schema=schema)

    return _map_partition_slices(df, process_partition, returns)


def map_groups(
    df: DataFrame,
    func: Callable[[list[tuple]], Iterable[tuple]],
    *,
    by: Sequence[str],
    reads: Sequence[str],
    returns: str,
) -> DataFrame:
    """Call ``func`` with the ``reads`` columns of each group. The caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many groups per batch, so small groups have little overhead.
    """
    num_keys = len(by)

    def process_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_rows, lambda row: row[:num_keys]):
            yield from func([row[num_keys:] for row in group])

    sorted_df = df.select(*by, *reads).repartition(*by).sortWithinPartitions(*by)
    return map_partitions(sorted_df, process_partition, returns)
