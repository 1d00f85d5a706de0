"""Tests that Python workers receive bounded Arrow batches and release freed memory to the OS."""

import mmap
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from creaseline.llm.batches import SLICE_BYTES, map_columns
from tests.builders import values

MB = 1024 * 1024
BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_texts(spark):
    """Return 30 MB of text in one partition, well below Spark's per-batch row limit."""
    return spark.range(300, numPartitions=1).selectExpr(
        "id", "rpad(id, 100000, 'x') AS text"
    )


def collect_batch_sizes(texts_df) -> list[tuple]:
    """Return each text's id, length and the size in bytes of the batch that carried it to Python."""

    def measure_batch(column: pa.Array) -> tuple:
        return pc.utf8_length(column), [column.get_total_buffer_size()] * len(column)

    output_schema = "length int, held bigint"
    return values(
        map_columns(
            texts_df, measure_batch, reads=["text"], keeps=["id"], adds=output_schema
        )
    )


def test_long_texts_arrive_intact_in_bounded_batches(long_texts):
    rows = collect_batch_sizes(long_texts)
    assert [row[:2] for row in rows] == [(n, 100_000) for n in range(300)]
    assert max(batch_bytes for _, _, batch_bytes in rows) <= SLICE_BYTES


def test_text_larger_than_batch_limit_arrives_intact(spark):
    texts_df = spark.range(2, numPartitions=1).selectExpr(
        "id", f"rpad(id, {8 * MB}, 'x') AS text"
    )
    assert [row[:2] for row in collect_batch_sizes(texts_df)] == [
        (0, 8 * MB),
        (1, 8 * MB),
    ]


def test_respects_session_batch_limit(spark, settings, long_texts):
    settings(BATCH_LIMIT_KEY, 16 * MB)
    assert (
        15 * MB
        < max(batch_bytes for _, _, batch_bytes in collect_batch_sizes(long_texts))
        < 17 * MB
    )


def test_releases_freed_memory_between_slices(long_texts):
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_100_mb(column: pa.Array) -> tuple:
        rss_before = get_rss_bytes()
        arrays = [pa.repeat(1, 1024 * 1024 // 8) for _ in range(100)]
        rss_during = get_rss_bytes()
        arrays.clear()
        return [rss_before] * len(column), [rss_during] * len(column)

    output_schema = "before bigint, during bigint"
    rows = values(
        map_columns(
            long_texts,
            allocate_100_mb,
            reads=["text"],
            keeps=["id"],
            adds=output_schema,
        )
    )
    first_peak_rss = rows[0][2]
    last_start_rss = rows[-1][1]
    assert first_peak_rss - last_start_rss > 50 * MB
