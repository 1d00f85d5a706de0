"""Tests that each row is written exactly once, to its assigned shard and slot."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from creaseline.llm.shard_files import write_shards
from creaseline.llm.sharding import assign_shards
from tests.builders import values
from tests.llm.corpora import documents, prose

DISTINCT_DOCS = [(n, prose(n, 5)) for n in range(20)]
EDGE_CASE_DOCS = [
    (None, "a"),
    (None, "a"),
    (None, "b"),
    (1, None),
    (1, ""),
    (2, "c"),
    (2, "c"),
    (2, "d"),
]


@pytest.mark.parametrize(
    "rows",
    [DISTINCT_DOCS, [*EDGE_CASE_DOCS, (3, "é" * 1_000_000)]],
    ids=["distinct", "odd"],
)
def test_writes_each_row_once_to_its_assigned_file(spark, tmp_path, rows):
    docs = documents(spark, rows)
    output_dir = tmp_path / "shards"
    assignment = assign_shards(docs, 2)
    write_shards(docs, assignment, str(output_dir), rows_per_file=4)

    written_df = spark.read.parquet(str(output_dir))
    assert Counter(
        map(tuple, written_df.select("doc_id", "text").collect())
    ) == Counter(rows)
    assignment_columns = "doc_id", "shard", "slot"
    assert values(written_df, *assignment_columns) == values(
        assignment, *assignment_columns
    )
    assert set(values(written_df, "row", "key", "size")) == {("extra",) * 3}
    for partition_dir in output_dir.glob("shard=*/part=*"):
        (file,) = partition_dir.glob("*.parquet")
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        first_slot = 4 * int(partition_dir.name[5:])
        assert (
            slots == list(range(first_slot, first_slot + len(slots)))
            and len(slots) <= 4
        )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    docs = documents(spark, [])
    output_dir = tmp_path / "shards"
    assignment = assign_shards(docs, 2)
    write_shards(docs, assignment, str(output_dir))
    assert output_dir.is_dir() and not list(output_dir.glob("shard=*"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, assignment, str(output_dir))
