"""Test that salting distributes skewed keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from creaseline.operators import hot_groups, quality
from creaseline.operators.hot_groups import skew_aware_join, with_summary
from creaseline.queries import jobs, jobs_sql
from creaseline.queries.validation import LEAGUE
from creaseline.sources.dataset import Dataset
from tests.builders import values
from tests.duck import assert_same_rows, run_sql


def test_with_summary_distributes_hot_key_and_joins_each_row_once(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(900).selectExpr("id", "if(id < 300, 0, id) AS key")
    key_counts = skewed_df.groupBy("key").agg(F.count("*").alias("members"))
    joined = with_summary(
        skewed_df, key_counts, ["key"], size="members", salt_by="id", shard_size=20
    )
    actual = values(
        joined.withColumn("task", F.spark_partition_id()), "id", "members", "task"
    )
    assert [row[:2] for row in actual] == [
        (n, 300 if n < 300 else 1) for n in range(900)
    ]
    assert len({partition_id for *_, partition_id in actual[:300]}) > 1


def simulate_large_archive(monkeypatch, rows_per_shard: int) -> None:
    monkeypatch.setattr("creaseline.runtime.sizing.BROADCAST_BYTES", 0)
    monkeypatch.setattr(hot_groups, "ROWS_PER_SHARD", rows_per_shard)


@pytest.mark.parametrize(
    ("how", "spread"), [("left", {0, 1, None}), ("left_anti", {1, None})]
)
def test_skew_aware_join_distributes_matched_unmatched_and_null_hot_keys(
    spark, settings, monkeypatch, how, spread
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    simulate_large_archive(monkeypatch, rows_per_shard=20)
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 900, nullif(id % 3, 2), id) AS key", "id"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS entry")
    joined = skew_aware_join(skewed_df, lookup_df, "key", how, salt_by="id")
    actual = values(joined.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == values(skewed_df.join(lookup_df, "key", how))
    partitions_by_key = {
        key: {row[-1] for row in actual if row[0] == key} for key, *_ in actual
    }
    assert {
        key
        for key, partition_ids in partitions_by_key.items()
        if len(partition_ids) > 1
    } == spread


def test_salting_player_keys_preserves_check_results_and_restated_ids(
    spark, awkward_dir, monkeypatch
):
    def run_checks() -> list:
        check_dfs = quality.count_checks_by_match(
            tables, LEAGUE
        ), quality.unresolved_batters(tables)
        return [values(df) for df in check_dfs]

    tables = Dataset(spark, awkward_dir).base_tables()
    unsalted_results = run_checks()
    simulate_large_archive(monkeypatch, rows_per_shard=1)
    assert run_checks() == unsalted_results and all(unsalted_results)
    restated = jobs.restate_identities(spark, awkward_dir).toArrow()
    assert_same_rows(restated, run_sql(awkward_dir, jobs_sql.RESTATE_IDENTITIES))
