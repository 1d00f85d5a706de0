"""Test scratch storage, size-based broadcasting and repartitioning, and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from creaseline.errors import ConfigurationError
from creaseline.runtime import scratch, sizing
from creaseline.runtime.parallel import parallel_map


def is_marked_for_broadcast(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_ids_are_broadcast_only_up_to_threshold(spark):
    ids_df = spark.range(sizing.BROADCAST_IDS + 1)
    assert not is_marked_for_broadcast(sizing.broadcast_ids_if_small(ids_df))
    assert is_marked_for_broadcast(
        sizing.broadcast_ids_if_small(ids_df.where("id > 0"))
    )


def test_repartitions_only_large_inputs_with_few_partitions(spark):
    small_df = spark.range(9, numPartitions=1)
    one_partition_df = spark.range(10**6, numPartitions=1)
    two_partition_df = spark.range(10**6, numPartitions=2)
    assert sizing.spread(small_df, "id") is small_df
    assert sizing.spread(two_partition_df, "id") is two_partition_df
    parallelism = spark.sparkContext.defaultParallelism
    assert sizing.spread(one_partition_df, "id").rdd.getNumPartitions() == parallelism


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    owners = parallel_map(spark, lambda _: context.getLocalProperty("owner"), "ab")
    assert owners == {"a": "nightly", "b": "nightly"}


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint(spark, "counter")
    state = spark.range(1)
    for _ in range(3):
        state = checkpoint.advance(state.selectExpr("id + 1 AS id"))
    checkpoint_dir = Path(urlparse(state.inputFiles()[0]).path).parents[1]
    assert state.first().id == 3 and len([*checkpoint_dir.iterdir()]) == 1
