"""Test salting of skewed buckets, components and duplicate groups when broadcasting is disabled."""

import pytest
from pyspark.sql import functions as F

from creaseline.llm import near_duplicates
from creaseline.llm.components import relabelled
from creaseline.llm.decontamination import find_contamination, remove_contamination
from creaseline.llm.minmax_hash import MinMaxHasher
from creaseline.operators import hot_groups
from tests.builders import values
from tests.llm.corpora import documents, replace_words, prose, table
from tests.llm.test_near_duplicates import brute_force_deduplicate


@pytest.fixture(autouse=True)
def as_in_a_huge_corpus(monkeypatch):
    monkeypatch.setattr("creaseline.runtime.sizing.BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 0)
    monkeypatch.setattr(hot_groups, "ROWS_PER_SHARD", 5)
    monkeypatch.setitem(hot_groups.with_summary.__kwdefaults__, "shard_size", 5)


def test_skewed_component_and_bucket_are_spread_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = spark.range(300).selectExpr("if(id < 100, 0, id) AS group", "id AS node")
    component_members = relabelled(keys, "group", spark.sql("SELECT 0L, 7L")).where(
        "group = 7"
    )
    bucket_members = near_duplicates._select_bucket_members(
        keys, keys.groupBy("group").count(), F.col("count") > 1
    )
    for df in component_members, bucket_members:
        nodes, partition_ids = zip(
            *values(df.select("node", F.spark_partition_id().alias("task")))
        )
        assert nodes == tuple(range(100)) and len(set(partition_ids)) > 1


def test_salted_near_duplicates_match_brute_force(spark):
    texts = [prose(seed, 100) for seed in range(5)]
    texts += [replace_words(texts[0], 2 * n, mark=n) for n in range(40)]
    texts += [replace_words(texts[1], *range(0, 7 * n, 7)) for n in range(10)]
    docs = documents(spark, enumerate(texts))
    result = near_duplicates.find_near_duplicates(docs, MinMaxHasher(3), block_rows=3)
    assert values(result.drop("row_key")) == brute_force_deduplicate(texts, 3)


def test_each_salted_duplicate_is_matched_and_decontaminated_once(spark):
    benchmark = table(spark, "benchmark", [(n, f"item{n} of many") for n in range(8)])
    text = "Hi " + " ".join(f"item{n} of many" for n in range(8))
    docs = documents(spark, [(n, text) for n in range(30)]).withColumn(
        "tags", F.expr("map(1, 2)")
    )
    cleaned = remove_contamination(docs, benchmark, bytes_per_automaton=60)
    assert values(cleaned, "doc_id", "text") == [(n, "Hi ") for n in range(30)]
    result = find_contamination(docs, benchmark, bytes_per_automaton=60)
    assert values(result, "doc_id", "n_hit") == [(n, 24) for n in range(30)]
