"""Exact prefix filtering for a Jaccard similarity threshold (Chaudhuri, Ganti and Kaushik, 2006).

If all sets use the same global ordering, any two that meet the threshold share an element in their
prefixes. Shingles are ordered rarest first, so a very common passage sorts last and only groups
texts that contain little else. There are no false negatives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.minmax_hash import MinMaxHasher
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize


def group_by_rare_shingles(
    texts_df: DataFrame, hasher: MinMaxHasher, threshold_pct: int
) -> DataFrame:
    """Map ``node, text`` to ``group, node`` so that any two similar texts share a group."""
    shingle_sets_df = map_columns(
        texts_df,
        vectorize_row_function(
            lambda text: (hasher.shingle_hashes(text).view("int64"),)
        ),
        reads=["text"],
        keeps=["node"],
        adds="shingles array<bigint>",
    )
    min_overlap_expr = f"({threshold_pct}L * size(shingles) + 99) div 100 AS needed"
    shingles_df = materialize(
        shingle_sets_df.selectExpr(
            "node", min_overlap_expr, "explode(shingles) AS group"
        ),
        "sets",
    )
    shared_shingles_df = (
        shingles_df.groupBy("group").agg(F.count("*").alias("texts")).where("texts > 1")
    )
    # Any ``needed`` shared shingles include at least one outside the ``needed - 1`` most frequent.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("texts"), "group")
    )
    return (
        with_summary(
            shingles_df, shared_shingles_df, ["group"], size="texts", salt_by="node"
        )
        .withColumn("commonness", frequency_rank)
        .where("commonness >= needed")
        .select("group", "node")
    )
