"""Sum the unigram and bigram weights of each text, using a weights table of any size.

The most frequent keys are broadcast and looked up map-side. The remaining keys are rare, so they
can be joined without skew, and a pre-filter limits that join to their probable matches.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns
from creaseline.llm.bracketing import flag_top_k
from creaseline.llm.key_filter import KeyFilter
from creaseline.llm.word_ids import BATCH_BYTES, NO_WORD, pack_pair_keys, split_words
from creaseline.runtime.scratch import materialize

# About 16 MB.
MAX_BROADCAST_KEYS = 1_000_000


def sum_weights(
    texts: DataFrame, weights: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``total``, the sum of its n-gram weights.

    ``weights`` is a materialized table of ``key, weight, frequency``. The texts are read once and
    not shuffled. ``max_broadcast_keys`` affects the query plan, not the result.
    """
    flagged = flag_top_k(
        weights.withColumnRenamed("frequency", "score"), max_broadcast_keys, ["key"]
    )
    frequent = flagged.where("chosen").toArrow()
    rare = flagged.where("NOT chosen")
    has_rare = not rare.isEmpty()
    # Missing keys get index -1, which selects the appended zero weight.
    lookup = pd.Index(frequent["key"].to_numpy()), np.append(
        frequent["weight"].to_numpy(), 0.0
    )
    lookup += (KeyFilter.of(rare) if has_rare else None,)
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)

    def sum_batch_weights(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        index, values, rare_filter = broadcast_lookup.value
        words = split_words(batch)
        keys = np.column_stack(
            [pack_pair_keys(context, words.ids) for context in (NO_WORD, words.back(1))]
        )
        keys = keys.ravel()
        text_indices = words.text_no.repeat(2)
        totals = np.bincount(text_indices, values[index.get_indexer(keys)])
        candidate_indices = rare_filter.passing(keys) if rare_filter else []
        offsets = np.searchsorted(
            text_indices[candidate_indices], np.arange(len(batch) + 1)
        )
        candidate_keys = pa.ListArray.from_arrays(offsets, keys[candidate_indices])
        return np.bincount(words.text_no) - 1, totals, candidate_keys

    passthrough_cols = texts.drop("text").columns
    sums = map_columns(
        texts,
        sum_batch_weights,
        reads=["text"],
        keeps=passthrough_cols,
        adds="n_words bigint, total double, open_keys array<bigint>",
        slice_bytes=BATCH_BYTES,
    )
    if not has_rare:
        return sums.drop("open_keys")
    sums = materialize(
        sums.withColumn("row_no", F.monotonically_increasing_id()), "sums"
    )
    rare_matches = sums.selectExpr("row_no", "explode(open_keys) AS key").join(
        rare, "key"
    )
    rare_sums = rare_matches.groupBy("row_no").agg(F.sum("weight").alias("rest"))
    total = F.expr("total + coalesce(rest, 0) AS total")
    return sums.join(rare_sums, "row_no", "left").select(
        *passthrough_cols, "n_words", total
    )
