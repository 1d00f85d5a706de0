"""Measure the KL divergence between a target and a corpus over the resampling features.

The drop in divergence from a corpus to its sample is the "KL reduction" of Xie et al., 2023,
which allows samples to be compared without training a model on each.
"""

import numpy as np
from pyspark.sql import DataFrame

from creaseline.llm.resampling import HashedNgrams, count_features_by_bucket


def _compute_bucket_distribution(
    texts: DataFrame, features: HashedNgrams
) -> np.ndarray:
    counts = np.array(count_features_by_bucket(texts, features)) + 1.0
    return counts / counts.sum()


def compute_kl_divergences(
    target: DataFrame, *corpora: DataFrame, features: HashedNgrams = HashedNgrams()
) -> list[float]:
    """Return KL(target || corpus) in nats for each corpus, using add-one smoothing.

    Each ``text`` is read once and in full, including duplicates. A null text has no features, a
    table with no features is treated as uniform, and other columns are ignored.
    """
    target_dist = _compute_bucket_distribution(target, features)
    return [
        float(
            target_dist
            @ np.log(target_dist / _compute_bucket_distribution(corpus, features))
        )
        for corpus in corpora
    ]
