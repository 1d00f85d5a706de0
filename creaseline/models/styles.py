"""Batter scoring profiles, nearest-neighbour search and k-means clustering into styles."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import rules
from creaseline.runtime.scratch import materialize

MIN_BALLS_FACED = 100
# A profile holds the fraction of balls faced in each of these bands of runs off the bat.
SCORING_BANDS = ("< 1", "= 1", "BETWEEN 2 AND 3", "BETWEEN 4 AND 5", "> 5")

RANDOM_SEED = 20
NUM_CURVES = 6
NEIGHBOR_WINDOW_SIZE = 48
ROWS_PER_TASK = 100_000


def build_scoring_profiles(
    deliveries: DataFrame, min_balls: int = MIN_BALLS_FACED
) -> DataFrame:
    """Materialize ``player_id, balls, profile`` for batters who faced at least ``min_balls``."""
    fraction_exprs = ", ".join(
        f"count_if(runs_batter {band}) / count(*)" for band in SCORING_BANDS
    )
    profiles = (
        rules.exclude_super_overs(deliveries)
        .where(rules.is_faced())
        .groupBy(F.col("batter_id").alias("player_id"))
        .agg(F.count("*").alias("balls"), F.expr(f"array({fraction_exprs}) AS profile"))
        .where(F.col("balls") >= min_balls)
    )
    return materialize(profiles, "profiles")


def _project_onto_z_curves(profiles: DataFrame) -> DataFrame:
    """Compute each profile's index on several randomly rotated and shifted Z-order curves."""
    rng = np.random.default_rng(RANDOM_SEED)
    num_bands = len(SCORING_BANDS)
    num_axes, num_bits = num_bands - 1, 15
    # The fractions sum to 1, so four axes orthogonal to (1, ..., 1) preserve all distances.
    bases = [
        np.linalg.qr(
            np.column_stack(
                [np.ones(num_bands), rng.normal(size=(num_bands, num_axes))]
            )
        )[0][:, 1:]
        for _ in range(NUM_CURVES)
    ]
    shifts = rng.uniform(1, 2, size=(NUM_CURVES, num_axes))

    # Nested functions are pickled by value, so executors don't need this package installed.
    def compute_z_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["profile"].flatten().to_numpy().reshape(-1, num_bands)
            for curve, (basis, shift) in enumerate(zip(bases, shifts)):
                cells = ((points @ basis + shift) / 3 * 2**num_bits).astype(np.int64)
                z_index = np.zeros(len(points), dtype=np.int64)
                for bit in reversed(range(num_bits)):
                    for axis in range(num_axes):
                        z_index = z_index << 1 | cells[:, axis] >> bit & 1
                curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield curve_batch.append_column("place", pa.array(z_index))

    schema = "player_id string, profile array<double>, curve bigint, place bigint"
    return profiles.select("player_id", "profile").mapInArrow(compute_z_indices, schema)


def _find_nearest_on_curves(
    sorted_profiles: DataFrame, k: int, window_size: int
) -> DataFrame:
    """Find each row's ``k`` nearest profiles within ``window_size`` rows on either side."""
    num_bands = len(SCORING_BANDS)
    offsets = np.array(
        [offset for offset in range(-window_size, window_size + 1) if offset]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        rows = pa.concat_batches(batches)
        ids = rows["player_id"]
        curves = rows["curve"].to_numpy()
        points = rows["profile"].flatten().to_numpy().reshape(-1, num_bands)
        for query_idx in np.array_split(
            np.arange(len(rows)), math.ceil(len(rows) / 4096)
        ):
            window_idx = query_idx[:, None] + offsets
            candidate_idx = window_idx.clip(0, len(rows) - 1)
            sq_dists = sum(
                (band[candidate_idx] - band[query_idx, None]) ** 2 for band in points.T
            )
            sq_dists[
                (candidate_idx != window_idx)
                | (curves[candidate_idx] != curves[query_idx, None])
            ] = np.inf
            top_k = np.argpartition(sq_dists, k, axis=1)[:, :k]
            neighbors = {
                "player_id": ids.take(query_idx.repeat(k)),
                "similar_id": ids.take(
                    np.take_along_axis(candidate_idx, top_k, axis=1).ravel()
                ),
                "distance": np.sqrt(
                    np.take_along_axis(sq_dists, top_k, axis=1).ravel()
                ),
            }
            yield pa.record_batch(neighbors).filter(np.isfinite(neighbors["distance"]))

    return sorted_profiles.mapInArrow(
        search_partition, "player_id string, similar_id string, distance double"
    )


def find_similar_batters(
    profiles: DataFrame,
    k: int = 5,
    rows_per_task: int = ROWS_PER_TASK,
    window_size: int = NEIGHBOR_WINDOW_SIZE,
) -> DataFrame:
    """Return each profile's ``k`` approximate nearest neighbours with their exact distances.

    Profiles are sorted along space-filling curves and compared with ``window_size`` rows on either
    side, so the cost is linear even if a third of the profiles are identical. Using several curves
    recovers neighbours separated by a discontinuity in one curve or by a partition boundary.
    """
    num_partitions = math.ceil(profiles.count() * NUM_CURVES / rows_per_task) or 1
    sorted_profiles = (
        _project_onto_z_curves(profiles)
        .repartitionByRange(num_partitions, "curve", "place", "player_id")
        .sortWithinPartitions("curve", "place", "player_id")
    )
    return (
        _find_nearest_on_curves(sorted_profiles, k, max(window_size, k))
        .groupBy("player_id")
        .agg(F.expr("sort_array(collect_set((distance, similar_id))) AS found"))
        .selectExpr("player_id", f"posexplode(slice(found, 1, {k})) AS (index, other)")
        .selectExpr(
            "player_id", "index + 1L AS position", "other.similar_id", "other.distance"
        )
    )


def _distance_sql(centroid: Sequence[str]) -> str:
    squared_diffs = (
        f"pow(profile[{band}] - {coord}, 2)" for band, coord in enumerate(centroid)
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def cluster_batter_styles(profiles: DataFrame, num_styles: int = 6) -> DataFrame:
    """Cluster profiles with k-means and return each one's cluster and distance to its centroid."""
    if profiles.isEmpty():
        return profiles.selectExpr(
            "player_id", "balls", "0L AS style", "0D AS distance"
        )
    features = profiles.select(array_to_vector("profile").alias("features"))
    # The block solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=num_styles, seed=RANDOM_SEED, maxIter=50, tol=1e-3, solver="row")
    fitted_centroids = kmeans.fit(features).clusterCenters()
    distance_exprs = ", ".join(
        _distance_sql([f"{x!r}D" for x in centroid.tolist()])
        for centroid in fitted_centroids
    )
    assignments = profiles.selectExpr(
        "*", f"array({distance_exprs}) AS distances"
    ).selectExpr("*", "array_position(distances, array_min(distances)) - 1 AS style")
    # K-means stops just short of a fixed point, so recompute centroids from the final assignments.
    centroid_cols = [f"centre{band}" for band in range(len(SCORING_BANDS))]
    centroids = assignments.groupBy("style").agg(
        *(
            F.expr(f"avg(profile[{band}]) AS {name}")
            for band, name in enumerate(centroid_cols)
        )
    )
    return assignments.join(F.broadcast(centroids), "style").selectExpr(
        "player_id", "balls", "style", f"{_distance_sql(centroid_cols)} AS distance"
    )
