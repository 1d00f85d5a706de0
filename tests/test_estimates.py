"""Compare sketches, nearest-neighbour search and clustering with exact, brute-force results."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from creaseline.models import styles
from creaseline.queries import analysis, ratings
from creaseline.queries.analysis_sql import (
    EXACT_DISTINCT_MATCHUPS,
    SCORES_AFTER_EACH_OVER,
)
from creaseline.queries.ratings_sql import BALLS_FACED
from tests.builders import values
from tests.duck import as_tuples, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


def reference_profiles(data_dir) -> dict[str, np.ndarray]:
    runs_by_batter_sql = (
        f"SELECT batter_id, list(runs_batter) FROM ({BALLS_FACED}) GROUP BY ALL"
    )
    return {
        player: np.bincount(np.digitize(runs, [1, 2, 4, 6]), minlength=5) / len(runs)
        for player, runs in as_tuples(run_sql(data_dir, runs_by_batter_sql))
        if len(runs) >= 100
    }


def profiles_to_df(spark, profiles: dict[str, np.ndarray]):
    columns = {
        "player_id": list(profiles),
        "profile": [list(p) for p in profiles.values()],
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr("*", "100L AS balls")


def check_neighbours_and_get_recall(
    neighbours, profiles: dict[str, np.ndarray]
) -> float:
    """Assert the result's invariants and return its recall against the exact nearest neighbours."""
    points = np.array(list(profiles.values()))
    k = min(5, len(profiles) - 1)
    actual = values(neighbours)
    assert len(actual) == k * len(profiles)
    hits = []
    for player, rows in groupby(actual, key=lambda row: row[0]):
        _, ranks, neighbour_ids, distances = zip(*rows)
        assert ranks == tuple(range(1, k + 1))
        assert len(set(neighbour_ids) - {player}) == k
        exact_distances = [
            np.linalg.norm(profiles[player] - profiles[neighbour_id])
            for neighbour_id in neighbour_ids
        ]
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(exact_distances, abs=1e-9)
        )
        kth_distance = np.sort(np.linalg.norm(points - profiles[player], axis=1))[k]
        hits += [distance <= kth_distance + 1e-9 for distance in distances]
    return np.mean(hits) if hits else 1.0


@parametrize_data_dirs
def test_similar_batters_has_high_recall(spark, data_dir):
    neighbours = ratings.similar_batters(spark, data_dir)
    assert (
        check_neighbours_and_get_recall(neighbours, reference_profiles(data_dir))
        >= 0.97
    )


def test_neighbour_search_has_high_recall_across_tasks_with_duplicate_profiles(spark):
    points = np.random.default_rng(3).dirichlet([8, 8, 2, 3, 1], size=6000)
    points[:2000] = points[0]
    profiles = {f"p{i}": point for i, point in enumerate(points)}
    neighbours = styles.find_similar_batters(
        profiles_to_df(spark, profiles), rows_per_task=2500
    )
    assert check_neighbours_and_get_recall(neighbours, profiles) >= 0.97


@pytest.mark.parametrize("batters", [1, 2, 5])
def test_small_input_returns_all_neighbours_and_one_cluster_per_batter(spark, batters):
    profiles = {f"p{i}": np.eye(5)[i] for i in range(batters)}
    profiles_df = profiles_to_df(spark, profiles)
    assert (
        check_neighbours_and_get_recall(
            styles.find_similar_batters(profiles_df), profiles
        )
        == 1
    )
    assert values(styles.cluster_batter_styles(profiles_df), "style", "distance") == [
        (style, 0.0) for style in range(batters)
    ]


def test_style_clusters_are_compact_around_their_centroids(spark, sample_dir):
    profiles = reference_profiles(sample_dir)
    players, _, cluster_ids, distances = zip(
        *values(ratings.batter_styles(spark, sample_dir))
    )
    assert list(players) == sorted(profiles)
    assert set(cluster_ids) == set(range(6))

    points, cluster_ids = np.array([profiles[player] for player in players]), np.array(
        cluster_ids
    )
    centroids = np.array(
        [points[cluster_ids == style].mean(axis=0) for style in range(6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), cluster_ids], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert np.sum(np.square(distances)) <= 0.5 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, EXACT_DISTINCT_MATCHUPS)
    actual = values(analysis.approx_distinct_matchups(spark, data_dir))
    for estimate, expected in zip(actual, sorted(as_tuples(exact)), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@parametrize_data_dirs
def test_approx_par_scores_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(data_dir, SCORES_AFTER_EACH_OVER)
    actual = values(analysis.approx_par_scores(spark, data_dir))
    for row, (venue, over, scores) in zip(
        actual, sorted(as_tuples(exact)), strict=True
    ):
        assert row[:3] == (venue, over, len(scores))
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert estimate in scores
            assert np.mean(np.less(scores, estimate)) <= quantile + 0.01
            assert np.mean(np.less_equal(scores, estimate)) >= quantile - 0.01
