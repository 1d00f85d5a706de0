"""Test the iterative models against dense NumPy solutions and hand-built graphs."""

import numpy as np
import pytest

from creaseline.errors import ConvergenceError
from creaseline.models import bradley_terry, elo, linear_system, teammates
from creaseline.queries import ratings, ratings_sql
from creaseline.sources.dataset import Dataset
from tests.builders import values
from tests.duck import as_tuples, assert_same_rows, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


@parametrize_data_dirs
def test_adjusted_ratings_match_ridge_regression(spark, data_dir):
    balls = as_tuples(run_sql(data_dir, ratings_sql.BALLS_FACED))
    player_roles = sorted(
        {(b[0], "batter") for b in balls} | {(b[1], "bowler") for b in balls}
    )
    index = {player_role: i for i, player_role in enumerate(player_roles)}
    mean = np.mean([runs for *_, runs in balls])
    gram_matrix = np.zeros((len(player_roles), len(player_roles)))
    rhs = np.zeros(len(player_roles))
    for batter, bowler, runs in balls:
        pair = [index[batter, "batter"], index[bowler, "bowler"]]
        gram_matrix[np.ix_(pair, pair)] += 1
        rhs[pair] += runs - mean
    effects = np.linalg.solve(gram_matrix + 100 * np.eye(len(player_roles)), rhs)

    actual = values(ratings.adjusted_player_ratings(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*p, n) for p, n in zip(player_roles, gram_matrix.diagonal())
    ]
    assert [row[3] for row in actual] == pytest.approx(100 * (mean + effects), rel=1e-3)


@parametrize_data_dirs
def test_network_rank_matches_pagerank(spark, data_dir):
    edges = as_tuples(run_sql(data_dir, ratings_sql.DISMISSAL_LINKS))
    players = sorted({player for edge in edges for player in edge[:2]})
    size = len(players)
    adjacency = np.zeros((size, size))
    for batter, bowler, *_ in edges:
        adjacency[players.index(bowler), players.index(batter)] += 1
    out_degree = adjacency.sum(axis=0)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / size
    )
    scores = np.linalg.solve(np.eye(size) - 0.85 * transition, np.full(size, 0.15))

    actual = values(ratings.dismissal_network_rank(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(players, adjacency.sum(axis=1), out_degree)
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-3)


def test_solver_result_is_unchanged_when_high_degree_node_is_sharded(spark):
    nodes = spark.range(31).selectExpr("id AS node", "2 AS diagonal", "1 AS constant")
    edges = spark.range(1, 30).selectExpr(
        "0L AS source", "id AS target", "id / 30 AS weight"
    )
    actual = dict(
        values(linear_system.solve(nodes, edges, tolerance=1e-9, shard_size=4))
    )
    expected = {0: 0.5, 30: 0.5} | {node: 0.5 + node / 120 for node in range(1, 30)}
    assert actual == pytest.approx(expected)


def test_solver_converges_in_few_cycles_on_ill_conditioned_system(spark, monkeypatch):
    monkeypatch.setattr(linear_system, "MOST_CYCLES", 10)
    size = 30
    nodes = spark.range(size).selectExpr(
        "id AS node", "2.001D AS diagonal", "id AS constant"
    )
    edges = spark.range(size - 1).selectExpr(
        "stack(2, id, id + 1, id + 1, id) AS (source, target)", "1 AS weight"
    )
    matrix = 2.001 * np.eye(size) - np.eye(size, k=1) - np.eye(size, k=-1)
    actual = [
        value for _, value in values(linear_system.solve(nodes, edges, tolerance=1e-2))
    ]
    assert actual == pytest.approx(np.linalg.solve(matrix, np.arange(size)), rel=1e-3)


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear_system, "MOST_CYCLES", 1)
    nodes = spark.range(40).selectExpr(
        "id AS node", "1 AS diagonal", "int(id = 0) AS constant"
    )
    edges = spark.range(39).selectExpr(
        "id AS source", "id + 1 AS target", "0.99D AS weight"
    )
    with pytest.raises(ConvergenceError):
        linear_system.solve(nodes, edges, tolerance=1e-6)


@parametrize_data_dirs
def test_team_strengths_balance_expected_and_actual_wins(spark, data_dir):
    games = as_tuples(run_sql(data_dir, ratings_sql.DECIDED_GAMES))
    actual = values(ratings.team_strength(spark, data_dir))
    strengths = {team: value for team, _, _, value in actual}
    assert set(strengths) == {team for game in games for team in game}
    for team, matches, wins, strength in actual:
        team_games = [game for game in games if team in game]
        expected = sum(
            strength / (strengths[team1] + strengths[team2])
            for _, team1, team2 in team_games
        )
        assert (matches, wins) == (
            len(team_games),
            sum(game[0] == team for game in team_games),
        )
        assert 2 * strength / (strength + 1) + expected == pytest.approx(
            wins + 1, abs=1e-4
        )


def test_unbeaten_team_has_finite_strength(make):
    matches = make(
        "matches", *({"match_id": str(n), "winner": "owl"} for n in range(5))
    )
    # With s = 3 and t = 1/3, both sides of 5 + 1 = 2s / (s + 1) + 5s / (s + t) are 6.
    assert values(bradley_terry.team_strength(matches, make.policies.teams)) == [
        ("owl", 5, 5, pytest.approx(3)),
        ("yak", 5, 0, pytest.approx(1 / 3)),
    ]


def test_elo_peak_excludes_initial_rating(make):
    matches = make(
        "matches",
        {"match_id": "1", "event_name": "Cup", "winner": "owl"},
        {"match_id": "2", "event_name": "Cup", "result_type": "no result"},
        {
            "match_id": "3",
            "event_name": "Cup",
            "winner": "yak",
            "match_date": "0000-00-00",
        },
    )
    assert values(elo.competition_elo(matches)) == [
        ("Cup", "owl", 1, 1510.0, 1510.0),
        ("Cup", "yak", 1, 1490.0, 1490.0),
    ]


def test_elo_is_unchanged_when_competitions_are_processed_in_batches(spark, sample_dir):
    batched_df = elo.competition_elo(Dataset(spark, sample_dir).matches, leg_size=50)
    assert_same_rows(
        batched_df.toArrow(), run_sql(sample_dir, ratings_sql.COMPETITION_ELO)
    )


def test_teammate_groups_handle_long_chain_and_large_squad(make):
    chain = [
        {"match_id": f"c{i}", "player_id": f"c{i + offset:03}"}
        for i in range(300)
        for offset in (0, 1)
    ]
    large_squad = [
        {"match_id": "c0", "team": "yak", "player_id": f"s{n:03}"} for n in range(300)
    ]
    appearances = make("appearances", *chain, *large_squad, {"player_id": "alone"})
    groups = (
        teammates.find_teammate_groups(appearances)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert values(groups) == [("alone", 1, 1), ("c000", 301, 301), ("s000", 300, 300)]
