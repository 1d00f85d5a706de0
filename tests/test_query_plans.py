"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from creaseline.queries import analysis, ingest, records, validation
from creaseline.queries.catalogue import get_all_queries

RELATIONAL_MODULES = {module.__name__ for module in (records, analysis, validation)}
# These two queries broadcast one join side after checking its size; see their dedicated test.
INNINGS_LEADERBOARDS = ["lb_highest_scores", "lb_best_bowling"]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_is_small(settings):
    """Disable automatic broadcast joins to simulate a dataset in which every table is large."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 999)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_all_queries().items()
        if query.__module__ in RELATIONAL_MODULES
    ],
)
def test_query_avoids_forced_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, nothing_is_small, name
):
    plan = get_executed_plan(get_all_queries()[name](spark, sample_dir))
    assert not re.search(
        "NestedLoop|CartesianProduct|EvalPython|InPandas|InArrow", plan
    )
    expected_broadcasts = (
        len(INNINGS_LEADERBOARDS)
        if name == "check_known_records"
        else name in INNINGS_LEADERBOARDS
    )
    assert plan.count("BroadcastHashJoin") == expected_broadcasts


def get_shuffle_keys(df) -> list[str]:
    raw_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in raw_keys)


@pytest.mark.parametrize("name", INNINGS_LEADERBOARDS)
def test_large_players_table_is_joined_after_top_n_limit(
    spark, sample_dir, nothing_is_small, monkeypatch, name
):
    broadcast_df = get_all_queries()[name](spark, sample_dir)
    monkeypatch.setattr("creaseline.runtime.sizing.BROADCAST_BYTES", 0)
    fallback_df = get_all_queries()[name](spark, sample_dir)
    assert "player_id" not in get_shuffle_keys(broadcast_df)
    assert (
        "stored_players"
        not in get_executed_plan(fallback_df).rpartition("TakeOrderedAndProject")[2]
    )
    assert fallback_df.collect() == broadcast_df.collect()


def test_batting_scores_are_joined_once(spark, sample_dir, nothing_is_small):
    keys = get_shuffle_keys(records.batting_innings(spark, sample_dir))
    assert keys == ["match_id"] * 3 + ["match_id, innings_no, batter_id, batting_team"]


@pytest.mark.parametrize(
    ("name", "scans"),
    [("player_profiles", 1), ("batting_form", 0), ("check_non_negative", 0)],
)
def test_deliveries_are_scanned_once_or_only_during_materialization(
    spark, sample_dir, nothing_is_small, name, scans
):
    assert (
        get_executed_plan(get_all_queries()[name](spark, sample_dir)).count(
            "stored_deliveries"
        )
        == scans
    )


def test_mentions_are_not_shuffled_by_match(spark, sample_dir, nothing_is_small):
    assert "match_id" not in "".join(
        get_shuffle_keys(ingest.ingest_players(spark, sample_dir))
    )


def test_leaderboard_prunes_columns_and_avoids_global_sort(
    spark, sample_dir, nothing_is_small
):
    plan = get_executed_plan(records.lb_most_runs(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "stored_deliveries" in line]
    assert "non_striker_id" not in scan and "Not(EqualTo(is_super_over,true))" in scan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_flattening_parses_valid_json_once_without_shuffling_documents(
    spark, sample_dir, nothing_is_small
):
    plan = get_executed_plan(ingest.ingest_deliveries(spark, sample_dir))
    from_json_lines = [line for line in plan.splitlines() if "from_json" in line]
    assert [re.search(r"Generate \w+", line).group() for line in from_json_lines] == [
        "Generate inline",
        "Generate explode",
    ]
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"spelling"}
