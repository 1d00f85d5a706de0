"""Verify that partition sizes and per-row work stay small as the dataset grows."""

import re

import numpy as np
import pytest

from creaseline.models import linear_system
from creaseline.operators import breakdowns, people, tallies
from creaseline.plans.tables import MATCH_TABLES
from creaseline.sinks import exports
from creaseline.sinks.layout import Bucketing
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Release, Warehouse
from tests.builders import ball, match_document, turn, values, wicket


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Disable size-based broadcast joins to simulate a dataset in which every table is large."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("creaseline.runtime.sizing.BROADCAST_BYTES", 0)


def get_shuffles(df) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)
    return [
        (re.sub(r"#\d+L?", "", keys), int(num_partitions))
        for keys, num_partitions in exchanges
    ]


def test_large_table_is_exported_as_multiple_self_contained_csv_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "CSV_ROWS_PER_FILE", 4)
    df = spark.range(10, numPartitions=1).selectExpr(
        "id", "concat('a\\nb', id) AS text"
    )
    exports.export_tables({"t": df}, str(tmp_path), ["csv"])
    file_contents = [
        file.read_text() for file in (tmp_path / "csv" / "t").glob("*.csv")
    ]
    assert sorted(text.count("a\nb") for text in file_contents) == [2, 4, 4]
    assert all(text.startswith("id,text\n") for text in file_contents)
    assert values(exports.read_export(spark, str(tmp_path), "csv")["t"]) == values(df)


@pytest.mark.parametrize("matches", [40, 80])
def test_aggregation_partitions_scale_with_match_count(
    make, as_if_large, monkeypatch, matches
):
    monkeypatch.setattr(tallies, "TALLIES_PER_TASK", 10)
    ids = [{"match_id": str(i)} for i in range(matches)]
    aggregated_df = tallies.aggregate_by_match(
        {name: make(name, *ids) for name in ("matches", "appearances")}
    )
    assert set(get_shuffles(aggregated_df)) == {("match_id", matches // 10)}
    assert values(aggregated_df, "squads.matches_played") == [1] * matches


@pytest.mark.parametrize("arriving", [[], [("100", 7), ("900", 8)]])
def test_upsert_into_large_buckets_partitions_only_new_rows(
    spark, tmp_path, monkeypatch, arriving
):
    monkeypatch.setattr("creaseline.sinks.warehouse.ROWS_WORTH_A_JOB", 1)
    schema = "id string, runs bigint"
    unchanged_rows = [("101", 2)] * 8 + [("300", None), (None, 5)]
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.release() as release:
        existing_df = spark.createDataFrame(
            [("100", 1), ("200", 3), *unchanged_rows], schema
        )
        release.write("t", existing_df, Bucketing("id", 8))
    stored_batches = []
    original_store = Release._store

    def spy_store(release, name, df, *args, **kwargs):
        stored_batches.append(values(df))
        return original_store(release, name, df, *args, **kwargs)

    monkeypatch.setattr(Release, "_store", spy_store)
    ids = spark.sql("VALUES ('100'), ('200'), ('900') AS t(id)")
    updates_df = spark.createDataFrame(arriving, schema).limit(len(arriving))
    expected = values(spark.createDataFrame(unchanged_rows + arriving, schema))
    for _ in range(3):
        with warehouse.release() as release:
            assert values(Upsert(release, ids).replace("t", updates_df)) == arriving
        assert values(Warehouse(spark, tmp_path)["t"]) == expected
        assert warehouse.recorded_counts() == {"t": len(expected)}
    assert stored_batches == [arriving] * 3
    assert len(list(tmp_path.glob("build-*/t/table_copy=*"))) <= 3


def test_bipartite_solver_updates_one_side_per_step(spark, monkeypatch):
    weights = {
        (a, b): -1.0 - a * b % 3 for a in range(6) for b in range(6, 12) if (a + b) % 4
    }
    weights |= {(b, a): weight for (a, b), weight in weights.items()}
    constants = [0.0] * 6 + [3.0, -1.0, 4.0, -1.0, 5.0, -9.0]
    matrix = 20 * np.eye(12)
    for pair, weight in weights.items():
        matrix[pair] = -weight
    equations = [(node, 20.0, constant) for node, constant in enumerate(constants)]
    nodes = spark.createDataFrame(equations, ["node", "diagonal", "constant"])
    edges = [(*pair, weight) for pair, weight in weights.items()]
    edges = spark.createDataFrame(edges, ["source", "target", "weight"])
    original_best_mix = linear_system._best_mix
    nonzero_step_counts = []

    def spy_best_mix(state, stride):
        nonzero_step_counts.append(
            state.where("if(node < 6, step0, step1) != 0").count()
        )
        return original_best_mix(state, stride)

    monkeypatch.setattr(linear_system, "_best_mix", spy_best_mix)
    actual = dict(
        values(linear_system.solve(nodes, edges, tolerance=1e-9, two_sided=True))
    )
    assert list(actual.values()) == pytest.approx(np.linalg.solve(matrix, constants))
    assert set(nonzero_step_counts) == {0}


def test_smaller_tables_are_built_without_staged_deliveries(make):
    over = [ball(4), ball(0, wicket("caught", "Yan")), ball(1)]
    documents = make.intake({"1.json": match_document(turn(over))}).documents.drop(
        "innings"
    )
    innings, dismissals, fielding = (
        MATCH_TABLES[name].build(documents)
        for name in ("innings", "dismissals", "fielding_events")
    )
    assert values(innings, "total_runs", "wickets", "legal_balls") == [(5, 1, 3)]
    assert values(dismissals, "delivery_seq", "kind") == [(2, "caught")]
    assert values(fielding, "is_catch") == [True]
    assert values(
        people.mentions_by_match(documents).where("name = 'Yan'"), "mentions"
    ) == [1]


@pytest.mark.parametrize("balls", [40, 80])
def test_batting_splits_partitions_scale_with_delivery_count(
    make, as_if_large, monkeypatch, balls
):
    monkeypatch.setattr(breakdowns, "BALLS_PER_TASK", 10)
    deliveries = make.deliveries(*[{"runs_batter": 1}] * balls)
    splits = breakdowns.batting_splits(deliveries, make("matches", {}))
    assert ("match_id", balls // 10) in get_shuffles(splits)
    assert values(splits, "innings", "runs") == [(1, balls)] * 5
