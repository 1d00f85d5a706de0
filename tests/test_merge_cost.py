"""Verify that merges and their quality checks avoid redundant shuffles and scans of deliveries."""

import pytest

from creaseline.operators import quality, tallies
from creaseline.operators.quality import Thresholds
from creaseline.plans import merges, recount
from creaseline.plans.changes import ChangeSet
from creaseline.plans.check_counts import MATCH_CHECKS, UNRESOLVED_BATTERS
from creaseline.plans.player_records import PLAYER_MATCHES
from creaseline.plans.rebuild import build_stat_tables
from creaseline.runtime import session
from creaseline.sinks import warehouse as sink
from creaseline.sinks.layout import Bucketing
from creaseline.sinks.upserts import Upsert
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.dataset import STORED_TABLE_NAMES, Dataset
from tests.builders import ball, match_document, turn, values, write_data_folder

THRESHOLDS = Thresholds(3, "owl")
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written to a warehouse."""
    dfs, original_counted = [], sink.counted

    def spy_counted(df):
        dfs.append(df)
        return original_counted(df)

    monkeypatch.setattr(sink, "counted", spy_counted)
    return dfs


def count_frames_reading(dfs: list, table: str) -> int:
    return sum(any(f"/{table}/" in file for file in df.inputFiles()) for df in dfs)


@pytest.mark.parametrize(("least_bytes", "is_shuffled"), [(50, False), (10**6, True)])
def test_bucketed_write_shuffles_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, written, least_bytes, is_shuffled
):
    monkeypatch.setattr("creaseline.sinks.layout.SMALLEST_BUCKET_BYTES", least_bytes)
    monkeypatch.setattr("creaseline.sinks.layout.BUCKET_BYTES", 500)
    df = spark.range(500, numPartitions=2)
    df = df.selectExpr(
        "string(nullif(id % 40, 0) * 100) AS match_id", "id DIV 80 AS runs"
    )
    df.write.parquet(str(tmp_path / "stored"))
    warehouse = Warehouse(spark, tmp_path / "tables")
    merges.import_tables(
        {"deliveries": spark.read.parquet(str(tmp_path / "stored"))}, warehouse
    )

    (plan,) = (
        written_df._jdf.queryExecution().executedPlan().toString()
        for written_df in written
    )
    assert ("Exchange" in plan) == is_shuffled
    assert warehouse.recorded_counts() == {"deliveries": 500}
    bucketing = warehouse.bucketing("deliveries")
    assert bucketing.count > 1
    for bucket in range(bucketing.count):
        expected = df.where(bucketing.bucket() == bucket)
        assert values(warehouse.buckets_of("deliveries", [bucket])) == values(expected)


def test_per_write_settings_do_not_modify_original_session(spark, settings):
    settings("spark.sql.shuffle.partitions", 7)
    df = session.with_settings(spark.range(3), {MAX_FILE_WRITERS_KEY: 5})
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "7"
    assert (
        df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY),
        spark.conf.get(MAX_FILE_WRITERS_KEY),
    ) == ("5", "0")
    assert values(df) == [0, 1, 2]
    assert spark.sql("SHOW TABLES IN global_temp LIKE 'rows_*'").isEmpty()


def test_upserted_rows_are_read_back_without_scanning_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "ROWS_WORTH_A_JOB", 1)
    schema = "id string, runs bigint"
    unchanged_rows = [("101", 2)] * 8
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.release() as release:
        existing_df = spark.createDataFrame([("100", 1), *unchanged_rows], schema)
        release.write("t", existing_df, Bucketing("id", 2))
    updates_df = spark.createDataFrame([("100", 7)], schema)
    with warehouse.release() as release:
        upserted_df = Upsert(release, updates_df.select("id")).replace("t", updates_df)
    assert values(spark.read.schema(schema).parquet(*upserted_df.inputFiles())) == [
        ("100", 7)
    ]
    assert values(warehouse["t"]) == [("100", 7), *unchanged_rows]


def test_all_checks_share_one_deliveries_scan(spark, make, tmp_path, written):
    tables = {
        "stored_matches": [{"match_id": "100"}, {"match_id": "200"}],
        "stored_deliveries": [
            {"match_id": match_id, "innings_no": innings_no, "batter_id": "ghost"}
            for match_id, innings_no in [
                ("100", 1),
                ("200", 1),
                ("200", 1),
                ("200", 2),
                ("300", 1),
            ]
        ],
        "stored_players": [{"player_id": "ana"}],
    }
    dataset = Dataset(spark, write_data_folder(tmp_path, tables))
    warehouse = Warehouse(spark, tmp_path / "tables")
    merges.import_tables(
        {name: getattr(dataset, name) for name in STORED_TABLE_NAMES}, warehouse
    )
    recount.open_ledgers(warehouse, make.policies, THRESHOLDS)
    assert count_frames_reading(written, "deliveries") == 1

    batch = make.intake({"100.json": match_document(turn([ball(4)]))})
    validation = merges.merge_and_refresh(batch, warehouse, make.policies, THRESHOLDS)
    all_tables = {**warehouse, "teams": make.policies.teams}
    assert values(warehouse[UNRESOLVED_BATTERS]) == [
        ("ghost", "200", 3),
        ("ghost", "300", 1),
    ]
    assert values(warehouse[MATCH_CHECKS]) == values(
        quality.count_checks_by_match(all_tables, THRESHOLDS)
    )
    assert validation == quality.validate(all_tables, THRESHOLDS)


def test_merge_reads_previous_match_state_from_ledger_tables(
    spark, make, tmp_path, written
):
    appearances = [
        ("100", "cy"),
        ("100", "cy"),
        ("200", "cy"),
        ("200", None),
        ("400", "di"),
    ]
    tables = {
        "stored_matches": [
            {"match_id": "100", "season": "2019"},
            {"match_id": "200", "season": None},
            {"match_id": "600", "season": "2018"},
        ],
        "stored_deliveries": [
            {"match_id": match_id} for match_id in ("100", "300", "600")
        ],
        "stored_appearances": [
            {"match_id": m, "player_id": player} for m, player in appearances
        ],
        "stored_players": [{"player_id": "ana"}],
    }
    dataset = Dataset(spark, write_data_folder(tmp_path, tables))
    warehouse = Warehouse(spark, tmp_path / "tables")
    merges.import_tables(
        {name: getattr(dataset, name) for name in STORED_TABLE_NAMES}, warehouse
    )
    build_stat_tables({**make.policies.as_tables(), **warehouse}, warehouse)
    recount.open_ledgers(warehouse, make.policies, THRESHOLDS)
    with warehouse.release(seal=warehouse.seal) as release:
        release.write(
            PLAYER_MATCHES, warehouse[PLAYER_MATCHES], Bucketing("player_id", 70, True)
        )
    old_files = {
        n: set(warehouse[n].inputFiles()) for n in ("deliveries", "batting_innings")
    }

    written.clear()
    batch = make.intake(
        {f"{n}00.json": match_document(turn([ball(4)])) for n in range(1, 6)}
    )
    merges.merge_and_refresh(batch, warehouse, make.policies, THRESHOLDS)
    for name, files in old_files.items():
        assert sum(not files.isdisjoint(df.inputFiles()) for df in written) == 1, name
    assert (
        values(warehouse[merges.MATCH_CHANGES], "action")
        == ["inserted"] + ["replaced"] * 4
    )
    assert values(warehouse[PLAYER_MATCHES]) == values(
        tallies.aggregate_by_match(warehouse)
    )
    assert warehouse["appearances_career"].where("player_id IN ('cy', 'di')").isEmpty()
    assert warehouse.damaged() == {}


def test_affected_ids_are_not_reshuffled_for_each_join(spark, tmp_path):
    df = spark.sql("VALUES ('1'), ('1'), ('2'), (NULL) AS t(id)")
    with Warehouse(spark, tmp_path).release() as release:
        ids = ChangeSet(Upsert(release, df), {}).touching(
            df.where("id IS DISTINCT FROM '2'")
        )
        assert (
            "Aggregate"
            not in ids.among(df)._jdf.queryExecution().executedPlan().toString()
        )
        assert (values(ids.among(df)), values(ids.apart_from(df))) == (
            ["1", "1"],
            ["2", None],
        )
