"""A season rebuild must match a full rebuild and leave other seasons' data files untouched."""

import json

import pytest

from creaseline import cli
from creaseline.errors import ConfigurationError, NoMatchFilesError
from creaseline.operators.quality import Thresholds, validate
from creaseline.plans import season_rebuild
from creaseline.plans.intake import QUARANTINE
from creaseline.plans.merges import MATCH_CHANGES
from creaseline.plans.rebuild import load_tables
from creaseline.plans.tables import BASE_TABLES, MENTIONS_TABLE, STAT_TABLES
from creaseline.runtime.parallel import parallel_map
from creaseline.sinks.warehouse import Warehouse
from tests.builders import (
    TEAMS,
    VENUES,
    ball,
    match_document,
    turn,
    values,
    write_match_files,
)

THRESHOLDS = Thresholds(3, "owl")
ALL_TABLES = BASE_TABLES | STAT_TABLES | MENTIONS_TABLE


def match(season: str, runs: int, batter: str = "Ana", balls: int = 1) -> dict:
    registry = {"people": {"Ana": "ana", "Annie": "ana"}}
    return match_document(
        turn([ball(runs, batter=batter)] * balls), season=season, registry=registry
    )


def labels(spark, *seasons: str):
    return spark.createDataFrame(zip(seasons), "season string")


def test_season_rebuild_matches_full_rebuild(spark, make, tmp_path):
    def collect_tables(warehouse: Warehouse) -> dict[str, list]:
        return parallel_map(spark, lambda name: values(warehouse[name]), ALL_TABLES)

    initial_files = {
        "100.json": match("2018/19", 6),
        "200.json": match("2018/19", 4, "Gone"),
        "300.json": match("2018/19", 3),
        "400.json": match("2018/19", 2),
        "500.json": match("2019", 1),
        "600.json": match("2019", 5),
    }
    updated_files = {
        "100.json": match("2018/19", 1, "Annie", balls=6),
        "300.json": "{",
        "400.json": match("2021", 2),
        "500.json": match("2018/19", 1),
        "700.json": match("2018/19", 4, "Newcomer"),
    }
    other_season_files = {"600.json": match("2019", 0), "800.json": match("2020", 6)}
    actual = Warehouse(spark, tmp_path / "a")
    expected = Warehouse(spark, tmp_path / "b")
    load_tables(
        make.files(initial_files), make.policies, actual, ALL_TABLES, buckets=64
    )
    expected_files = updated_files | {"600.json": initial_files["600.json"]}
    load_tables(make.files(expected_files), make.policies, expected, ALL_TABLES)
    untouched_file = (
        actual["deliveries"]
        .where("match_id = '600'")
        .select("_metadata.file_path")
        .first()
    )

    intake = make.intake(updated_files | other_season_files)
    seasons_df = labels(spark, "2018/19", "2018/19")
    validation = season_rebuild.rebuild_seasons(
        intake, seasons_df, actual, make.policies, THRESHOLDS
    )
    assert collect_tables(actual) == collect_tables(expected)
    assert str(validation) == str(validate(expected, THRESHOLDS))
    assert values(actual["lb_most_runs"], "display_name") == ["Annie", "Newcomer"]
    assert values(actual[QUARANTINE], "file_name") == ["300.json"]
    assert values(actual[MATCH_CHANGES]) == [
        *(("100", "replaced"), ("200", "withdrawn"), ("300", "withdrawn")),
        *(("400", "replaced"), ("500", "replaced"), ("700", "inserted")),
    ]
    assert (
        untouched_file in actual["deliveries"].select("_metadata.file_path").collect()
    )


def test_rejected_failed_or_dry_run_leaves_tables_unchanged(
    spark, make, tmp_path, monkeypatch, capsys
):
    def run_rebuild(*seasons: str) -> None:
        args = (
            make.intake(files),
            labels(spark, *seasons),
            warehouse,
            make.policies,
            THRESHOLDS,
        )
        season_rebuild.rebuild_seasons(*args)

    warehouse = Warehouse(spark, tmp_path / "tables")
    files = {"200.json": match("2019", 1)}
    with pytest.raises(ConfigurationError, match="mentions"):
        run_rebuild("2019")
    initial_files_df = make.files(
        {"100.json": match("2019", 6), "300.json": match("2020", 6)}
    )
    load_tables(
        initial_files_df, make.policies, warehouse, BASE_TABLES | MENTIONS_TABLE
    )
    with pytest.raises(NoMatchFilesError, match="2020"):
        run_rebuild("2019", "2020")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(season_rebuild, "recount", lambda *_: 1 / 0)
        run_rebuild("2019")

    write_match_files(
        tmp_path, {"teams.json": json.dumps(TEAMS), "venues.json": json.dumps(VENUES)}
    )
    command = [
        "rebuild-seasons",
        "2019",
        "--matches",
        write_match_files(tmp_path / "files", files),
    ]
    command += [
        "--teams",
        tmp_path / "teams.json",
        "--venues",
        tmp_path / "venues.json",
    ]
    command += [
        "--warehouse",
        warehouse.root,
        "--franchises",
        3,
        "--rebranded-franchise",
        "owl",
    ]
    for options, expected_ids in [
        (["--dry-run"], ["100", "300"]),
        ([], ["200", "300"]),
    ]:
        assert cli.main([*map(str, command), *options]) == 0
        assert ("withdrawn" in capsys.readouterr().out) == bool(options)
        assert (
            values(Warehouse(spark, warehouse.root)["matches"], "match_id")
            == expected_ids
        )
