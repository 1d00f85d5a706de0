"""Test rebuilds and merges end to end, from source files to published tables, including the CLI."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from creaseline import cli
from creaseline.operators.quality import Thresholds
from creaseline.plans import merges
from creaseline.plans.intake import QUARANTINE
from creaseline.plans.rebuild import QUALITY_REPORT, load_tables, rebuild
from creaseline.plans.tables import BASE_TABLES, MATCH_TABLES, STAT_TABLES
from creaseline.sinks import exports
from creaseline.sinks.season_export import SeasonExport
from creaseline.sinks.warehouse import Release, Warehouse
from tests.builders import (
    TEAMS,
    VENUES,
    ball,
    match_document,
    turn,
    values,
    wicket,
    write_match_files,
)

PROJECT_ROOT = Path(__file__).parents[1]
FIRST_MATCH = match_document(
    turn([ball(6), ball(0, wicket("caught", "Yan"))]), players={"Owls": ["Ana", "Bo"]}
)
SECOND_MATCH = match_document(
    turn([ball(4, batter="Bo", non_striker="Ana")]), dates=["2019-05-05"]
)
CORRECTED_FIRST_MATCH = match_document(turn([ball(1, batter="Cy")]))


def collect_tables(warehouse: Warehouse, names) -> dict[str, list]:
    return {name: values(warehouse[name]) for name in names}


def list_files(folder) -> set:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_cli_commands_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    write_match_files(
        tmp_path, {"teams.json": json.dumps(TEAMS), "venues.json": json.dumps(VENUES)}
    )
    first_batch = write_match_files(
        tmp_path / "first", {"100.json": FIRST_MATCH, "900.json": "{"}
    )
    second_batch = write_match_files(tmp_path / "second", {"200.json": SECOND_MATCH})
    policy_args = [
        "--teams",
        tmp_path / "teams.json",
        "--venues",
        tmp_path / "venues.json",
    ]
    check_args = ["--franchises", 3, "--rebranded-franchise", "owl"]
    warehouse_args = ["--warehouse", tmp_path / "out/warehouse"]
    export_dir = tmp_path / "out/export"
    rebuild_args = [
        "rebuild",
        "--matches",
        first_batch,
        *policy_args,
        *check_args,
        "--output",
        tmp_path / "out",
    ]

    exit_code, output = run_cli(*rebuild_args, "--strict")
    assert (
        exit_code == 1
        and "900.json: bad_json" in output
        and not (tmp_path / "out").exists()
    )

    exit_code, output = run_cli(*rebuild_args, "--keep-mentions")
    assert exit_code == 0 and output.count("PASS") == 9
    row_counts = exports.count_exported_rows(spark, str(export_dir), "csv")
    assert (
        row_counts.keys() == (BASE_TABLES | STAT_TABLES).keys()
        and row_counts["deliveries"] == 2
    )

    season_args = [*warehouse_args, "--output", tmp_path / "current"]
    assert (
        run_cli("export-seasons", *season_args)[0] == 0
        and run_cli("refresh-seasons", *season_args)[0] == 1
    )
    assert (
        run_cli(
            "merge",
            "--matches",
            second_batch,
            *policy_args,
            *warehouse_args,
            *check_args,
        )[0]
        == 0
    )
    assert run_cli("refresh-seasons", *season_args)[0] == 0
    exported = SeasonExport(spark, f"{tmp_path}/current").whole("matches")
    assert values(exported, "match_id") == ["100", "200"]
    _, output = run_cli(
        "sql",
        "SELECT concat(display_name, '=', runs) FROM lb_most_runs",
        *warehouse_args,
    )
    assert "Ana=6" in output and "Bo=4" in output

    files_before = list_files(export_dir)
    exit_code, output = run_cli(
        "export",
        *warehouse_args,
        *check_args,
        "--matches-floor",
        2,
        "--output",
        export_dir,
    )
    assert (
        exit_code == 1
        and "FAIL matches_present" in output
        and output.count("PASS") == 8
    )
    assert list_files(export_dir) == files_before
    assert run_cli("validate", *warehouse_args, *check_args)[0] == 0
    assert run_cli("validate", "--warehouse", tmp_path / "nowhere", *check_args)[0] == 1

    assert (
        run_cli("withdraw", "100", *policy_args, *warehouse_args, *check_args)[0] == 0
    )
    assert run_cli("compact", *warehouse_args)[0] == 0
    assert (
        run_cli(
            "publish",
            *warehouse_args,
            "--database",
            "served",
            "--output",
            tmp_path / "db",
        )[0]
        == 0
    )
    assert values(
        spark.newSession().sql("SELECT display_name FROM served.lb_most_runs")
    ) == ["Bo"]
    assert (
        run_cli("export-seasons", *warehouse_args, "--output", tmp_path / "seasons")[0]
        == 0
    )
    assert len([*tmp_path.glob("seasons/*/*/portion=2019")]) == 3
    assert (
        run_cli("index-names", *warehouse_args, "--output", tmp_path / "names")[0] == 0
    )
    assert "|zed " in run_cli("find", "Zed", "--index", tmp_path / "names")[1]
    assert (
        run_cli(
            "restore", *warehouse_args, *policy_args, "--output", tmp_path / "files"
        )[0]
        == 0
    )
    restored = spark.read.parquet(f"{tmp_path}/files/match_files.parquet")
    assert values(restored, "file_name") == ["200.json"]

    for file in tmp_path.glob("out/warehouse/*/batting_career/*/*/*.parquet"):
        file.unlink()
    exit_code, output = run_cli("validate", *warehouse_args, *check_args)
    assert exit_code == 1 and "batting_career has 0 rows of 1" in output


@pytest.mark.parametrize("stop_after", ["deliveries", "venues"])
def test_restarted_rebuild_matches_uninterrupted_rebuild(
    spark, make, tmp_path, stop_after
):
    def inject_failure(table: str, df) -> None:
        if table == stop_after:
            raise InterruptedError

    files = make.files({"100.json": CORRECTED_FIRST_MATCH, "200.json": SECOND_MATCH})
    interrupted = Warehouse(spark, tmp_path / "a")
    baseline = Warehouse(spark, tmp_path / "b")
    load_tables(
        make.files({"100.json": FIRST_MATCH, "300.json": FIRST_MATCH}),
        make.policies,
        interrupted,
    )
    with pytest.raises(InterruptedError):
        load_tables(files, make.policies, interrupted, on_written=inject_failure)
    interrupted = Warehouse(spark, tmp_path / "a")
    assert values(interrupted["deliveries"], "match_id") == ["100", "100", "300", "300"]

    for warehouse in (baseline, interrupted):
        load_tables(files, make.policies, warehouse)
    assert collect_tables(interrupted, BASE_TABLES) == collect_tables(
        baseline, BASE_TABLES
    )
    assert values(spark.sql("SELECT match_id FROM matches")) == ["100", "200"]


def test_merge_is_atomic_idempotent_and_matches_rebuild(
    spark, make, tmp_path, monkeypatch
):
    merged = Warehouse(spark, tmp_path / "a")
    rebuilt = Warehouse(spark, tmp_path / "b")
    existing = {"100.json": FIRST_MATCH, "300.json": FIRST_MATCH}
    incoming = {"100.json": CORRECTED_FIRST_MATCH, "200.json": SECOND_MATCH}
    load_tables(make.files(existing), make.policies, merged, buckets=16)
    load_tables(make.files(existing | incoming), make.policies, rebuilt)
    unaffected_file = (
        merged["deliveries"]
        .where("match_id = '300'")
        .select("_metadata.file_path")
        .first()
    )
    batch = make.intake(incoming | {"300.json": "a correction that is not JSON"})

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "write", lambda *_: 1 / 0)
        merges.merge(batch, merged)
    assert values(merged["matches"], "match_id") == ["100", "300"]

    for expected_action in ("inserted", "replaced"):
        merges.merge(batch, merged)
        assert collect_tables(merged, MATCH_TABLES) == collect_tables(
            rebuilt, MATCH_TABLES
        )
        assert values(merged["players"]) == values(rebuilt["players"])
        assert values(merged[QUARANTINE], "file_name", "status") == [
            ("300.json", "bad_json")
        ]
        assert values(merged[merges.MATCH_CHANGES]) == [
            ("100", "replaced"),
            ("200", expected_action),
        ]
    assert (
        unaffected_file in merged["deliveries"].select("_metadata.file_path").collect()
    )


def test_correction_can_lower_highest_score_and_remove_batter(spark, make, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    deliveries = make.deliveries(
        {"match_id": "100", "runs_batter": 90},
        {"match_id": "100", "runs_batter": 3, "batter_id": "gone"},
        {"match_id": "300", "runs_batter": 20},
        {"match_id": "300", "runs_batter": 7, "batter_id": "idle"},
    )
    merges.publish_batting_totals(deliveries, warehouse)
    for _ in range(2):
        merges.merge(
            make.intake({"100.json": FIRST_MATCH, "200.json": SECOND_MATCH}), warehouse
        )
        assert values(warehouse[merges.BATTING_TOTALS]) == [
            ("ana", 2, 26, 3, 20),
            ("bo", 1, 4, 1, 4),
            ("idle", 1, 7, 1, 7),
        ]


def test_imported_players_accumulate_name_variants_across_merges(spark, make, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    tables = {"players": make("players", {"player_id": "ana", "display_name": "A Na"})}
    merges.import_tables(tables, warehouse)
    for name, expected_actions in [
        ("Ana", ["updated"]),
        ("Annie", ["updated"]),
        ("Ana", []),
    ]:
        match = match_document(
            players={"Owls": [name]}, registry={"people": {name: "ana"}}
        )
        merges.merge(make.intake({"1.json": match}), warehouse)
        assert values(warehouse[merges.PLAYER_CHANGES], "action") == expected_actions
    assert values(warehouse["players"]) == [("ana", "A Na", ["Ana", "Annie"])]


def test_rebuild_overwrites_all_previous_rows(spark, make, tmp_path):
    for folder, file_name in [("first", "100.json"), ("second", "_2:00.json")]:
        files = write_match_files(tmp_path / folder, {file_name: FIRST_MATCH})
        rebuild(
            spark, files, make.policies, Thresholds(3, "owl"), str(tmp_path / "out")
        )
    for table_glob in ("warehouse/*/deliveries", "export/parquet/deliveries"):
        (path,) = tmp_path.glob(f"out/{table_glob}")
        assert values(spark.read.parquet(str(path)), "match_id") == ["_2:00"] * 2


def test_builds_from_separate_processes_use_distinct_table_paths(spark, make, tmp_path):
    build_script = f"""
from creaseline.runtime.session import build_session
from creaseline.sinks.warehouse import Warehouse
spark = build_session("local[1]", {{"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}})
with Warehouse(spark, {str(tmp_path)!r}).release(keep_others=False) as release:
    release.write("matches", spark.sql("SELECT '100' AS match_id"))
"""
    subprocess.run(
        [sys.executable, "-c", build_script], cwd=PROJECT_ROOT, check=True, timeout=300
    )
    warehouse = Warehouse(spark, tmp_path)
    previous_build_path = f"{tmp_path}/{warehouse.build}"
    load_tables(make.files({"200.json": SECOND_MATCH}), make.policies, warehouse)
    match_dfs = [spark.read.parquet(str(path)) for path in tmp_path.rglob("matches")]
    assert sorted(values(df, "match_id") for df in match_dfs) == [["100"], ["200"]]
    assert previous_build_path in warehouse.leftovers()


def test_refreshed_statistics_match_rebuild_and_commit_atomically_with_facts(
    spark, make, tmp_path, monkeypatch
):
    all_tables = BASE_TABLES | STAT_TABLES
    merged = Warehouse(spark, tmp_path / "a")
    rebuilt = Warehouse(spark, tmp_path / "b")
    away_players = {"batter": "Di", "bowler": "Ed", "non_striker": "Flo"}
    away_match = match_document(
        turn([ball(2, **away_players)], team="Eels"),
        teams=["Eels", "Yaks"],
        venue="Moor",
    )
    existing = {
        "100.json": FIRST_MATCH,
        "300.json": away_match,
        "400.json": SECOND_MATCH,
    }
    incoming = {
        "100.json": CORRECTED_FIRST_MATCH,
        "200.json": SECOND_MATCH,
        "300.json": SECOND_MATCH,
    }
    load_tables(make.files(existing), make.policies, merged, all_tables, buckets=4)
    load_tables(make.files(existing | incoming), make.policies, rebuilt, all_tables)
    job_args = make.intake(incoming), merged, make.policies, Thresholds(3, "eel")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merges, "recount", lambda *_: 1 / 0)
        merges.merge_and_refresh(*job_args)
    assert values(Warehouse(spark, merged.root)["matches"], "match_id") == [
        "100",
        "300",
        "400",
    ]

    assert merges.merge_and_refresh(*job_args).failed == ["franchise_merged"]
    assert values(merged[QUALITY_REPORT].where("NOT passed"), "check_name") == [
        "franchise_merged"
    ]
    # Exclude the players table: a merge retains players that no match references any more.
    tables_to_compare = all_tables.keys() - {"players"}
    assert collect_tables(merged, tables_to_compare) == collect_tables(
        rebuilt, tables_to_compare
    )
