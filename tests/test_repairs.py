"""Test the output of the jobs that quarantine, restate or diff stored matches."""

import json

from creaseline.operators.quality import Thresholds
from creaseline.plans.preview import preview_corrections
from creaseline.plans.restatement import restate_identities
from creaseline.plans.tables import MATCH_TABLES
from creaseline.plans.triage import quarantine_broken_matches
from creaseline.sinks.exports import count_exported_rows
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.dataset import Dataset
from tests.builders import TEAMS, ball, match_document, turn, values, write_data_folder


def stored(spark, data_dir, **tables) -> dict:
    rows_by_table = {f"stored_{name}": rows for name, rows in tables.items()}
    return Dataset(
        spark, write_data_folder(data_dir, rows_by_table | {"team_policy": TEAMS})
    ).base_tables()


def test_quarantine_preserves_all_rows_and_exports_valid_ones(spark, tmp_path):
    tables = stored(
        spark,
        tmp_path,
        matches=[{}, {"match_id": "2", "team1": "gnu"}],
        deliveries=[{}, {"match_id": "2", "batter_id": "ghost"}],
        fielding=[{}, {"match_id": "2"}, {"match_id": "2"}],
        players=[{"player_id": "ana"}],
    )
    result = quarantine_broken_matches(
        tables, Thresholds(3, "owl"), str(tmp_path / "out")
    )
    for name in MATCH_TABLES:
        combined_df = result.released[name].union(
            result.quarantined[name].drop("failed_checks")
        )
        assert values(combined_df) == values(tables[name])
    reasons = values(result.quarantined["fielding_events"], "failed_checks")
    assert reasons == ["unresolved_batters,unresolved_teams"] * 2
    assert (
        count_exported_rows(spark, result.export_path, "csv")
        == result.released.row_counts()
    )
    assert (
        count_exported_rows(spark, result.export_path, "parquet")
        == result.released.row_counts()
    )

    rerun = tables | dict(result.released)
    rerun = quarantine_broken_matches(
        rerun, Thresholds(4, "owl"), str(tmp_path / "again")
    )
    assert not any(rerun.quarantined.row_counts().values())
    assert (rerun.validation.failed, rerun.export_path) == (["franchise_count"], None)


def test_restatement_merges_duplicate_identities_and_skips_ambiguous_names(
    spark, tmp_path
):
    names_by_id = {"ana": ["A. Na"], "x_A_Na": ["A Na", "A. Na"], "x_Bo": ["Bo"]}
    names_by_id |= {"bo1": ["Bo"], "bo2": ["Bo"]}
    tables = stored(
        spark,
        tmp_path,
        matches=[
            {
                "team1": "old",
                "team2": "old",
                "winner": "old",
                "player_of_match": "x_A_Na",
            }
        ],
        deliveries=[
            {"batting_team": "old", "batter_id": "x_A_Na", "non_striker_id": "x_Bo"}
        ],
        players=[
            {"player_id": player_id, "display_name": name, "aliases": aliases}
            for player_id, (name, *aliases) in names_by_id.items()
        ],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    restate_identities(tables, tables["teams"], warehouse)
    match_cols = (
        "team1",
        "team2",
        "winner",
        "toss_winner",
        "team2_name",
        "player_of_match",
    )
    assert values(warehouse["matches"], *match_cols) == [
        ("owl", "yak", "owl", None, "Yaks", "ana")
    ]
    delivery_cols = ("batting_team", "batter_id", "non_striker_id")
    assert values(warehouse["deliveries"], *delivery_cols) == [("owl", "ana", "x_Bo")]
    assert values(warehouse["players"], "player_id") == ["ana", "bo1", "bo2", "x_Bo"]
    assert values(warehouse["players"])[0] == ("ana", "A. Na", ["A Na"])
    assert all(warehouse[name].dtypes == tables[name].dtypes for name in warehouse)


def test_change_log_records_row_values_and_each_removed_duplicate(
    spark, make, tmp_path
):
    tables = stored(
        spark, tmp_path, deliveries=[{}], appearances=[{"player_id": "ana"}] * 3
    )
    correction = match_document(turn([ball(4)]), players={"Owls": ["Ana"]})
    change_log = Warehouse(spark, tmp_path / "log")
    preview_corrections(
        make.intake({"1.json": correction, "2.json": correction}), tables, change_log
    )
    changes = values(
        change_log["deliveries_changes"], "match_id", "runs_batter", "change"
    )
    assert changes == [("1", 0, "removed"), ("1", 4, "added")]
    assert (
        values(change_log["appearances_changes"], "player_id", "change")
        == [("ana", "removed")] * 2
    )
