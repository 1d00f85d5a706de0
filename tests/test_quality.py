"""Verify that each data quality check passes on valid tables and detects its target defect."""

import pytest

from creaseline.errors import QualityError
from creaseline.operators import checks
from creaseline.operators.quality import Thresholds, validate
from tests.builders import TEAMS, values

THRESHOLDS = Thresholds(franchises=3, rebranded_franchise="yak")
WON_BY_THREE = {"winner": "owl", "win_by_runs": 3}
BALLS = [{"runs_total": 4}, {"runs_total": 1, "innings_no": 2}]


@pytest.fixture
def tables(make):
    return {
        "matches": make("matches", WON_BY_THREE),
        "innings": make(
            "innings", {"total_runs": 4}, {"total_runs": 1, "innings_no": 2}
        ),
        "deliveries": make("deliveries", *BALLS),
        "players": make.players("ana"),
        "teams": make.policies.teams,
    }


def test_valid_tables_pass_all_nine_checks(tables):
    validation = validate(tables, THRESHOLDS)
    validation.raise_on_failure()
    assert [line[:4] for line in str(validation).splitlines()] == ["PASS"] * 9


@pytest.mark.parametrize(
    ("check", "table", "rows"),
    [
        ("deliveries_present", "deliveries", []),
        ("orphan_deliveries", "deliveries", [*BALLS, {"match_id": "01"}]),
        ("unresolved_batters", "players", [{"player_id": "Ana"}]),
        ("unresolved_teams", "matches", [WON_BY_THREE | {"team1": "gnu"}]),
        (
            "innings_totals",
            "deliveries",
            [*BALLS, {"delivery_seq": 2, "runs_total": 1}],
        ),
        ("win_margins", "matches", [WON_BY_THREE | {"win_by_runs": 2}]),
        ("franchise_count", "teams", TEAMS[:2]),
        ("franchise_merged", "matches", [WON_BY_THREE | {"team2": "eel"}]),
    ],
)
def test_invalid_data_fails_only_the_matching_check(make, tables, check, table, rows):
    invalid_df = make("team_policy" if table == "teams" else table, *rows)
    assert validate(tables | {table: invalid_df}, THRESHOLDS).failed == [check]


def test_quality_error_includes_full_report(tables):
    validation = validate(tables, Thresholds(3, "yak", matches_floor=1))
    with pytest.raises(QualityError) as exc_info:
        validation.raise_on_failure()
    lines = str(exc_info.value).splitlines()
    assert lines[0] == "FAIL matches_present: found 1, expected above 1"
    assert lines[-1] == "PASS franchise_merged: found 1, expected above 0"


def test_reports_missing_required_franchises(make):
    assert values(
        checks.franchise_set(make.policies.teams, 3, ["owl", "Eel", "gnu", "owl"])
    ) == [
        ("franchise_count", "team_policy", 3, 3, True),
        ("required_franchise", "Eel", 1, 0, False),
        ("required_franchise", "gnu", 1, 0, False),
        ("required_franchise", "owl", 1, 1, True),
    ]


def test_detects_unflagged_super_over_delivery(make):
    deliveries = make.deliveries({"is_super_over": True}, {"runs_batter": 6})
    assert values(checks.super_over_leak(deliveries, make("matches", {}))) == [
        ("1", 1, 1, 1, 6, False)
    ]


def test_detects_negative_total(spark):
    totals = spark.range(-1, 3).toDF("runs")
    assert values(checks.non_negative({"career": totals}, {"career": "runs"})) == [
        ("career", "runs", 4, 1, -1, False)
    ]
