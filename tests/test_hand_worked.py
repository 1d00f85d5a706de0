"""Test each query against hand-calculated results for a small synthetic league.

The Owls win match 1 outright and win match 2 in the super over after a tie. Match 3 has no result
and an invalid team id. Match 9 consists of a single orphan delivery. Individual deliveries score up
to 53 runs so that milestones can be reached in a few rows.
"""

import pytest

from creaseline.queries.catalogue import get_all_queries
from creaseline.runtime.parallel import ActionPool
from tests.builders import (
    TEAMS,
    VENUES,
    ball,
    match_document,
    file_rows,
    turn,
    values,
    write_data_folder,
)

WINTER, SUMMER = "2020/21", "2021"
DAY1 = "2021-01-05"
DAY2 = "2021-06-01"
DAY3 = "2021-06-02"
YAKS_BATTING = {"batting_team": "yak", "bowling_team": "owl"}
OWLS_INNINGS_1 = {"match_id": "1", "innings_no": 1}
YAKS_INNINGS_1 = {"match_id": "1", "innings_no": 2, **YAKS_BATTING}
YAKS_INNINGS_2 = {"match_id": "2", "innings_no": 1, **YAKS_BATTING}
OWLS_INNINGS_2 = {"match_id": "2", "innings_no": 2}
SUPER_OVER = {"match_id": "2", "innings_no": 3, "is_super_over": True}
BO_BOWLS_TO_ZED = {"batter_id": "zed", "bowler_id": "bo"}


def cup_match(
    match_id: str, season: str, match_date: str, toss: tuple[str, str], **overrides
) -> dict:
    base_row = {
        "match_id": match_id,
        "season": season,
        "match_date": match_date,
        "event_name": "Cup",
    }
    return base_row | dict(zip(["toss_winner", "toss_decision"], toss)) | overrides


def total(innings: dict, runs: int, wickets: int, balls: int, **overrides) -> dict:
    return (
        innings
        | {"total_runs": runs, "wickets": wickets, "legal_balls": balls}
        | overrides
    )


def bowled(innings: dict, delivery_seq: int, runs: int, **overrides) -> dict:
    return (
        innings
        | {"delivery_seq": delivery_seq, "runs_batter": runs, "runs_total": runs}
        | overrides
    )


def claim(*field_values) -> dict:
    return dict(
        zip(["claim_id", "board", "holder", "figure", "must_lead"], field_values)
    )


TABLES = {
    "team_policy": TEAMS,
    "venue_policy": VENUES,
    "stored_matches": [
        cup_match(
            "1", WINTER, DAY1, ("owl", "bat"), winner="owl", player_of_match="ana"
        ),
        cup_match(
            "2",
            SUMMER,
            DAY2,
            ("yak", "field"),
            result_type="tie",
            eliminator_winner="owl",
        )
        | {
            "team1": "yak",
            "team1_name": "Yaks",
            "team2": "owl",
            "team2_name": "Old Owls",
        },
        cup_match("3", SUMMER, DAY3, ("owl", "bat"), result_type="no result")
        | {"team2": "gnu", "venue_id": "moor"},
    ],
    "stored_innings": [
        total(OWLS_INNINGS_1, 53, 1, 3, powerplay_from=0.1, powerplay_to=5.6),
        total(YAKS_INNINGS_1, 7, 1, 2, target_runs=54),
        total(YAKS_INNINGS_2, 53, 0, 2),
        total(OWLS_INNINGS_2, 53, 1, 2, target_runs=54),
        total(SUPER_OVER, 6, 0, 1),
        total({"match_id": "3", "bowling_team": "gnu"}, 60, 0, 0),
    ],
    "stored_deliveries": [
        bowled(OWLS_INNINGS_1, 1, 48),
        bowled(OWLS_INNINGS_1, 2, 0, extra_wides=1, runs_extras=1, runs_total=1),
        bowled(OWLS_INNINGS_1, 3, 4),
        bowled(OWLS_INNINGS_1, 4, 0, over_no=6, bowler_id="yan"),
        bowled(YAKS_INNINGS_1, 1, 6, **BO_BOWLS_TO_ZED),
        bowled(YAKS_INNINGS_1, 2, 0, **BO_BOWLS_TO_ZED),
        bowled(
            YAKS_INNINGS_2, 1, 3, over_no=15, non_striker_id="ghost", **BO_BOWLS_TO_ZED
        ),
        bowled(
            YAKS_INNINGS_2, 2, 50, over_no=15, non_striker_id="ghost", **BO_BOWLS_TO_ZED
        ),
        bowled(OWLS_INNINGS_2, 1, 53, bowler_id="yan"),
        bowled(OWLS_INNINGS_2, 2, 0, bowler_id="yan"),
        bowled(SUPER_OVER, 1, 6, bowler_id="yan"),
        bowled({"match_id": "9"}, 1, 1, non_striker_id="ghost"),
    ],
    "stored_dismissals": [
        OWLS_INNINGS_1
        | {"over_no": 6, "delivery_seq": 4, "kind": "caught", "bowler_id": "yan"},
        *[
            YAKS_INNINGS_1
            | {"delivery_seq": 2, "player_out_id": "zed", "bowler_id": "bo"}
        ]
        * 2,
        OWLS_INNINGS_2 | {"delivery_seq": 2, "kind": "lbw", "bowler_id": "yan"},
    ],
    "stored_fielding": [
        *(
            {"fielder_id": "zed", "kind": kind}
            for kind in ("caught", "caught", "run out")
        ),
        {"fielder_id": "ghost"},
        SUPER_OVER | {"fielder_id": "ana"},
    ],
    "stored_appearances": [
        *({"player_id": player, "season": WINTER} for player in ("ana", "ana", "bo")),
        {"player_id": "ana", "match_id": "2", "team": "yak"},
        {"player_id": "ana", "match_id": "3"},
    ],
    "stored_players": [
        {"player_id": name.lower(), "display_name": name}
        for name in "Ana Bo Idle Yan Zed".split()
    ],
    "record_claims": [
        claim(1, "most_runs", "Ana", "105", True),
        claim(2, "highest_scores", "Zed", "53*", True),
        claim(3, "highest_scores", "Ana", None, True),
        claim(4, "highest_totals", "Old Owls", "53", False),
        claim(5, None, "Ana"),
        claim(6, "best_bowling", "Yan", "1/53"),
    ],
    "match_files": file_rows(
        {
            "1.json": match_document(
                turn([ball(4)]),
                season=WINTER,
                dates=[DAY1],
                venue="Del",
                players={"Owls": ["Ana", "Ana", "C. D Ee"]},
            ),
            "10.json": match_document(
                players={"Yaks": ["Annie"]}, registry={"people": {"Annie": "ana"}}
            ),
            "5.json": match_document(venue="Bog"),
        }
    ),
}

EXPECTED = {
    "ingest_appearances": [
        ("1", "ana", "owl", WINTER, 2021),
        ("1", "ana", "owl", WINTER, 2021),
        ("1", "x_C_D_Ee", "owl", WINTER, 2021),
        ("10", "ana", "yak", "2019", 2019),
    ],
    "resolve_venues": [
        ("1", "Del", "dell", "The Dell", "Ay"),
        ("10", "Dell", "dell", "The Dell", "Ay"),
        ("5", "Bog", None, None, None),
    ],
    "resolve_players": [
        ("1", "Ana", "ana", False, 3),
        ("1", "Bo", "bo", False, 1),
        ("1", "C. D Ee", "x_C_D_Ee", True, 1),
        ("1", "Zed", "zed", False, 1),
        ("10", "Annie", "ana", False, 1),
    ],
    "player_spellings": [
        ("ana", "Ana", 3, "1", DAY1),
        ("ana", "Annie", 1, "10", "2019-04-01"),
        ("bo", "Bo", 1, "1", DAY1),
        ("x_C_D_Ee", "C. D Ee", 1, "1", DAY1),
        ("zed", "Zed", 1, "1", DAY1),
    ],
    "batting_by_season": [
        ("ana", "Ana", WINTER, 2021, 1, 0, 52, 3, 52, 52.0, 1733.33, 1, 0, 1, 0),
        ("ana", "Ana", SUMMER, 2021, 1, 0, 53, 2, 53, 53.0, 2650.0, 0, 0, 1, 0),
        ("zed", "Zed", WINTER, 2021, 2, 0, 12, 4, 6, 6.0, 300.0, 0, 2, 0, 0),
        ("zed", "Zed", SUMMER, 2021, 1, 1, 53, 2, 53, None, 2650.0, 0, 0, 1, 0),
    ],
    "bowling_by_season": [
        ("bo", "Bo", WINTER, 2021, 1, 2, 6, 2, 3.0, 18.0, 1.0, 2, 6),
        ("bo", "Bo", SUMMER, 2021, 1, 2, 53, 0, None, 159.0, None, 0, 53),
        ("yan", "Yan", WINTER, 2021, 1, 1, 0, 1, 0.0, 0.0, 1.0, 1, 0),
        ("yan", "Yan", SUMMER, 2021, 1, 2, 53, 1, 53.0, 159.0, 2.0, 1, 53),
        ("zed", "Zed", WINTER, 2021, 1, 2, 53, 0, None, 159.0, None, 0, 53),
    ],
    "fielding_career": [("zed", "Zed", 2, 0, 1, 3)],
    "head_to_head": [
        ("Owls", "Yaks", "owl", "yak", 2, 2, 0, 0),
        ("Yaks", "Owls", "yak", "owl", 2, 0, 2, 0),
    ],
    "lb_most_wickets": [
        (1, "bo", "Bo", 1, 2, 2, 29.5, 88.5, "2/6"),
        (2, "yan", "Yan", 2, 2, 2, 26.5, 106.0, "1/0"),
        (3, "zed", "Zed", 1, 1, 0, None, 159.0, "0/53"),
    ],
    "lb_best_bowling": [
        (1, "bo", "Bo", "2/6", 2, WINTER, DAY1),
        (2, "yan", "Yan", "1/0", 1, WINTER, DAY1),
        (3, "yan", "Yan", "1/53", 2, SUMMER, DAY2),
    ],
    "lb_highest_totals": [
        (1, "Owls", 53, 1, 3, "Yaks", WINTER, DAY1),
        (2, "Yaks", 53, 0, 2, "Owls", SUMMER, DAY2),
        (3, "Owls", 53, 1, 2, "Yaks", SUMMER, DAY2),
        (4, "Yaks", 7, 1, 2, "Owls", WINTER, DAY1),
    ],
    "check_row_counts": [
        ("appearances", 5, 0, None, True),
        ("deliveries", 12, 290_000, None, False),
        ("dismissals", 4, 0, None, True),
        ("fielding_events", 5, 0, None, True),
        ("innings", 6, 0, None, True),
        ("matches", 3, 1200, None, False),
        ("players", 5, 0, None, True),
        ("teams", 3, 0, 120, False),
        ("venues", 2, 0, None, True),
    ],
    "check_orphan_deliveries": [("9", 1, 1)],
    "check_player_refs": [("non_striker", "ghost", 3, 2)],
    "check_team_refs": [("3", 2, "gnu", "Yaks")],
    "check_innings_totals": [("1", 2, 7, 6, 1)],
    "check_innings_counts": [("1", 2, 2, 1, 2, 2)],
    "check_franchise_merges": [
        ("eel", 0, 0, 0, 0, True),
        ("owl", 3, 2, 0, 0, True),
        ("yak", 2, 1, 1, 0, False),
    ],
    "check_known_records": [
        (1, 1, 1, "confirmed"),
        (2, 1, 1, "confirmed"),
        (3, 2, 2, "refuted"),
        (4, 0, None, "refuted"),
        (5, 0, None, "unknown_board"),
        (6, 1, 3, "confirmed"),
    ],
    "points_table": [
        ("Cup", WINTER, "owl", 1, 1, 0, 0, 2, 85.0, 1),
        ("Cup", WINTER, "yak", 1, 0, 1, 0, 0, -85.0, 2),
        ("Cup", SUMMER, "gnu", 1, 0, 0, 1, 1, None, 2),
        ("Cup", SUMMER, "owl", 2, 1, 0, 1, 3, 0.0, 1),
        ("Cup", SUMMER, "yak", 1, 0, 1, 0, 0, 0.0, 3),
    ],
    "venue_toss_effect": [
        ("dell", "any", 2, 1, 0.5),
        ("dell", "bat", 1, 1, 1.0),
        ("dell", "field", 1, 0, 0.0),
    ],
    "season_leaders": [
        ("Cup", WINTER, "runs", "ana", "Ana", 52, 1),
        ("Cup", WINTER, "runs", "zed", "Zed", 6, 2),
        ("Cup", WINTER, "wickets", "bo", "Bo", 2, 1),
        ("Cup", WINTER, "wickets", "yan", "Yan", 1, 2),
        ("Cup", SUMMER, "runs", "ana", "Ana", 53, 1),
        ("Cup", SUMMER, "runs", "zed", "Zed", 53, 1),
        ("Cup", SUMMER, "wickets", "yan", "Yan", 1, 1),
    ],
    "player_profiles": [
        ("ana", "Ana", 3, ["owl", "yak"], 105, 52.5, 0, None, 0, 1),
        ("bo", "Bo", 1, ["owl"], 0, None, 2, 88.5, 0, 0),
        ("idle", "Idle", 0, [], 0, None, 0, None, 0, 0),
        ("yan", "Yan", 0, [], 0, None, 2, 106.0, 0, 0),
        ("zed", "Zed", 0, [], 65, 32.5, 0, 159.0, 2, 0),
    ],
    "over_by_over": [
        ("1", 1, 0, 53, 2, 0, 53, 0, 159.0, None),
        ("1", 1, 6, 0, 1, 1, 53, 1, 106.0, None),
        ("1", 2, 0, 6, 2, 2, 6, 2, 18.0, 48),
        ("2", 1, 15, 53, 2, 0, 53, 0, 159.0, None),
        ("2", 2, 0, 53, 2, 1, 53, 1, 159.0, 1),
        ("2", 3, 0, 6, 1, 0, 6, 0, 36.0, None),
        ("9", 1, 0, 1, 1, 0, 1, 0, 6.0, None),
    ],
    "batting_milestones": [
        ("1", 1, "ana", 50, 3, 2, 2),
        ("2", 1, "zed", 50, 2, 2, 2),
        ("2", 2, "ana", 50, 1, 1, 1),
    ],
    "batter_vs_bowler": [
        ("ana", "yan", 2, 53, 3, 0, 2, 5300 / 3),
        ("ana", "zed", 2, 53, 3, 1, 0, 5300 / 3),
        ("zed", "bo", 2, 59, 4, 1, 1, 1475.0),
    ],
    "batting_splits": [
        ("ana", "innings", "1", 1, 52, 3, 5200 / 3),
        ("ana", "innings", "2", 1, 53, 2, 2650.0),
        ("ana", "opponent", "yak", 2, 105, 5, 2100.0),
        ("ana", "phase", "early", 2, 105, 4, 2625.0),
        ("ana", "phase", "middle", 1, 0, 1, 0.0),
        ("ana", "result", "won", 2, 105, 5, 2100.0),
        ("ana", "venue", "dell", 2, 105, 5, 2100.0),
        ("zed", "innings", "1", 1, 53, 2, 2650.0),
        ("zed", "innings", "2", 1, 6, 2, 300.0),
        ("zed", "opponent", "owl", 2, 59, 4, 1475.0),
        ("zed", "phase", "early", 1, 6, 2, 300.0),
        ("zed", "phase", "late", 1, 53, 2, 2650.0),
        ("zed", "result", "lost", 2, 59, 4, 1475.0),
        ("zed", "venue", "dell", 2, 59, 4, 1475.0),
    ],
    "powerplay_bowling": [
        ("bo", "unknown", 4, 59, 1, 2, 88.5),
        ("yan", "other", 1, 0, 1, 1, 0.0),
        ("yan", "unknown", 2, 53, 1, 1, 159.0),
        ("zed", "powerplay", 2, 53, 0, 0, 159.0),
        ("zed", "unknown", 1, 1, 0, 0, 6.0),
    ],
    "record_progression": [
        ("all", "1", 1, "dell", DAY1, "owl", 53, None),
        ("all", "3", 1, "moor", DAY3, "owl", 60, 53),
        ("venue", "1", 1, "dell", DAY1, "owl", 53, None),
        ("venue", "3", 1, "moor", DAY3, "owl", 60, None),
    ],
    "batting_form": [
        ("ana", "1", 1, DAY1, 52, 3, 1, 52, 52, 5200 / 3),
        ("ana", "2", 2, DAY2, 53, 2, 2, 105, 105, 2100.0),
        ("zed", "1", 2, DAY1, 6, 2, 1, 6, 6, 300.0),
        ("zed", "2", 1, DAY2, 53, 2, 2, 59, 59, 1475.0),
    ],
    "team_streaks": [
        ("owl", "won", 2, "1", "2", DAY1, DAY2),
        ("yak", "lost", 2, "1", "2", DAY1, DAY2),
    ],
    "player_team_spells": [
        ("ana", 1, "owl", 1, DAY1, DAY1, DAY2),
        ("ana", 2, "yak", 1, DAY2, DAY2, DAY3),
        ("ana", 3, "owl", 1, DAY3, DAY3, None),
        ("bo", 1, "owl", 1, DAY1, DAY1, None),
    ],
    "quarantine_broken_matches": [
        ("1", "quarantined", "innings_totals", 1, 2, 6, 3, 4, 3),
        ("2", "released", "", 1, 3, 5, 1, 1, 1),
        ("3", "released", "", 1, 1, 0, 0, 0, 1),
        ("9", "quarantined", "orphan_deliveries", 0, 0, 1, 0, 0, 0),
    ],
    "restate_identities": [
        ("stored_innings", "bowling_team", "gnu", "yak", 1, 4),
        ("stored_matches", "team2", "gnu", "yak", 1, 2),
    ],
    "diff_corrected_matches": [
        ("1", "stored_appearances", 3, 3, 1, 1, []),
        ("1", "stored_deliveries", 6, 1, 6, 1, ["runs_batter", "runs_total"]),
        ("1", "stored_dismissals", 3, 0, 3, 0, []),
        ("1", "stored_fielding", 4, 0, 4, 0, []),
        (
            *("1", "stored_innings", 2, 1, 2, 1),
            ["legal_balls", "powerplay_from", "powerplay_to", "total_runs", "wickets"],
        ),
        (
            *("1", "stored_matches", 1, 1, 1, 1),
            ["event_name", "player_of_match", "toss_decision", "toss_winner", "winner"],
        ),
    ],
}


@pytest.fixture(scope="module")
def league_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("league"), TABLES)


@pytest.fixture(scope="module")
def answers(spark, league_dir):
    """Run the queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> list:
        return values(get_all_queries()[name](spark, league_dir))

    pool = ActionPool(spark, actions=8)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == EXPECTED[name]


def test_scoring_cube_detail_subtotal_and_grand_total_rows(spark, league_dir):
    cube = get_all_queries()["scoring_cube"](spark, league_dir)
    assert values(cube.where("rolled_up IN (0, 11, 15)")) == [
        (0, WINTER, "owl", "dell", "early", 1, 53, 2, 1, 0, 159.0),
        (0, WINTER, "owl", "dell", "middle", 1, 0, 1, 0, 0, 0.0),
        (0, WINTER, "yak", "dell", "early", 1, 6, 2, 0, 1, 18.0),
        (0, SUMMER, "owl", "dell", "early", 1, 53, 2, 0, 0, 159.0),
        (0, SUMMER, "yak", "dell", "late", 1, 53, 2, 0, 0, 159.0),
        (11, "*", "owl", "*", "*", 2, 106, 5, 1, 0, 127.2),
        (11, "*", "yak", "*", "*", 2, 59, 4, 0, 1, 88.5),
        (15, "*", "*", "*", "*", 2, 165, 9, 1, 1, 110.0),
    ]
