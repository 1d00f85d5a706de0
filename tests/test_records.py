"""Test career, team and innings records against hand-calculated results."""

from creaseline.operators import (
    batting,
    bowling,
    careers,
    leaderboards,
    results,
    scorecards,
)
from tests.builders import values

FOUR_MATCHES = [{"match_id": match_id} for match_id in "1234"]


def test_batting_career_aggregates(make):
    deliveries = make.deliveries(
        {"match_id": "1", "runs_batter": 100},
        {"match_id": "2", "runs_batter": 100},
        {"match_id": "2", "extra_wides": 1},
        {"match_id": "2", "runs_batter": 6, "is_super_over": True, "innings_no": 3},
        {"match_id": "3", "extra_noballs": 1},
        {"match_id": "lost", "runs_batter": 4},
    )
    dismissals = make(
        "dismissals",
        {"match_id": "1", "kind": "retired out"},
        {"match_id": "1", "kind": "run out", "player_out_id": "bo"},
        {"match_id": "2", "kind": "retired hurt"},
        {"match_id": "3"},
        {"match_id": "3"},
    )
    innings = batting.batting_innings(
        deliveries, dismissals, make("matches", *FOUR_MATCHES)
    )
    empty_appearances = careers.appearances_career(make("appearances"))
    (career,) = batting.batting_career(
        innings, make.players("ana", "bo"), empty_appearances
    ).collect()
    assert career.asDict() == {
        **{
            "player_id": "ana",
            "display_name": "Ana",
            "matches": 3,
            "innings": 4,
            "not_outs": 1,
        },
        **{"runs": 200, "balls": 4, "highest_score": 100, "highest_not_out": True},
        **{"average": 66.67, "strike_rate": 5000.0, "fours": 0, "sixes": 0},
        **{"fifties": 0, "hundreds": 2, "ducks": 2},
    }


def test_bowling_career_aggregates(make):
    deliveries = make.deliveries(
        {"match_id": "1", "runs_batter": 1500},
        {"match_id": "2", "runs_batter": 1200},
        {"match_id": "3"},
        {"match_id": "3", "extra_byes": 1, "runs_total": 1},
        {"match_id": "3", "extra_wides": 5, "runs_total": 5},
    )
    wickets = (
        [{"match_id": "1"}] * 4 + [{"match_id": "2"}] * 4 + [{"match_id": "3"}] * 3
    )
    dismissals = make("dismissals", *wickets, {"bowler_id": None}, {"match_id": "4"})
    innings = bowling.bowling_innings(
        deliveries, dismissals, make("matches", *FOUR_MATCHES)
    )
    appearances = careers.appearances_career(
        make("appearances", *[{"player_id": "zed"}] * 2)
    )
    (career,) = bowling.bowling_career(
        innings, make.players("zed"), appearances
    ).collect()
    assert career.asDict() == {
        **{
            "player_id": "zed",
            "display_name": "Zed",
            "matches": 1,
            "innings": 3,
            "balls": 4,
        },
        **{"runs": 2705, "wickets": 11, "dots": 1, "wides": 5, "noballs": 0},
        **{"average": 245.91, "economy": 4057.5, "strike_rate": 0.36},
        **{"best_wickets": 4, "best_runs": 1200},
        **{"three_wkt_hauls": 3, "four_wkt_hauls": 2, "five_wkt_hauls": 0},
    }


def test_team_records_handle_ties_and_no_results(make):
    matches = make(
        "matches",
        {"match_id": "1", "winner": "owl", "season": "2008/09"},
        {"match_id": "2", "result_type": "tie", "eliminator_winner": "yak"},
        {"match_id": "3", "result_type": "tie"},
        {"match_id": "4", "result_type": "no result", "team2": "eel"},
    )
    assert values(results.team_records(matches, make.policies.teams)) == [
        ("eel", "Electric Eels", 2019, 2019, 1, 0, 0, 1, 0, None),
        ("owl", "Owls", 2009, 2019, 4, 1, 1, 1, 2, 33.33),
        ("yak", "Yaks", 2009, 2019, 3, 1, 1, 0, 2, 33.33),
    ]


def test_venue_stats_count_abandoned_matches_but_require_a_regular_innings(make):
    matches = make("matches", *FOUR_MATCHES[:3], {"match_id": "4", "venue_id": "moor"})
    innings = make(
        "innings",
        {"match_id": "1", "total_runs": 100},
        {"match_id": "1", "total_runs": 180, "innings_no": 2},
        {"match_id": "2", "total_runs": 151},
        {"match_id": "4", "total_runs": 20, "is_super_over": True},
    )
    assert values(results.venue_stats(matches, innings, make.policies.venues)) == [
        ("dell", "The Dell", "Ay", 3, 125.5, 180)
    ]


def test_leaderboard_breaks_cutoff_ties_by_lexicographic_match_id(make):
    ids = [{"match_id": match_id} for match_id in ("9", "10", "11")]
    matches = make("matches", *(row | {"match_date": row["match_id"]} for row in ids))
    deliveries = make.deliveries(*(row | {"runs_batter": 88} for row in ids))
    innings = batting.batting_innings(deliveries, make("dismissals", ids[2]), matches)
    leaderboard = leaderboards.highest_scores(
        innings, make.players("ana"), matches, size=2
    )
    assert values(leaderboard, "position", "score", "match_date") == [
        (1, "88*", "10"),
        (2, "88", "11"),
    ]


def test_reunited_batting_pair_starts_new_partnership(make):
    deliveries = make.deliveries(
        {"runs_batter": 1},
        {"runs_batter": 4, "batter_id": "bo", "non_striker_id": "ana"},
        {"runs_batter": 2, "non_striker_id": "cy"},
        {"runs_total": 5, "extra_wides": 5},
    )
    assert values(
        scorecards.partnerships(deliveries).drop("match_id", "innings_no")
    ) == [
        (1, "ana", "bo", 1, 2, 5, 2, 1, 4),
        (2, "ana", "cy", 3, 3, 2, 1, 2, 0),
        (3, "ana", "bo", 4, 4, 5, 0, 0, 0),
    ]


def test_hat_trick_can_span_another_bowlers_over(make):
    bowler_deliveries = [{"delivery_seq": seq} for seq in (1, 2, 62, 63, 70, 71)]
    deliveries = make.deliveries(
        *bowler_deliveries, {"delivery_seq": 64, "bowler_id": "yan"}
    )
    dismissals = make(
        "dismissals", *({"delivery_seq": seq} for seq in (1, 62, 63, 63, 65, 70))
    )
    assert values(scorecards.find_wicket_streaks(deliveries, dismissals)) == [
        ("1", 1, "zed", 62, 70, 3, True)
    ]


def test_scorecard_includes_non_striker_who_faced_no_balls(make):
    deliveries = make.deliveries(
        {"runs_batter": 4}, {"runs_batter": 2, "non_striker_id": "cy"}
    )
    run_out = {"player_out_id": "bo", "kind": "run out", "bowler_id": None}
    scorecard = scorecards.batting_scorecards(
        deliveries, make("dismissals", run_out, run_out)
    )
    assert values(scorecard, "position", "player_id", "runs", "how_out", "fell_at") == [
        (1, "ana", 6, "not out", None),
        (2, "bo", 0, "run out", 4),
        (3, "cy", 0, "not out", None),
    ]


def test_maiden_over_allows_byes_but_not_wides(make):
    maiden_over = [{"over_no": 0}] * 5 + [
        {"over_no": 0, "extra_byes": 4, "runs_total": 4}
    ]
    over_with_wide = [{"over_no": 2}] * 6 + [
        {"over_no": 2, "extra_wides": 1, "runs_total": 1}
    ]
    incomplete_over = [{"over_no": 3, "bowler_id": "yan"}] * 2
    deliveries = make.deliveries(*maiden_over, *over_with_wide, *incomplete_over)
    scorecard = scorecards.bowling_scorecards(deliveries, make("dismissals", {}))
    assert values(scorecard.drop("match_id", "innings_no")) == [
        ("yan", 2, "0.2", 0, 0, 0),
        ("zed", 1, "2.0", 1, 1, 1),
    ]
