"""Tests for flattening match documents into base tables, using hand-computed expected values."""

from creaseline.operators import dimensions, flatten, people
from tests.builders import ball, match_document, turn, values, wicket


def test_deliveries_apply_counting_rules_and_sequence_numbers(make):
    first_over = [ball(4), ball(0, wides=5), ball(6, noballs=1)]
    last_over = [ball(5), ball(0, byes=4), ball(1, wides=0, penalty=5)]
    deliveries = flatten.deliveries(
        make.documents(match_document(turn(first_over, [], last_over)))
    )
    columns = [
        "delivery_seq",
        "over_no",
        "ball_in_over",
        "is_legal_ball",
        "balls_faced",
    ]
    assert values(deliveries, *columns, "bowler_runs", "is_four", "is_six") == [
        (1, 0, 1, True, 1, 4, True, False),
        (2, 0, 2, False, 0, 5, False, False),
        (3, 0, 3, False, 1, 7, False, True),
        (4, 2, 1, True, 1, 5, False, False),
        (5, 2, 2, True, 1, 0, False, False),
        (6, 2, 3, True, 1, 1, False, False),
    ]


def test_deliveries_use_first_wicket_entry_and_other_tables_use_all(make):
    wickets = [wicket("retired hurt", out="Bo"), wicket("caught", "S. Ub", "", "S. Ub")]
    over = [ball(0, *wickets), ball(0, wicket("caught and bowled", out="")), ball(1)]
    documents = make.documents(match_document(turn(over)))
    deliveries = flatten.deliveries(documents)
    fielding = flatten.fielding_events(documents)
    assert values(deliveries, "delivery_seq", "is_wicket", "is_bowler_wicket") == [
        (1, True, False),
        (2, True, True),
        (3, False, False),
    ]
    assert values(
        flatten.dismissals(documents), "kind", "player_out_id", "bowler_id"
    ) == [
        ("caught", "ana", "zed"),
        ("caught and bowled", None, "zed"),
        ("retired hurt", "bo", None),
    ]
    assert values(fielding, "fielder_id", "fielding_team", "is_catch") == [
        ("x_S_Ub", "yak", True),
        ("x_S_Ub", "yak", True),
    ]
    assert values(
        flatten.innings(documents), "total_runs", "wickets", "legal_balls"
    ) == [(1, 3, 3)]


def test_innings_prefer_mandatory_powerplay_and_flag_any_non_null_super_over(make):
    batting = {"from": 6.1, "to": 7.6, "type": "batting"}
    mandatory = {"from": 0.1, "to": 5.7, "type": "mandatory"}
    match = match_document(
        turn([ball(2, wides=1)], powerplays=[batting, mandatory]),
        turn(team="Yaks", powerplays=[batting], super_over=None),
        {"team": "Yaks", "powerplays": [], "super_over": False},
    )
    columns = [
        "innings_no",
        "is_super_over",
        "bowling_team",
        "total_runs",
        "powerplay_to",
    ]
    assert values(flatten.innings(make.documents(match)), *columns) == [
        (1, False, "yak", 3, 5.7),
        (2, False, "owl", 0, 7.6),
        (3, True, "owl", 0, None),
    ]


def test_winner_resolves_only_against_team_names_in_same_match(make):
    documents = make.documents(
        match_document(
            teams=["Old Owls", "Yaks"], outcome={"winner": "Owls"}, dates=None
        ),
        match_document(
            outcome={"result": "tie", "eliminator": "Yaks"},
            player_of_match=["Bo", "Ana"],
        ),
    )
    columns = [
        "match_date",
        "winner",
        "winner_name",
        "eliminator_winner",
        "player_of_match",
    ]
    assert values(flatten.matches(documents), "team1", *columns) == [
        ("owl", "0000-00-00", None, "Owls", None, None),
        ("owl", "2019-04-01", None, None, "yak", "bo"),
    ]


def test_dimensions_merge_aliases_but_not_season_labels(make):
    documents = make.documents(
        match_document(season=2019),
        match_document(season="2019", venue="Del"),
        match_document(season="2018/19"),
        match_document(season=2009, teams=["Yaks", "Old Owls"]),
    )
    matches = flatten.matches(documents)
    assert values(dimensions.seasons(matches)) == [
        ("2009", 2009, 1),
        ("2018/19", 2019, 1),
        ("2019", 2019, 2),
    ]
    assert values(dimensions.venues(matches, make.policies.venues)) == [
        ("dell", "The Dell", "Ay")
    ]
    teams = dimensions.teams(matches, make.policies.teams)
    assert values(teams, "franchise_id", "first_season", "last_season") == [
        ("eel", None, None),
        ("owl", 2009, 2019),
        ("yak", 2009, 2019),
    ]


def test_display_name_is_most_frequent_then_longest_then_earliest(make):
    ids = {
        "A": "often",
        "Alfa": "often",
        "B": "long",
        "Beta": "long",
        "Cz": "early",
        "Ca": "early",
    }
    registry = {"people": ids | {"Umpire": "ump"}}
    documents = make.documents(
        match_document(players={"Owls": ["A", "Alfa", "B", "Cz"]}, registry=registry),
        match_document(
            players={"Owls": ["A", "Beta", "Ca"]},
            registry=registry,
            dates=["2020-02-02"],
        ),
    )
    assert values(people.players(documents)) == [
        ("early", "Cz", ["Ca"], "2020-02-02"),
        ("long", "Beta", ["B"], "2020-02-02"),
        ("often", "A", ["Alfa"], "2020-02-02"),
    ]


def test_lookup_and_linking_do_not_merge_players_with_same_name(spark, make):
    players = make(
        "players",
        {"player_id": "1", "display_name": "A Lee", "aliases": ["Ann Lee", "Ann Lee"]},
        {"player_id": "2", "display_name": "Al Lee", "aliases": ["A Lee", None]},
        {"player_id": "x_A_Lee", "display_name": "A. Lee"},
        {"player_id": "x_Ann_Lee", "display_name": "Ann. Lee"},
    )
    names = spark.sql(
        "SELECT explode(array('A Lee', 'Ann Lee', 'Ann Lee', 'a lee')) AS name"
    )
    assert values(people.find_players(players, names).drop("display_name")) == [
        ("A Lee", "1", "display_name", 2),
        ("A Lee", "2", "alias", 2),
        ("Ann Lee", "1", "alias", 1),
    ]
    assert values(people.link_fallback_players(players).drop("display_name")) == [
        ("x_A_Lee", 2, None),
        ("x_Ann_Lee", 1, "1"),
    ]
