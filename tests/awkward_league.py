"""A small synthetic league dataset with as much dirty data as the table schemas allow.

Only key and required-column constraints are respected. Everything else is sampled from edge cases
that tend to break queries: nulls, duplicates, empty and padded strings, line breaks, ties, teams
that play themselves, orphaned foreign keys, and out-of-range numbers.
"""

import json
import random
from datetime import timedelta

from tests.builders import NOON, TEAMS, VENUES, ball, match_document, file_rows, turn

NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "A. Na",
    "A Na",
    'Bo "B" Bo, Jr',
    "Zoë",
    "Zoë",
    "\U0001f3cf Cy",
    "Ｚed",
    "two\nlines",
    "two\r\nlines\r",
    "back\\slash\\",
    "#7",
    "7",
    "true",
    "",
]
PLAYERS = [
    "p1",
    "p2",
    "P2",
    "p2 ",
    "p:3",
    "ｐ",
    "\U0001f3cf",
    "",
    "*",
    "x_A_Na",
    "x_Ana",
    "lost",
]
TEAM_IDS = ["owl", "owl", "yak", "yak", "eel", "OWL", "*"]
SEASONS = ["2019", "2018/19", "1999/00", "2006/2007", "2019\n", "TBC", "*"]
DATES = [
    "0000-00-00",
    "2019-04-01",
    "2019-04-01",
    "2019-05-02",
    "2020-01-01",
    "2021-06-03",
]
DISMISSAL_KINDS = [
    "caught",
    "bowled",
    "caught and bowled",
    "stumped",
    "run out",
    "retired hurt",
    "Caught",
]


class _RandomGenerator(random.Random):
    def maybe(self, *options):
        """Return a random option, or None with 15% probability."""
        return None if self.random() < 0.15 else self.choice(options)

    def some(self, options, max_count):
        return self.choices(options, k=self.randint(0, max_count))

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def _random_delivery(rng: _RandomGenerator) -> dict:
    wickets = [
        {
            "kind": kind,
            "player_out": rng.maybe(*NAMES),
            "fielders": rng.maybe(
                [{"name": rng.maybe(*NAMES)} for _ in rng.some("x", 2)]
            ),
        }
        for kind in rng.some(DISMISSAL_KINDS, 2)
        if rng.random() < 0.3
    ]
    extras = {
        kind: rng.choice([0, 1, 5])
        for kind in rng.some(["wides", "noballs", "byes"], 2)
    }
    players = {role: rng.choice(NAMES) for role in ("batter", "bowler", "non_striker")}
    return ball(rng.choice([-1, 0, 1, 4, 5, 6]), *wickets, **players, **extras)


def _random_document(rng: _RandomGenerator) -> dict:
    teams = rng.choices(
        ["Owls", "Old Owls", "Yaks", "Eels"] * 6 + ["Twins", "owls"], k=2
    )
    powerplays = [
        {"from": 6.1, "to": 7, "type": "batting"},
        {"to": 5.7, "type": "mandatory"},
        {},
    ]
    innings = [
        turn(
            *(
                [_random_delivery(rng) for _ in rng.some("x", 4)]
                for _ in rng.some("x", 3)
            ),
            team=rng.choice(teams * 20 + ["Strangers"]),
            super_over=rng.choice([None, None, None, True, False]),
            target=rng.maybe({"runs": 9, "overs": 2}, {"overs": 1.3}),
            powerplays=rng.maybe(rng.some(powerplays, 3)),
        )
        | rng.choice([{}] * 8 + [{"overs": None}])
        for _ in rng.some("x", 4)
    ]
    return match_document(
        *innings,
        teams=teams,
        venue=rng.choice(["Dell", "Del", "Moor"] * 6 + ["The Dell", "Common"]),
        season=rng.choice([2019, *SEASONS[:4]] * 6 + SEASONS),
        dates=rng.maybe(["2019-04-01"], ["2019-05-02", "2019-04-01"]),
        registry=rng.maybe(
            {"people": {n: rng.maybe(*PLAYERS) for n in rng.some(NAMES, 20)}}
        ),
        players=rng.maybe({team: rng.maybe(rng.some(NAMES, 4)) for team in teams}),
        player_of_match=rng.maybe(rng.some(NAMES, 2)),
        toss=rng.maybe({"winner": rng.maybe(*teams, "Eels"), "decision": "bat"}),
        outcome=rng.maybe(
            {"winner": rng.choice([*teams, "Yaks", ""]), "by": {"wickets": 3}},
            {"winner": teams[0], "by": {"runs": 4}, "method": "D/L"},
            {"result": "tie", "eliminator": rng.maybe(*teams, "Nobody")},
        ),
        event=rng.maybe(
            {"name": "Cup"}, {"name": "Cup", "match_number": 1, "stage": "Final"}
        ),
    )


def _random_match_files(rng: _RandomGenerator) -> list[dict]:
    bodies = {f"{number}.json": _random_document(rng) for number in range(990, 1050)}
    valid_json = json.dumps(match_document(turn([ball(4)])))
    return file_rows(
        bodies
        | {
            f"copy {number}+b.v2.json": bodies[f"{number}.json"]
            for number in range(995, 1005)
        }
        | {
            ".json": valid_json,
            "upper.JSON": valid_json,
            "cut.json": valid_json[:-9],
            "two.json": valid_json + valid_json,
        }
        | {
            "list.json": f"[{valid_json}]",
            "blank.json": "",
            "null.json": "null",
            "bare.json": "{}",
        }
        | {"number.json": valid_json.replace('"bowler": "Zed"', '"bowler": 7')}
    )


def _random_match(rng: _RandomGenerator, match_id: str) -> dict:
    teams = rng.choices(TEAM_IDS, k=2)
    return {
        "match_id": match_id,
        "season": rng.choice(SEASONS),
        "match_date": rng.choice(DATES),
        "venue_id": rng.choice(["dell", "dell", "moor", "gone", ""]),
        "team1": teams[0],
        "team2": teams[1],
        "team1_name": rng.choice(["Owls", "Old Owls", "Yaks", "Twins", ""]),
        "toss_winner": rng.maybe(*teams),
        "toss_decision": rng.maybe("bat", "field", "any", "Bat"),
        "winner": rng.maybe(*teams, *teams, "eel"),
        "result_type": rng.choice([None, None, None, "tie", "no result"]),
        "result_method": rng.choice([None, None, "D/L"]),
        "eliminator_winner": rng.choice([None, *teams]),
        "win_by_runs": rng.maybe(0, 10),
        "player_of_match": rng.maybe(*PLAYERS),
        "event_name": rng.maybe("Cup", "Cup", ""),
        "stage": rng.choice([None, None, None, "Final"]),
    }


def _add_random_innings(
    rng: _RandomGenerator,
    rows_by_table: dict[str, list],
    match_id: str,
    innings_no: int,
) -> None:
    innings_key = {"match_id": match_id, "innings_no": innings_no}
    teams = {"batting_team": rng.choice(TEAM_IDS), "bowling_team": rng.choice(TEAM_IDS)}
    batters = rng.choices(PLAYERS, k=2)
    bowlers = rng.choices(PLAYERS, k=2)
    over_bounds = [
        0.1,
        5.7,
        15.0,
        -0.5,
        float("nan"),
        float("inf"),
        float("-inf"),
        1e300,
    ]

    def add_row(table_name: str, **row) -> None:
        super_over_flag = {"is_super_over": (innings_no == 3) != (rng.random() < 0.08)}
        if rng.random() < 0.93:
            rows_by_table.setdefault(table_name, []).append(
                innings_key | teams | super_over_flag | row
            )

    add_row(
        "stored_innings",
        total_runs=rng.choice([0, 100, 110, 110, rng.randint(-5, 250)]),
        wickets=rng.randint(0, 11),
        legal_balls=rng.choice([0, 61, 120, 120]),
        target_runs=rng.maybe(0, 90),
        target_overs=rng.maybe(20.0, *over_bounds),
        powerplay_from=rng.maybe(0.1, 0.1, *over_bounds),
        powerplay_to=rng.maybe(5.7, 5.7, *over_bounds),
    )
    for seq in range(rng.choice([0, 3, 12, 70])):
        position = {"delivery_seq": seq, "over_no": seq // 3 - rng.choice([0, 0, 0, 1])}
        bowler = rng.choice(bowlers)
        add_row(
            "stored_deliveries",
            **position,
            batting_team=rng.choice([teams["batting_team"]] * 30 + TEAM_IDS),
            batter_id=rng.choice(batters * 20 + PLAYERS),
            non_striker_id=rng.choice(batters),
            bowler_id=bowler,
            runs_batter=rng.choice([-1, 0, 0, 1, 2, 4, 5, 6, 6, 6, 6, 25]),
            runs_total=rng.choice([-1, 0, 0, 1, 4]),
            extra_wides=rng.choice([0] * 8 + [-1, 5]),
            extra_noballs=rng.choice([0] * 8 + [-1, 1]),
        )
        for kind in rng.some(DISMISSAL_KINDS, 2) if rng.random() < 0.2 else []:
            dismissal = {
                "player_out_id": rng.maybe(*batters),
                "bowler_id": rng.maybe(bowler),
            }
            add_row("stored_dismissals", **position, **dismissal, kind=kind)
            add_row("stored_fielding", fielder_id=rng.choice(PLAYERS), kind=kind)
    for player in rng.some(PLAYERS[:6] if innings_no == 1 else [f"solo {match_id}"], 2):
        add_row("stored_appearances", player_id=player, team=teams["batting_team"])


def _random_event(rng: _RandomGenerator, event_id: int) -> dict:
    bowled_at = NOON + timedelta(
        minutes=10 * rng.randint(0, 50), microseconds=rng.randint(0, 1)
    )
    return {
        "event_id": event_id,
        "match_id": rng.choice(["101", "202", "303", "404", ""]),
        "innings_no": rng.randint(1, 2),
        "delivery_seq": rng.randint(0, 9),
        "is_super_over": rng.maybe(False, False, False, True),
        "batting_team": rng.maybe(*TEAM_IDS),
        "batter_id": rng.maybe(*PLAYERS),
        "bowler_id": rng.maybe(*PLAYERS, f"once {event_id}"),
        "runs_batter": rng.maybe(-1, 0, 4),
        "runs_total": rng.maybe(0, 1, 6),
        "extras": rng.maybe({}, {"wides": 2}, {"noballs": 1, "wides": 0}, {"byes": 4}),
        "wickets": rng.maybe(
            [rng.maybe({"kind": rng.maybe(k)}) for k in rng.some(DISMISSAL_KINDS, 2)]
        ),
        "bowled_at": rng.maybe(bowled_at),
        "received_at": bowled_at
        + timedelta(seconds=rng.choice([-5, 1, 600, 600.5, 200_000])),
    }


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = _RandomGenerator(seed)
    match_ids = [str(number) for number in range(940, 1010)]
    rows_by_table: dict[str, list] = {}
    for match_id in match_ids:
        for innings_no in range(1, rng.choice([1, 3, 3, 3, 4])):
            _add_random_innings(rng, rows_by_table, match_id, innings_no)
    for name in ("stored_dismissals", "stored_fielding", "stored_appearances"):
        rows_by_table[name] = rng.with_repeats(rows_by_table[name])
    rng.shuffle(rows_by_table["stored_deliveries"])
    ambiguous_team = {
        "franchise_name": "Twins",
        "name_variants": ["Twins", "Twins", None],
    }
    ambiguous_venue = {"venue_name": "Common", "city": "", "name_variants": ["Common"]}
    leaderboards = [
        "most_runs",
        "highest_scores",
        "best_bowling",
        "highest_totals",
        "most_wickets",
    ]
    return rows_by_table | {
        "match_files": _random_match_files(rng),
        "team_policy": [
            *TEAMS,
            *(ambiguous_team | {"franchise_id": f"twin{n}"} for n in range(2)),
        ],
        "venue_policy": [
            *VENUES,
            *(ambiguous_venue | {"venue_id": f"common{n}"} for n in range(2)),
        ],
        "stored_matches": [
            _random_match(rng, match_id) for match_id in rng.sample(match_ids, 64)
        ],
        "stored_players": [
            {
                "player_id": player,
                "display_name": name,
                "aliases": rng.some([*NAMES, None], 4),
            }
            for player, name in zip(PLAYERS[:-1], reversed(NAMES))
        ],
        "ball_feed": rng.with_repeats(
            [_random_event(rng, number) for number in range(250)]
        ),
        "record_claims": [
            {
                "claim_id": number,
                "board": rng.maybe(*leaderboards),
                "holder": rng.maybe(*NAMES, "Owls", "Yaks", "Old Owls"),
                "figure": rng.choice([None, None, "110", "25*", "1/6", ""]),
                "must_lead": rng.maybe(True, False),
            }
            for number in range(200)
        ],
    }
