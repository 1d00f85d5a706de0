"""Explicit schemas for all inputs, so nothing is inferred and empty inputs keep their columns."""

MATCH_FILES = "file_name string, modified_at timestamp, body string"

TEAM_POLICY = "franchise_id string, franchise_name string, name_variants array<string>"

VENUE_POLICY = (
    "venue_id string, venue_name string, city string, name_variants array<string>"
)

MATCHES = """
    match_id string, season string, match_date string, venue_id string, team1 string, team2 string,
    team1_name string, team2_name string, toss_winner string, toss_decision string, winner string,
    result_type string, result_method string, eliminator_winner string, win_by_runs bigint,
    win_by_wickets bigint, player_of_match string, event_name string, match_number bigint,
    stage string, gender string
"""

INNINGS = """
    match_id string, innings_no bigint, is_super_over boolean, batting_team string,
    bowling_team string, total_runs bigint, wickets bigint, legal_balls bigint, target_runs bigint,
    target_overs double, powerplay_from double, powerplay_to double
"""

DELIVERIES = """
    match_id string, innings_no bigint, is_super_over boolean, batting_team string,
    bowling_team string, delivery_seq bigint, over_no bigint, ball_in_over bigint,
    batter_id string, bowler_id string, non_striker_id string, runs_batter bigint,
    runs_extras bigint, runs_total bigint, extra_wides bigint, extra_noballs bigint,
    extra_byes bigint, extra_legbyes bigint, extra_penalty bigint
"""

DISMISSALS = """
    match_id string, innings_no bigint, is_super_over boolean, over_no bigint, delivery_seq bigint,
    player_out_id string, kind string, bowler_id string, batting_team string, bowling_team string
"""

FIELDING_EVENTS = """
    match_id string, innings_no bigint, is_super_over boolean, fielder_id string,
    fielding_team string, kind string
"""

APPEARANCES = "match_id string, player_id string, team string, season string"

PLAYERS = "player_id string, display_name string, aliases array<string>"

BALL_FEED = """
    event_id bigint, match_id string, innings_no bigint, delivery_seq bigint, over_no bigint,
    is_super_over boolean, batting_team string, batter_id string, bowler_id string,
    runs_batter bigint, runs_total bigint,
    extras struct<wides: bigint, noballs: bigint, byes: bigint, legbyes: bigint, penalty: bigint>,
    wickets array<struct<kind: string, player_out_id: string>>,
    bowled_at timestamp, received_at timestamp
"""

RECORD_CLAIMS = (
    "claim_id bigint, board string, holder string, figure string, must_lead boolean"
)


def match_document_schema(text_type: str = "string") -> str:
    """Return the DDL schema for a match document. Fields not listed here are ignored.

    ``text_type`` is the data type of the required text fields. Validation re-parses suspect files
    with ``variant`` to check whether each value was really a JSON string. ``season`` may be a
    number or text, and only the presence of ``super_over`` matters, so both are read as strings.
    """
    info = f"""struct<
        teams: array<{text_type}>, venue: {text_type}, season: string, dates: array<string>, gender: string,
        player_of_match: array<{text_type}>,
        registry: struct<people: map<string, string>>,
        players: map<string, array<{text_type}>>,
        toss: struct<winner: string, decision: string>,
        outcome: struct<
            winner: string, result: string, method: string, eliminator: string,
            `by`: struct<runs: bigint, wickets: bigint>>,
        event: struct<name: string, match_number: bigint, stage: string>>"""
    delivery = f"""struct<
        batter: {text_type}, bowler: {text_type}, non_striker: {text_type},
        runs: struct<batter: bigint, extras: bigint, total: bigint>,
        extras: struct<
            wides: bigint, noballs: bigint, byes: bigint, legbyes: bigint, penalty: bigint>,
        wickets: array<struct<
            kind: {text_type}, player_out: string, fielders: array<struct<name: string>>>>>"""
    innings = f"""struct<
        team: {text_type}, super_over: string,
        target: struct<runs: bigint, overs: double>,
        powerplays: array<struct<`from`: double, `to`: double, type: string>>,
        overs: array<struct<`over`: bigint, deliveries: array<{delivery}>>>>"""
    return f"struct<info: {info}, innings: array<{innings}>>"
