"""DuckDB SQL for the record and leaderboard queries."""

from creaseline.queries.ingest_sql import season_year

FACED = "extra_wides <= 0"
LEGAL = "extra_wides <= 0 AND extra_noballs <= 0"


def count_if_sql(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def total(expression: str, condition: str = "true") -> str:
    """Return SQL for a BIGINT sum that defaults to 0 when there are no values."""
    return f"coalesce(sum({expression}) FILTER ({condition}), 0)::BIGINT"


def rounded_ratio_sql(dividend: str, divisor: str) -> str:
    """Return SQL for a ratio rounded to two decimal places, or NULL if the divisor is 0."""
    return f"round(({dividend}) / nullif({divisor}, 0) * 100) / 100"


def _top_100_sql(columns: str, source: str, order_by: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY {order_by}) AS position, {columns}
        FROM {source} QUALIFY position <= 100"""


APPEARANCES_CAREER = """
SELECT player_id, count(*) AS matches_played
FROM (SELECT DISTINCT player_id, match_id FROM stored_appearances) GROUP BY ALL
"""

_CAREER_MATCHES = """coalesce(
    nullif((SELECT count(DISTINCT a.match_id) FROM stored_appearances a
            WHERE a.player_id = i.player_id), 0),
    count(DISTINCT i.match_id))"""

BATTING_INNINGS = f"""
SELECT match_id, innings_no, player_id, team, season, {season_year("season")} AS season_year,
    runs, balls, fours, sixes, unnest(repeat([outs > 0], greatest(outs, 1))) AS is_out
FROM (
    SELECT match_id, innings_no, batter_id AS player_id, batting_team AS team,
        {total("runs_batter")} AS runs, {count_if_sql(FACED)} AS balls,
        {count_if_sql("runs_batter = 4")} AS fours, {count_if_sql("runs_batter = 6")} AS sixes,
        (SELECT count(*) FROM stored_dismissals w
         WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
            AND w.player_out_id = d.batter_id AND NOT w.is_super_over
            AND w.kind NOT IN ('retired hurt', 'retired not out')) AS outs
    FROM stored_deliveries d WHERE NOT is_super_over
    GROUP BY match_id, innings_no, batter_id, batting_team)
JOIN stored_matches USING (match_id)
"""

_BATTING_RECORD = f"""
    count(*) AS innings, {count_if_sql("NOT is_out")} AS not_outs, {total("i.runs")} AS runs,
    {total("i.balls")} AS balls, max(i.runs) AS highest_score,
    first(NOT is_out ORDER BY i.runs DESC, is_out) AS highest_not_out,
    {rounded_ratio_sql("sum(i.runs)", "innings - not_outs")} AS average,
    {rounded_ratio_sql("100 * sum(i.runs)", "sum(i.balls)")} AS strike_rate,
    {total("fours")} AS fours, {total("sixes")} AS sixes,
    {count_if_sql("i.runs BETWEEN 50 AND 99")} AS fifties, {count_if_sql("i.runs > 99")} AS hundreds,
    {count_if_sql("is_out AND i.runs = 0")} AS ducks
FROM ({BATTING_INNINGS}) i JOIN stored_players USING (player_id)
"""

BATTING_CAREER = f"""
SELECT player_id, display_name, {_CAREER_MATCHES} AS matches, {_BATTING_RECORD}
GROUP BY player_id, display_name
"""

BATTING_BY_SEASON = f"""
SELECT * EXCLUDE (highest_not_out, ducks) FROM (
    SELECT player_id, display_name, season, season_year, {_BATTING_RECORD}
    GROUP BY player_id, display_name, season, season_year)
"""

BOWLING_INNINGS = f"""
SELECT match_id, innings_no, bowler_id AS player_id, season, {season_year("season")} AS season_year,
    {count_if_sql(LEGAL)} AS legal_balls, {total("runs_batter + extra_wides + extra_noballs")} AS runs,
    {count_if_sql(f"{LEGAL} AND runs_total = 0")} AS dots,
    {total("extra_wides")} AS wides, {total("extra_noballs")} AS noballs,
    (SELECT count(*) FROM stored_dismissals w
     WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no AND w.bowler_id = d.bowler_id
        AND NOT w.is_super_over) AS wickets
FROM stored_deliveries d JOIN stored_matches USING (match_id)
WHERE NOT is_super_over
GROUP BY match_id, innings_no, bowler_id, season
"""

_BOWLING_RECORD = f"""
    count(*) AS innings, {total("legal_balls")} AS balls, {total("i.runs")} AS runs,
    {total("i.wickets")} AS wickets, {total("dots")} AS dots, {total("wides")} AS wides,
    {total("noballs")} AS noballs,
    {rounded_ratio_sql("sum(i.runs)", "sum(i.wickets)")} AS average,
    {rounded_ratio_sql("6 * sum(i.runs)", "balls")} AS economy,
    {rounded_ratio_sql("balls", "sum(i.wickets)")} AS strike_rate,
    max(i.wickets) AS best_wickets, first(i.runs ORDER BY i.wickets DESC, i.runs) AS best_runs,
    {count_if_sql("i.wickets >= 3")} AS three_wkt_hauls, {count_if_sql("i.wickets >= 4")} AS four_wkt_hauls,
    {count_if_sql("i.wickets >= 5")} AS five_wkt_hauls
FROM ({BOWLING_INNINGS}) i JOIN stored_players USING (player_id)
"""

BOWLING_CAREER = f"""
SELECT player_id, display_name, {_CAREER_MATCHES} AS matches, {_BOWLING_RECORD}
GROUP BY player_id, display_name
"""

BOWLING_BY_SEASON = f"""
SELECT * EXCLUDE (dots, wides, noballs, three_wkt_hauls, four_wkt_hauls, five_wkt_hauls) FROM (
    SELECT player_id, display_name, season, season_year, {_BOWLING_RECORD}
    GROUP BY player_id, display_name, season, season_year)
"""

FIELDING_CAREER = f"""
SELECT player_id, display_name, {count_if_sql("kind IN ('caught', 'caught and bowled')")} AS catches,
    {count_if_sql("kind = 'stumped'")} AS stumpings, {count_if_sql("kind = 'run out'")} AS runouts,
    count(*) AS dismissals_involved
FROM stored_players JOIN stored_fielding ON fielder_id = player_id AND NOT is_super_over
GROUP BY ALL
"""

PLAYER_PROFILES = f"""
SELECT player_id, p.display_name, coalesce(picked, 0) AS matches, coalesce(teams, []) AS teams,
    coalesce(bat.runs, 0) AS runs, bat.average AS batting_average,
    coalesce(bowl.wickets, 0) AS wickets, economy, coalesce(catches, 0) AS catches,
    (SELECT count(*) FROM stored_matches WHERE player_of_match = p.player_id) AS awards
FROM stored_players p
LEFT JOIN (
    SELECT player_id, count(DISTINCT match_id) AS picked, list(DISTINCT team ORDER BY team) AS teams
    FROM stored_appearances GROUP BY ALL) USING (player_id)
LEFT JOIN ({BATTING_CAREER}) bat USING (player_id)
LEFT JOIN ({BOWLING_CAREER}) bowl USING (player_id)
LEFT JOIN ({FIELDING_CAREER}) USING (player_id)
"""

SIDES = """(
    SELECT *, unnest([team1, team2]) AS team_id, unnest([team2, team1]) AS opponent_id,
        coalesce(winner, eliminator_winner) AS victor
    FROM stored_matches)"""

TEAM_RECORDS = f"""
SELECT franchise_id, franchise_name, min({season_year("season")}) AS first_season,
    max({season_year("season")}) AS last_season, count(*) AS matches,
    {count_if_sql("victor = team_id")} AS won, count(victor) - won AS lost,
    {count_if_sql("result_type = 'no result'")} AS no_result,
    {count_if_sql("result_type = 'tie'")} AS tied_on_field,
    {rounded_ratio_sql("100 * won", "matches - no_result")} AS win_pct
FROM {SIDES} JOIN team_policy ON franchise_id = team_id
GROUP BY franchise_id, franchise_name
"""

HEAD_TO_HEAD = f"""
SELECT us.franchise_name AS team, them.franchise_name AS opponent, team_id, opponent_id,
    count(*) AS matches, {count_if_sql("victor = team_id")} AS won,
    {count_if_sql("victor = opponent_id")} AS lost, {count_if_sql("result_type = 'no result'")} AS no_result
FROM {SIDES}
JOIN team_policy us ON us.franchise_id = team_id
JOIN team_policy them ON them.franchise_id = opponent_id
GROUP BY ALL
"""

VENUE_STATS = """
SELECT venue_id, venue_name, venue_policy.city, count(DISTINCT match_id) AS matches,
    round(sum(total_runs) FILTER (innings_no = 1) / count(*) FILTER (innings_no = 1) * 10) / 10
        AS avg_first_innings,
    max(total_runs) AS highest_total
FROM stored_matches
JOIN venue_policy USING (venue_id)
LEFT JOIN (FROM stored_innings WHERE NOT is_super_over) USING (match_id)
GROUP BY ALL HAVING count(innings_no) > 0
"""

VENUE_TOSS_EFFECT = f"""
SELECT venue_id, coalesce(m.toss_decision, 'any') AS toss_decision, count(*) AS matches,
    {count_if_sql("victor = toss_winner")} AS toss_winner_won, toss_winner_won / matches AS win_share
FROM (SELECT *, coalesce(winner, eliminator_winner) AS victor FROM stored_matches) m
WHERE victor IS NOT NULL AND toss_winner IS NOT NULL AND m.toss_decision IN ('bat', 'field')
GROUP BY venue_id, ROLLUP (m.toss_decision)
"""


def _league_run_rate_sql(role: str) -> str:
    return f"""(
        SELECT 6 * sum(total_runs) / nullif(sum(legal_balls), 0)
        FROM stored_innings JOIN stored_matches m USING (match_id)
        WHERE m.event_name = t.event_name AND m.season = t.season AND {role} = t.team
            AND stage IS NULL AND NOT is_super_over AND result_type IS DISTINCT FROM 'no result')"""


POINTS_TABLE = f"""
SELECT *, row_number() OVER (
    PARTITION BY event_name, season ORDER BY points DESC, net_run_rate DESC NULLS LAST, team
) AS position
FROM (
    SELECT *,
        {_league_run_rate_sql("batting_team")} - {_league_run_rate_sql("bowling_team")} AS net_run_rate
    FROM (
        SELECT event_name, season, team_id AS team, count(*) AS played,
            {count_if_sql("victor = team_id")} AS won, count(victor) - won AS lost,
            played - count(victor) AS undecided, 2 * won + undecided AS points
        FROM {SIDES} WHERE event_name IS NOT NULL AND stage IS NULL
        GROUP BY event_name, season, team_id) t)
"""

_WITH_NAME_AND_DATE = """JOIN stored_players USING (player_id)
    JOIN stored_matches USING (match_id, season)"""
_SCORE = "format(if(is_out, '{}', '{}*'), runs)"
_FIGURES = "format('{}/{}', wickets, runs)"

# Source relation and sort order for each leaderboard.
_RANKINGS = {
    "lb_most_runs": (f"({BATTING_CAREER})", "runs DESC, player_id"),
    "lb_most_wickets": (f"({BOWLING_CAREER})", "wickets DESC, player_id"),
    "lb_highest_scores": (
        f"({BATTING_INNINGS}) {_WITH_NAME_AND_DATE}",
        "runs DESC, balls, match_id, innings_no, player_id, team",
    ),
    "lb_best_bowling": (
        f"({BOWLING_INNINGS}) {_WITH_NAME_AND_DATE} WHERE wickets > 0",
        "wickets DESC, runs, match_id, innings_no, player_id",
    ),
    "lb_highest_totals": (
        """stored_innings JOIN stored_matches USING (match_id)
        JOIN team_policy us ON us.franchise_id = batting_team
        JOIN team_policy them ON them.franchise_id = bowling_team WHERE NOT is_super_over""",
        "total_runs DESC, match_id, innings_no",
    ),
}

LB_MOST_RUNS = _top_100_sql(
    "player_id, display_name, matches, innings, runs, average, strike_rate, hundreds, fifties",
    *_RANKINGS["lb_most_runs"],
)

LB_MOST_WICKETS = _top_100_sql(
    """player_id, display_name, matches, innings, wickets, average, economy,
    format('{}/{}', best_wickets, best_runs) AS best_figures""",
    *_RANKINGS["lb_most_wickets"],
)

LB_HIGHEST_SCORES = _top_100_sql(
    f"player_id, display_name, {_SCORE} AS score, balls, fours, sixes, season, match_date",
    *_RANKINGS["lb_highest_scores"],
)

LB_BEST_BOWLING = _top_100_sql(
    f"player_id, display_name, {_FIGURES} AS figures, legal_balls AS balls, season, match_date",
    *_RANKINGS["lb_best_bowling"],
)

LB_HIGHEST_TOTALS = _top_100_sql(
    """us.franchise_name AS team, total_runs, wickets, legal_balls AS balls,
    them.franchise_name AS opponent, season, match_date""",
    *_RANKINGS["lb_highest_totals"],
)


def _places(
    board: str, holder: str, figure: str, innings: str = "match_id, innings_no"
) -> str:
    columns = f"'{board}' AS board, {holder} AS holder_id, {figure}::VARCHAR AS figure, {innings}"
    return f"({_top_100_sql(columns, *_RANKINGS[board])})"


_NO_INNINGS = "NULL::VARCHAR AS match_id, NULL::BIGINT AS innings_no"

BOARD_PLACES = f"""
{_places("lb_most_runs", "player_id", "runs", _NO_INNINGS)}
UNION ALL {_places("lb_most_wickets", "player_id", "wickets", _NO_INNINGS)}
UNION ALL {_places("lb_highest_scores", "player_id", _SCORE)}
UNION ALL {_places("lb_best_bowling", "player_id", _FIGURES)}
UNION ALL {_places("lb_highest_totals", "batting_team", "total_runs")}
"""

SEASON_LEADERS = f"""
SELECT event_name, season, category, player_id, display_name, {total("amount")} AS total,
    rank() OVER (PARTITION BY event_name, season, category ORDER BY sum(amount) DESC) AS place
FROM (
    SELECT match_id, is_super_over, 'runs' AS category, batter_id AS player_id,
        runs_batter AS amount
    FROM stored_deliveries
    UNION ALL SELECT match_id, is_super_over, 'wickets', bowler_id, 1 FROM stored_dismissals)
JOIN stored_matches USING (match_id)
LEFT JOIN stored_players USING (player_id)
WHERE NOT is_super_over AND event_name IS NOT NULL AND player_id IS NOT NULL
GROUP BY event_name, season, category, player_id, display_name
HAVING sum(amount) > 0
QUALIFY place <= 3
"""
