"""DuckDB SQL for the data quality checks."""

from creaseline.queries import records_sql
from creaseline.queries.records_sql import LEGAL, count_if_sql, total

_MATCH_TEAMS = """(
    SELECT match_id, unnest([1, 2])::BIGINT AS side, unnest([team1, team2]) AS team,
        unnest([team1_name, team2_name]) AS team_name
    FROM stored_matches)"""

CHECK_ROW_COUNTS = """
SELECT table_name, row_count, floor::BIGINT AS floor,
    if(table_name = 'teams', 120::BIGINT, NULL) AS expected,
    if(expected IS NULL, row_count > floor, row_count = expected) AS passed
FROM (VALUES
    ('matches', (SELECT count(*) FROM stored_matches), 1200),
    ('innings', (SELECT count(*) FROM stored_innings), 0),
    ('deliveries', (SELECT count(*) FROM stored_deliveries), 290000),
    ('dismissals', (SELECT count(*) FROM stored_dismissals), 0),
    ('fielding_events', (SELECT count(*) FROM stored_fielding), 0),
    ('appearances', (SELECT count(*) FROM stored_appearances), 0),
    ('players', (SELECT count(*) FROM stored_players), 0),
    ('teams', (SELECT count(*) FROM team_policy), 0),
    ('venues', (SELECT count(*) FROM venue_policy), 0)
) sizes(table_name, row_count, floor)
"""

CHECK_FRANCHISE_SET = """
SELECT *, observed = expected AS passed FROM (
    SELECT 'franchise_count' AS check_name, 'team_policy' AS subject, 120::BIGINT AS expected,
        count(*) AS observed FROM team_policy
    UNION ALL
    SELECT 'required_franchise', club, 1, count(franchise_id)
    FROM unnest(['brolimo_her', 'xyeskib_gla', 'xyeskib_jac', 'xyeskib_nom']) clubs(club)
    LEFT JOIN team_policy ON franchise_id = club GROUP BY club)
"""

CHECK_ORPHAN_DELIVERIES = """
SELECT match_id, count(*) AS deliveries, count(DISTINCT innings_no) AS innings
FROM stored_deliveries ANTI JOIN stored_matches USING (match_id) GROUP BY ALL
"""

CHECK_PLAYER_REFS = """
SELECT role, player_id, count(*) AS deliveries, count(DISTINCT match_id) AS matches
FROM (
    SELECT match_id, unnest(['batter', 'bowler', 'non_striker']) AS role,
        unnest([batter_id, bowler_id, non_striker_id]) AS player_id
    FROM stored_deliveries)
ANTI JOIN stored_players USING (player_id) GROUP BY ALL
"""

CHECK_TEAM_REFS = (
    f"FROM {_MATCH_TEAMS} WHERE team NOT IN (SELECT franchise_id FROM team_policy)"
)

CHECK_INNINGS_TOTALS = f"""
SELECT match_id, innings_no, total_runs, {total("runs_total")} AS delivery_runs,
    total_runs - delivery_runs AS difference
FROM stored_innings JOIN stored_deliveries USING (match_id, innings_no)
GROUP BY match_id, innings_no, total_runs HAVING difference <> 0
"""

CHECK_INNINGS_COUNTS = f"""
FROM (
    SELECT match_id, innings_no, legal_balls, wickets,
        (SELECT {count_if_sql(LEGAL)} FROM stored_deliveries d
         WHERE d.match_id = i.match_id AND d.innings_no = i.innings_no) AS balls_found,
        (SELECT count(*) FROM stored_dismissals w
         WHERE w.match_id = i.match_id AND w.innings_no = i.innings_no) AS wickets_found
    FROM stored_innings i)
WHERE (legal_balls, wickets) <> (balls_found, wickets_found)
"""

CHECK_WIN_MARGINS = """
SELECT match_id, win_by_runs, arg_min(total_runs, innings_no) AS first_total,
    arg_max(total_runs, innings_no) AS second_total, first_total - second_total AS actual_margin
FROM stored_matches JOIN stored_innings USING (match_id)
WHERE result_method IS NULL AND innings_no IN (1, 2) AND NOT is_super_over
GROUP BY match_id, win_by_runs HAVING count(*) = 2 AND actual_margin <> win_by_runs
"""

CHECK_FRANCHISE_MERGES = f"""
SELECT franchise_id, {count_if_sql("has_id")} AS matches,
    count(DISTINCT team_name) FILTER (has_id) AS names_used,
    {count_if_sql("has_name AND NOT has_id")} AS split_sides,
    {count_if_sql("has_id AND NOT has_name")} AS foreign_sides, split_sides + foreign_sides = 0 AS passed
FROM (
    SELECT *, team = franchise_id AS has_id, list_contains(name_variants, team_name) AS has_name
    FROM team_policy
    LEFT JOIN {_MATCH_TEAMS} ON team = franchise_id OR list_contains(name_variants, team_name))
GROUP BY franchise_id
"""

CHECK_SUPER_OVER_LEAK = f"""
SELECT match_id, innings_no, {count_if_sql("is_super_over")} AS super_over_balls,
    count(DISTINCT batter_id) FILTER (leaks) AS leaked_batters,
    {total("runs_batter", "leaks")} AS leaked_runs, leaked_batters = 0 AS passed
FROM (
    SELECT *, NOT is_super_over AND match_id IN (SELECT match_id FROM stored_matches) AS leaks
    FROM stored_deliveries)
GROUP BY match_id, innings_no HAVING super_over_balls > 0
"""

CHECK_NON_NEGATIVE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
        {count_if_sql(f"{column} < 0")} AS negative_rows, min({column}) AS least_value,
        negative_rows = 0 AS passed FROM ({query})"""
    for table, column, query in [
        ("batting_career", "runs", records_sql.BATTING_CAREER),
        ("bowling_career", "wickets", records_sql.BOWLING_CAREER),
        ("fielding_career", "catches", records_sql.FIELDING_CAREER),
    ]
)

CHECK_KNOWN_RECORDS = f"""
WITH boards(board, position, holder, figure) AS (
    SELECT 'most_runs', position, display_name, runs::VARCHAR FROM ({records_sql.LB_MOST_RUNS})
    UNION ALL SELECT 'highest_scores', position, display_name, score
    FROM ({records_sql.LB_HIGHEST_SCORES})
    UNION ALL SELECT 'best_bowling', position, display_name, figures
    FROM ({records_sql.LB_BEST_BOWLING})
    UNION ALL SELECT 'highest_totals', position, team, total_runs::VARCHAR
    FROM ({records_sql.LB_HIGHEST_TOTALS}))
SELECT claim_id, count(position) AS hits, min(position) AS best_position,
    CASE WHEN c.board IN ('most_runs', 'highest_scores', 'best_bowling', 'highest_totals') THEN
        if(best_position <= if(must_lead, 1, 100), 'confirmed', 'refuted')
    ELSE 'unknown_board' END AS verdict
FROM record_claims c
LEFT JOIN boards b
    ON b.board = c.board AND b.holder = c.holder AND b.figure = coalesce(c.figure, b.figure)
GROUP BY claim_id, c.board, must_lead
"""


def _quality_report_sql(
    matches_floor: int, deliveries_floor: int, rebranded_floor: int
) -> str:
    return f"""
    SELECT check_name, observed, CASE check_name
        WHEN 'matches_present' THEN observed > {matches_floor}
        WHEN 'deliveries_present' THEN observed > {deliveries_floor}
        WHEN 'franchise_merged' THEN observed > {rebranded_floor}
        WHEN 'franchise_count' THEN observed = 120 ELSE observed = 0 END AS passed
    FROM (
        SELECT 'matches_present' AS check_name, count(*) AS observed FROM stored_matches
        UNION ALL SELECT 'deliveries_present', count(*) FROM stored_deliveries
        UNION ALL SELECT 'orphan_deliveries', {total("deliveries")} FROM ({CHECK_ORPHAN_DELIVERIES})
        UNION ALL SELECT 'unresolved_batters', {total("deliveries", "role = 'batter'")}
        FROM ({CHECK_PLAYER_REFS})
        UNION ALL SELECT 'unresolved_teams', {count_if_sql("side = 1")} FROM ({CHECK_TEAM_REFS})
        UNION ALL SELECT 'innings_totals', count(*) FROM ({CHECK_INNINGS_TOTALS})
        UNION ALL SELECT 'win_margins', count(*) FROM ({CHECK_WIN_MARGINS})
        UNION ALL SELECT 'franchise_count', count(*) FROM team_policy
        UNION ALL SELECT 'franchise_merged', {total("matches", "franchise_id = 'brolimo_her'")}
        FROM ({CHECK_FRANCHISE_MERGES}))"""


QUALITY_REPORT = _quality_report_sql(
    matches_floor=1200, deliveries_floor=290_000, rebranded_floor=200
)
QUALITY_REPORT_WITHOUT_FLOORS = _quality_report_sql(
    matches_floor=0, deliveries_floor=0, rebranded_floor=0
)
