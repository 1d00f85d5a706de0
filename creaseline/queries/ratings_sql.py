"""DuckDB reference queries for the two exact models, plus data used to test the other models."""

COMPETITION_ELO = """
WITH RECURSIVE games AS (
    SELECT event_name, team1, team2,
        CASE coalesce(winner, eliminator_winner) WHEN team1 THEN 1 WHEN team2 THEN 0 ELSE 0.5 END
            AS score,
        row_number() OVER (PARTITION BY event_name ORDER BY match_date, match_id) AS n
    FROM stored_matches
    WHERE event_name IS NOT NULL AND team1 <> team2 AND match_date <> '0000-00-00'
        AND result_type IS DISTINCT FROM 'no result'),
standings AS (
    SELECT DISTINCT event_name, 0::BIGINT AS n, MAP {}::MAP(VARCHAR, DOUBLE) AS ratings FROM games
    UNION ALL
    SELECT event_name, n, map_concat(ratings, map([team1, team2], [r1 + gain, r2 - gain]))
    FROM (
        SELECT g.*, ratings, coalesce(ratings[team1], 1500) AS r1,
            coalesce(ratings[team2], 1500) AS r2,
            20 * (score - 1 / (1 + pow(10, (r2 - r1) / 400))) AS gain
        FROM standings s JOIN games g ON g.event_name = s.event_name AND g.n = s.n + 1))
SELECT event_name, team, count(*) AS matches, arg_max(ratings[team], n) AS rating,
    max(ratings[team]) AS peak_rating
FROM (SELECT *, unnest([team1, team2]) AS team FROM games JOIN standings USING (event_name, n))
GROUP BY ALL
"""

TEAMMATE_GROUPS = """
WITH RECURSIVE teammates AS (
    SELECT DISTINCT a.player_id, b.player_id AS other
    FROM stored_appearances a JOIN stored_appearances b USING (match_id, team)),
reached AS (
    SELECT player_id, player_id AS origin FROM teammates GROUP BY ALL HAVING min(other) = player_id
    UNION SELECT other, origin FROM reached JOIN teammates USING (player_id))
SELECT player_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY player_id
"""

BALLS_FACED = """
SELECT batter_id, bowler_id, runs_batter FROM stored_deliveries
WHERE NOT is_super_over AND extra_wides <= 0
"""

DISMISSAL_LINKS = """
SELECT DISTINCT player_out_id, bowler_id, match_id, innings_no, delivery_seq
FROM stored_dismissals WHERE NOT is_super_over AND player_out_id <> bowler_id
"""

DECIDED_GAMES = """
SELECT coalesce(winner, eliminator_winner) AS victor, team1, team2 FROM stored_matches
WHERE team1 <> team2 AND victor IN (team1, team2)
    AND list_has_all((SELECT list(franchise_id) FROM team_policy), [team1, team2])
"""

CHASE_OVERS = """
SELECT match_date < '2020-01-01' AS is_earlier, match_id, over_no,
    (target_runs - sum(sum(runs_total)) OVER (PARTITION BY match_id ORDER BY over_no))::BIGINT,
    winner = i.batting_team
FROM stored_innings i
JOIN stored_matches USING (match_id) JOIN stored_deliveries d USING (match_id, innings_no)
WHERE innings_no = 2 AND NOT i.is_super_over AND NOT d.is_super_over
    AND winner IS NOT NULL AND target_runs IS NOT NULL
GROUP BY match_date, match_id, over_no, target_runs, winner, i.batting_team
"""

FIRST_INNINGS = """
SELECT match_date < '2020-01-01' AS is_earlier, match_id,
    (sum(runs_total) FILTER (over_no < 10))::BIGINT, total_runs
FROM stored_innings i
JOIN stored_matches USING (match_id) JOIN stored_deliveries d USING (match_id, innings_no)
WHERE innings_no = 1 AND NOT i.is_super_over AND NOT d.is_super_over
    AND (legal_balls >= 120 OR wickets >= 10)
GROUP BY ALL HAVING min(over_no) < 10 AND max(over_no) >= 10
"""

TOP_SCORERS = """
SELECT match_date < '2020-01-01' AND player_of_match IS NOT NULL AS is_earlier, match_id,
    player_of_match, first(batter_id ORDER BY runs DESC, batter_id)
FROM (SELECT match_id, batter_id, sum(runs_batter) AS runs FROM stored_deliveries
      WHERE NOT is_super_over GROUP BY ALL)
JOIN stored_matches USING (match_id) GROUP BY ALL
"""
