"""Exact DuckDB SQL for the analysis queries, using plain window functions over full histories."""

from creaseline.queries.records_sql import FACED, LEGAL, SIDES, count_if_sql, total

_REGULAR = "(FROM stored_deliveries WHERE NOT is_super_over)"
_PHASE = "CASE WHEN over_no >= 15 THEN 'late' WHEN over_no >= 6 THEN 'middle' ELSE 'early' END"

BATTING_SCORECARDS = f"""
WITH cards AS (
    SELECT match_id, innings_no, player_id, min([delivery_seq, role]) AS arrival,
        {total("runs_batter", "role = 1")} AS runs, {count_if_sql(f"role = 1 AND {FACED}")} AS balls
    FROM (SELECT *, unnest([batter_id, non_striker_id]) AS player_id, unnest([1, 2]) AS role
          FROM stored_deliveries)
    GROUP BY ALL),
exits AS (
    SELECT match_id, innings_no, player_out_id AS player_id, kind, bowler_id,
        (SELECT {total("runs_total")} FROM stored_deliveries d
         WHERE d.match_id = w.match_id AND d.innings_no = w.innings_no
            AND d.delivery_seq <= w.delivery_seq) AS fell_at
    FROM stored_dismissals w
    QUALIFY 1 = row_number() OVER (PARTITION BY match_id, innings_no, player_out_id
                                   ORDER BY delivery_seq DESC, kind, bowler_id NULLS LAST))
SELECT match_id, innings_no, player_id,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY arrival) AS position,
    runs, balls, coalesce(kind, 'not out') AS how_out, bowler_id, fell_at
FROM cards LEFT JOIN exits USING (match_id, innings_no, player_id)
"""

BOWLING_SCORECARDS = f"""
WITH balls AS (
    SELECT *, runs_batter + extra_wides + extra_noballs AS charged,
        {count_if_sql(LEGAL)} OVER this_over >= 6 AND sum(charged) OVER this_over = 0 AS in_maiden
    FROM stored_deliveries
    WINDOW this_over AS (PARTITION BY match_id, innings_no, bowler_id, over_no))
SELECT match_id, innings_no, bowler_id AS player_id,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY min(delivery_seq)) AS position,
    printf('%d.%d', {count_if_sql(LEGAL)} // 6, {count_if_sql(LEGAL)} % 6) AS overs,
    count(DISTINCT over_no) FILTER (in_maiden) AS maidens, {total("charged")} AS runs,
    (SELECT count(*) FROM stored_dismissals w
     WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no AND w.bowler_id = d.bowler_id
    ) AS wickets
FROM balls d GROUP BY match_id, innings_no, bowler_id
"""

OVER_BY_OVER = f"""
WITH overs AS (
    SELECT match_id, innings_no, over_no, {total("runs_total")} AS runs,
        {count_if_sql(LEGAL)} AS legal_balls,
        (SELECT count(*) FROM stored_dismissals w
         WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no AND w.over_no = d.over_no
        ) AS wickets
    FROM stored_deliveries d GROUP BY match_id, innings_no, over_no)
SELECT o.*, (sum(runs) OVER so_far)::BIGINT AS score,
    (sum(o.wickets) OVER so_far)::BIGINT AS wickets_down,
    6 * score / nullif(sum(o.legal_balls) OVER so_far, 0) AS run_rate,
    target_runs - score AS runs_needed
FROM overs o LEFT JOIN stored_innings USING (match_id, innings_no)
WINDOW so_far AS (PARTITION BY match_id, innings_no ORDER BY over_no)
"""

PARTNERSHIPS = f"""
WITH balls AS (
    SELECT *, list_sort([batter_id, non_striker_id]) AS pair,
        row_number() OVER (PARTITION BY match_id, innings_no ORDER BY delivery_seq)
        - row_number() OVER (PARTITION BY match_id, innings_no, pair ORDER BY delivery_seq) AS stand
    FROM {_REGULAR})
SELECT match_id, innings_no,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY min(delivery_seq))
        AS partnership_no,
    pair[1] AS player_a, pair[2] AS player_b, min(delivery_seq) AS first_seq,
    max(delivery_seq) AS last_seq, {total("runs_total")} AS runs, {count_if_sql(LEGAL)} AS legal_balls,
    {total("runs_batter", "batter_id = pair[1]")} AS runs_a,
    {total("runs_batter", "batter_id = pair[2]")} AS runs_b
FROM balls GROUP BY match_id, innings_no, pair, stand
"""

BATTING_MILESTONES = f"""
WITH progress AS (
    SELECT match_id, innings_no, batter_id AS player_id, delivery_seq,
        sum(runs_batter) OVER so_far AS score, {count_if_sql(FACED)} OVER so_far AS faced
    FROM {_REGULAR}
    WINDOW so_far AS (PARTITION BY match_id, innings_no, batter_id ORDER BY delivery_seq)),
reached AS (
    SELECT match_id, innings_no, player_id, milestone::BIGINT AS milestone,
        min(delivery_seq) AS delivery_seq, arg_min(faced, delivery_seq) AS balls
    FROM progress JOIN (VALUES (50), (100)) marks(milestone) ON score >= milestone GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY milestone ORDER BY balls) AS place FROM reached
"""

WICKETS_IN_A_ROW = f"""
WITH bowled AS (
    SELECT *,
        row_number() OVER (PARTITION BY match_id, innings_no, bowler_id ORDER BY delivery_seq) AS n
    FROM {_REGULAR}),
strikes AS (
    SELECT *, n - row_number() OVER (PARTITION BY match_id, innings_no, bowler_id ORDER BY n) AS run
    FROM bowled SEMI JOIN stored_dismissals USING (match_id, innings_no, delivery_seq, bowler_id))
SELECT match_id, innings_no, bowler_id, min(delivery_seq) AS first_seq,
    max(delivery_seq) AS last_seq, count(*) AS wickets, wickets >= 3 AS is_hat_trick
FROM strikes GROUP BY match_id, innings_no, bowler_id, run HAVING wickets >= 2
"""

RECORD_PROGRESSION = """
SELECT scope, match_id, innings_no, venue_id, match_date, batting_team, total_runs,
    max(total_runs) OVER (
        PARTITION BY scope, if(scope = 'venue', venue_id, NULL)
        ORDER BY match_date, match_id, innings_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_record
FROM (
    SELECT *, unnest(['all', 'venue']) AS scope
    FROM stored_innings JOIN stored_matches USING (match_id)
    WHERE NOT is_super_over AND match_date <> '0000-00-00')
QUALIFY (total_runs <= previous_record) IS NOT TRUE
"""

BATTING_FORM = f"""
SELECT *, row_number() OVER career AS career_innings,
    (sum(runs) OVER career)::BIGINT AS career_runs, (sum(runs) OVER lately)::BIGINT AS form_runs,
    100 * form_runs / nullif(sum(balls) OVER lately, 0) AS form_strike_rate
FROM (
    SELECT batter_id AS player_id, match_id, innings_no, match_date,
        {total("runs_batter")} AS runs, {count_if_sql(FACED)} AS balls
    FROM {_REGULAR} JOIN stored_matches USING (match_id) GROUP BY ALL)
WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id, innings_no),
    lately AS (PARTITION BY player_id ORDER BY match_date, match_id, innings_no ROWS 9 PRECEDING)
"""

TEAM_STREAKS = f"""
WITH results AS (
    SELECT DISTINCT team_id AS team, match_id, match_date,
        if(victor = team_id, 'won', 'lost') AS outcome
    FROM {SIDES} WHERE victor IS NOT NULL AND match_date <> '0000-00-00'),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS n,
        n - row_number() OVER (PARTITION BY team, outcome ORDER BY match_date, match_id) AS run
    FROM results)
SELECT team, outcome, count(*) AS streak, arg_min(match_id, n) AS first_match,
    arg_max(match_id, n) AS last_match, min(match_date) AS first_date, max(match_date) AS last_date
FROM numbered GROUP BY team, outcome, run
QUALIFY 1 = row_number() OVER (PARTITION BY team, outcome ORDER BY count(*) DESC, min(n))
"""

PLAYER_TEAM_SPELLS = """
WITH entries AS (
    SELECT DISTINCT player_id, match_id, team, match_date
    FROM stored_appearances JOIN stored_matches USING (match_id) WHERE match_date <> '0000-00-00'),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id, team) AS n,
        n - row_number() OVER (PARTITION BY player_id, team ORDER BY match_date, match_id) AS run
    FROM entries)
SELECT player_id, row_number() OVER spells AS spell_no, team, count(*) AS matches,
    min(match_date) AS first_date, max(match_date) AS last_date,
    lead(min(match_date)) OVER spells AS next_date
FROM numbered GROUP BY player_id, team, run
WINDOW spells AS (PARTITION BY player_id ORDER BY min(n))
"""

BATTER_VS_BOWLER = f"""
SELECT batter_id, bowler_id, count(DISTINCT match_id) AS matches, {total("runs_batter")} AS runs,
    {count_if_sql(FACED)} AS balls, {count_if_sql("runs_batter IN (4, 6)")} AS boundaries,
    (SELECT count(DISTINCT (w.match_id, w.innings_no, w.delivery_seq)) FROM stored_dismissals w
     WHERE w.player_out_id = d.batter_id AND w.bowler_id = d.bowler_id AND NOT w.is_super_over
    ) AS dismissals,
    100 * runs / nullif(balls, 0) AS strike_rate
FROM {_REGULAR} d GROUP BY batter_id, bowler_id
"""

BATTING_SPLITS = f"""
SELECT batter_id AS player_id, split, split_value,
    count(DISTINCT (match_id, innings_no)) AS innings, {total("runs_batter")} AS runs,
    {count_if_sql(FACED)} AS balls, 100 * runs / nullif(balls, 0) AS strike_rate
FROM (
    SELECT *, unnest(['opponent', 'venue', 'innings', 'phase', 'result']) AS split,
        unnest([bowling_team, venue_id, innings_no::VARCHAR, {_PHASE},
            CASE coalesce(winner, eliminator_winner) = batting_team
                WHEN true THEN 'won' WHEN false THEN 'lost' ELSE 'undecided' END]) AS split_value
    FROM {_REGULAR} JOIN stored_matches USING (match_id))
GROUP BY batter_id, split, split_value
"""

POWERPLAY_BOWLING = f"""
SELECT bowler_id AS player_id, phase, {count_if_sql(LEGAL)} AS legal_balls,
    {total("runs_batter + extra_wides + extra_noballs")} AS runs,
    {count_if_sql(f"{LEGAL} AND runs_total = 0")} AS dots, {total("entries")} AS wickets,
    6 * runs / nullif(legal_balls, 0) AS economy
FROM (
    SELECT d.*,
        CASE WHEN isfinite(powerplay_from) AND isfinite(powerplay_to) THEN
            if(over_no BETWEEN trunc(powerplay_from) AND trunc(powerplay_to), 'powerplay', 'other')
        ELSE 'unknown' END AS phase,
        (SELECT count(*) FROM stored_dismissals w
         WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
            AND w.delivery_seq = d.delivery_seq AND w.bowler_id = d.bowler_id) AS entries
    FROM {_REGULAR} d LEFT JOIN stored_innings USING (match_id, innings_no))
GROUP BY bowler_id, phase
"""

SCORING_CUBE = f"""
SELECT grouping(d.season, d.batting_team, d.venue_id, d.phase) AS rolled_up,
    coalesce(d.season, '*') AS season, coalesce(d.batting_team, '*') AS batting_team,
    coalesce(d.venue_id, '*') AS venue_id, coalesce(d.phase, '*') AS phase,
    count(DISTINCT match_id) AS matches, {total("runs_total")} AS runs,
    {count_if_sql(LEGAL)} AS legal_balls, {count_if_sql("runs_batter = 4")} AS fours,
    {count_if_sql("runs_batter = 6")} AS sixes, 6 * runs / nullif(legal_balls, 0) AS run_rate
FROM (SELECT *, {_PHASE} AS phase FROM {_REGULAR} JOIN stored_matches USING (match_id)) d
GROUP BY CUBE (d.season, d.batting_team, d.venue_id, d.phase) HAVING count(*) > 0
"""

# Exact baselines used to test the two approximate queries.
EXACT_DISTINCT_MATCHUPS = f"""
SELECT if(grouping(m.season), 'all', 'season') AS scope, coalesce(m.season, '*') AS season,
    count(*) AS deliveries, count(DISTINCT batter_id) AS batters,
    count(DISTINCT (batter_id, bowler_id)) AS matchups
FROM {_REGULAR} JOIN stored_matches m USING (match_id) GROUP BY ROLLUP (m.season)
"""

SCORES_AFTER_EACH_OVER = f"""
SELECT venue_id, over_no, list(score::BIGINT) AS scores
FROM (
    SELECT venue_id, over_no,
        sum(sum(runs_total)) OVER (PARTITION BY match_id ORDER BY over_no) AS score
    FROM {_REGULAR} JOIN stored_matches USING (match_id)
    WHERE innings_no = 1 GROUP BY match_id, venue_id, over_no)
GROUP BY ALL
"""
