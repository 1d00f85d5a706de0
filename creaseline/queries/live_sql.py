"""DuckDB reference queries that compute each streaming job's final table in a single batch."""

from creaseline.queries.ingest_sql import BASE_TABLE_CTES, BOWLER_WICKET_KINDS
from creaseline.queries.records_sql import (
    BATTING_INNINGS,
    BOWLING_INNINGS,
    count_if_sql,
    total,
    rounded_ratio_sql,
)

_LATEST_BALLS = """(
    SELECT *, count(DISTINCT event_id) OVER ball AS versions FROM ball_feed
    WINDOW ball AS (PARTITION BY match_id, innings_no, delivery_seq)
    QUALIFY row_number() OVER (ball ORDER BY event_id DESC) = 1)"""

_IS_LEGAL_BALL = "(extras.wides > 0 OR extras.noballs > 0) IS NOT TRUE"

STREAM_BALL_UPSERT = f"""
SELECT match_id, innings_no, delivery_seq, event_id, batter_id, bowler_id, runs_batter, runs_total,
    coalesce(len(wickets), 0) AS wickets, bowled_at, versions
FROM {_LATEST_BALLS}
"""

STREAM_LIVE_SCORES = f"""
SELECT match_id, innings_no, last(franchise_name ORDER BY delivery_seq) AS team_name,
    {total("runs_total")} AS runs, {total("len(wickets)")} AS wickets,
    {count_if_sql(_IS_LEGAL_BALL)} AS legal_balls, max(delivery_seq) AS last_seq,
    last_seq - count(*) AS missing_balls
FROM {_LATEST_BALLS} LEFT JOIN team_policy ON franchise_id = batting_team
GROUP BY match_id, innings_no
"""

STREAM_BOWLING_FIGURES = f"""
SELECT bowler_id, count(DISTINCT match_id) AS matches, {count_if_sql(_IS_LEGAL_BALL)} AS legal_balls,
    {total("list_sum([runs_batter, extras.wides, extras.noballs])")} AS runs,
    {total(f"len(list_filter(wickets, lambda w: w.kind IN {BOWLER_WICKET_KINDS}))")} AS wickets,
    {rounded_ratio_sql("6 * runs", "legal_balls")} AS economy
FROM {_LATEST_BALLS} WHERE is_super_over IS NOT TRUE AND bowler_id IS NOT NULL
GROUP BY bowler_id
"""

STREAM_FEED_HEALTH = """
SELECT to_timestamp(floor(epoch(coalesce(bowled_at, received_at)) / 3600) * 3600) AS hour_start,
    count(*) AS rows_seen, count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (bowled_at IS NULL) AS no_clock,
    count(DISTINCT event_id) FILTER (received_at > bowled_at + INTERVAL 600 SECONDS) AS late,
    max(epoch_us(received_at) - epoch_us(bowled_at)) AS max_lag_us
FROM ball_feed GROUP BY ALL
"""

STREAM_PLAY_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(bowled_at)
        - lag(epoch_us(bowled_at)) OVER (PARTITION BY match_id ORDER BY bowled_at) AS gap_us
    FROM ball_feed WHERE bowled_at IS NOT NULL),
numbered AS (
    SELECT *,
        count(*) FILTER (gap_us > 600e6) OVER (PARTITION BY match_id ORDER BY bowled_at) AS breaks
    FROM gaps)
SELECT match_id, min(bowled_at) AS started_at, max(bowled_at) AS ended_at,
    count(DISTINCT (innings_no, delivery_seq)) AS balls
FROM numbered GROUP BY match_id, breaks
"""

STREAM_MATCH_FILES = f"""
WITH {BASE_TABLE_CTES}
SELECT season, batter_id AS player_id, count(DISTINCT match_id) AS matches,
    {total("runs_batter")} AS runs, {total("balls_faced")} AS balls, {count_if_sql("is_six")} AS sixes
FROM new_deliveries JOIN new_matches USING (match_id) WHERE NOT is_super_over GROUP BY ALL
"""


def _places(leaderboard: str, select_list: str, source: str, order_by: str) -> str:
    return f"""(SELECT '{leaderboard}', row_number() OVER (ORDER BY {order_by}) AS position, {select_list}
        FROM {source} QUALIFY position <= 100)"""


_INNINGS_GROUP_KEYS = "match_id, innings_no, holder"
_LEADERBOARD_QUERIES = [
    *(
        _places(
            f"lb_most_{metric}",
            f"holder, sum({metric})::VARCHAR, NULL",
            f"{source} GROUP BY holder",
            f"sum({metric}) DESC, holder",
        )
        for metric, source in (("runs", "scores"), ("wickets", "spells"))
    ),
    _places(
        "lb_highest_scores",
        "holder, runs || if(is_out, '', '*'), match_id",
        "scores",
        f"runs DESC, balls, {_INNINGS_GROUP_KEYS}",
    ),
    _places(
        "lb_best_bowling",
        "holder, wickets || '/' || runs, match_id",
        "spells WHERE wickets > 0",
        f"wickets DESC, runs, {_INNINGS_GROUP_KEYS}",
    ),
    _places(
        "lb_highest_totals",
        "holder, runs::VARCHAR, match_id",
        "totals",
        f"runs DESC, {_INNINGS_GROUP_KEYS}",
    ),
]

STREAM_LEADERBOARDS = f"""
WITH live AS MATERIALIZED (
    FROM {_LATEST_BALLS} ANTI JOIN stored_matches USING (match_id) WHERE is_super_over IS NOT TRUE),
outs AS (
    SELECT match_id, innings_no, w.player_out_id AS batter_id
    FROM (SELECT *, unnest(wickets) AS w FROM live)
    WHERE w.kind NOT IN ('retired hurt', 'retired not out')),
scores AS (
    FROM (
        SELECT match_id, innings_no, player_id AS holder, runs, balls, is_out
        FROM ({BATTING_INNINGS})
        UNION ALL SELECT b.*, outs.match_id IS NOT NULL FROM (
            SELECT match_id, innings_no, batter_id, {total("runs_batter")},
                {count_if_sql("(extras.wides > 0) IS NOT TRUE")} FROM live GROUP BY ALL
        ) b LEFT JOIN outs USING (match_id, innings_no, batter_id))
    SEMI JOIN stored_players ON player_id = holder),
spells AS (
    FROM (
        SELECT match_id, innings_no, player_id AS holder, runs, wickets FROM ({BOWLING_INNINGS})
        UNION ALL SELECT match_id, innings_no, bowler_id,
            {total("list_sum([runs_batter, extras.wides, extras.noballs])")},
            {total(f"len(list_filter(wickets, lambda w: w.kind IN {BOWLER_WICKET_KINDS}))")}
        FROM live GROUP BY match_id, innings_no, bowler_id)
    SEMI JOIN stored_players ON player_id = holder),
totals AS (
    FROM (
        SELECT match_id, innings_no, batting_team AS holder, total_runs AS runs
        FROM stored_innings SEMI JOIN stored_matches USING (match_id)
        SEMI JOIN team_policy ON franchise_id = bowling_team WHERE NOT is_super_over
        UNION ALL SELECT match_id, innings_no, last(batting_team ORDER BY delivery_seq),
            {total("runs_total")} FROM live GROUP BY match_id, innings_no)
    SEMI JOIN team_policy ON franchise_id = holder)
FROM ({" UNION ALL ".join(_LEADERBOARD_QUERIES)}) places(board, position, holder_id, figure, match_id)
"""
