"""DuckDB reference queries that compute each batch job's expected output from its inputs."""

import re
from collections.abc import Mapping

from creaseline.plans.tables import BASE_TABLES, MATCH_TABLES, STAT_TABLES
from creaseline.queries import ingest_sql, records_sql, validation_sql
from creaseline.queries.ingest_sql import BASE_TABLE_CTES, LINK_FALLBACK_PLAYERS
from creaseline.queries.records_sql import FACED, count_if_sql, total
from creaseline.queries.validation_sql import QUALITY_REPORT_WITHOUT_FLOORS
from creaseline.sources import schemas
from creaseline.sources.dataset import STORED_TABLE_NAMES

_FACT_TABLES = ("innings", "deliveries", "dismissals", "fielding_events", "appearances")


def _sizes(sources: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {source}"
        for name, source in sources.items()
    )


_BASE_ROW_COUNTS = _sizes({name: f"new_{name}" for name in BASE_TABLES})

BUILD_STAT_TABLES = _sizes(
    {name: f"({getattr(records_sql, name.upper())})" for name in STAT_TABLES}
)

# These CTEs shadow the stored tables so that statistics and checks read the newly ingested data.
_STORED_NAME_CTES = ", ".join(
    f"{stored_name} AS (FROM new_{name})"
    for name, stored_name in STORED_TABLE_NAMES.items()
)

FULL_REBUILD = f"""
WITH {BASE_TABLE_CTES}, {_STORED_NAME_CTES},
verdict AS (SELECT bool_and(passed) FROM ({QUALITY_REPORT_WITHOUT_FLOORS}))
SELECT *, if((FROM verdict), row_count, NULL) AS parquet_rows,
    if((FROM verdict), row_count, NULL) AS csv_rows
FROM ({_BASE_ROW_COUNTS} UNION ALL {BUILD_STAT_TABLES})
"""


def _season_aggregate_sql(agg_expr: str, table: str) -> str:
    return f"""(SELECT {agg_expr} FROM new_{table} JOIN new_matches m USING (match_id)
        WHERE m.season = s.season)"""


LOAD_BASE_TABLES = f"""
WITH {BASE_TABLE_CTES}
SELECT season, count(*) AS matches,
    {", ".join(f"{_season_aggregate_sql('count(*)', table)} AS {table}" for table in _FACT_TABLES)},
    {_season_aggregate_sql(total("runs_total"), "deliveries")} AS runs,
    {_season_aggregate_sql("count(DISTINCT player_id)", "appearances")} AS squad_players,
    count(DISTINCT venue_id) AS venues
FROM new_matches s GROUP BY season
"""


def _profile_table_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, column_no, count(cell) AS row_count,
        {count_if_sql("cell.value IS NULL AND cell IS NOT NULL")} AS null_count,
        CASE column_type
            WHEN 'VARCHAR' THEN {total("length(cell.value ->> '$')")}
            WHEN 'VARCHAR[]' THEN {total("length(array_to_string(cell.value ->> '$[*]', ''))")}
        END AS total_chars
    FROM (SELECT column_name, column_type, row_number() OVER () AS column_no
          FROM (DESCRIBE {table}))
    LEFT JOIN (
        UNPIVOT (SELECT {{'value': to_json(COLUMNS(*))}} FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
    GROUP BY column_name, column_no, column_type"""


_EXPORTED_TABLES = (*STORED_TABLE_NAMES.values(), "team_policy", "venue_policy")

EXPORT_TABLES = f"""
SELECT unnest(['parquet', 'csv']) AS file_format, *
FROM ({" UNION ALL ".join(map(_profile_table_sql, _EXPORTED_TABLES))})
"""

GATED_EXPORT = f"""
WITH failed AS (
    SELECT coalesce(string_agg(check_name, ',' ORDER BY check_name), '')
    FROM ({QUALITY_REPORT_WITHOUT_FLOORS}) WHERE NOT passed)
SELECT *, (FROM failed) AS failed_checks, if((FROM failed) = '', row_count, NULL) AS exported_rows
FROM ({_sizes({table: table for table in STORED_TABLE_NAMES.values()})})
"""

_EARLIER_FILES = (
    "FROM match_files WHERE modified_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'"
)

REBUILD_AFTER_STOP = f"""
WITH earlier_files AS ({_EARLIER_FILES})
SELECT table_name, before.row_count AS rows_before, after.row_count AS rows_after
FROM (WITH match_files AS (FROM earlier_files), {BASE_TABLE_CTES} {_BASE_ROW_COUNTS}) AS before
JOIN (WITH {BASE_TABLE_CTES} {_BASE_ROW_COUNTS}) AS after USING (table_name)
"""


def _match_rows_sql(sources: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT match_id, '{name}' AS source,
            {"runs_batter" if name == "deliveries" else 0} AS runs FROM {source}"""
        for name, source in sources.items()
    )


UPSERT_MATCH_FILES = f"""
WITH {BASE_TABLE_CTES},
old_rows AS ({_match_rows_sql({name: STORED_TABLE_NAMES[name] for name in MATCH_TABLES})}),
new_rows AS ({_match_rows_sql({name: f"new_{name}" for name in MATCH_TABLES})})
SELECT match_id, action, {count_if_sql("source = 'matches'")} AS match_rows,
    {", ".join(f"{count_if_sql(f'source = {table!r}')} AS {table}" for table in _FACT_TABLES)},
    {total("runs")} AS batter_runs
FROM (
    SELECT *, 'kept' AS action FROM old_rows ANTI JOIN accepted USING (match_id)
    UNION ALL
    SELECT *, if(match_id IN (SELECT match_id FROM old_rows), 'replaced', 'inserted') FROM new_rows)
GROUP BY ALL
"""

UPSERT_PLAYERS = f"""
WITH {BASE_TABLE_CTES},
known AS (
    SELECT player_id, unnest(list_append(aliases, display_name)) AS name FROM stored_players),
gained AS (SELECT player_id, name FROM spellings EXCEPT FROM known),
people AS (
    SELECT player_id, coalesce(s.display_name, n.display_name) AS display_name,
        CASE WHEN s.player_id IS NULL THEN 'inserted'
             WHEN s.player_id IN (SELECT player_id FROM gained) THEN 'updated'
             ELSE 'kept' END AS action
    FROM stored_players s FULL JOIN new_players n USING (player_id))
SELECT player_id, display_name,
    coalesce(list(name ORDER BY name) FILTER (name <> display_name), []) AS aliases, action
FROM people JOIN (FROM known UNION FROM gained) USING (player_id) GROUP BY ALL
"""

_BATTING_COLUMNS = (
    "match_id, innings_no, is_super_over, batter_id, runs_batter, extra_wides"
)

REFRESH_BATTING_TOTALS = f"""
WITH {BASE_TABLE_CTES},
scores AS (
    SELECT batter_id AS player_id, sum(runs_batter) AS score, {count_if_sql(FACED)} AS faced
    FROM (
        SELECT {_BATTING_COLUMNS} FROM stored_deliveries ANTI JOIN accepted USING (match_id)
        UNION ALL SELECT {_BATTING_COLUMNS} FROM new_deliveries)
    WHERE NOT is_super_over GROUP BY match_id, innings_no, batter_id)
SELECT player_id, count(*) AS innings, {total("score")} AS runs, {total("faced")} AS balls,
    max(score)::BIGINT AS highest_score,
    (SELECT sum(runs_batter)::BIGINT FROM stored_deliveries
     WHERE batter_id = player_id AND NOT is_super_over) AS runs_before
FROM scores GROUP BY player_id
"""

_MATCH_TABLE_COLUMNS = {
    name: re.findall(r"(\w+) [\w<>]+", getattr(schemas, name.upper()))
    for name in MATCH_TABLES
}


def _incoming_rows_sql(name: str) -> str:
    return f"SELECT {', '.join(_MATCH_TABLE_COLUMNS[name])} FROM new_{name}"


def _merged_rows_sql(name: str) -> str:
    if name == "players":
        return """FROM stored_players UNION ALL SELECT player_id, display_name, aliases
            FROM new_players ANTI JOIN stored_players USING (player_id)"""
    unchanged_sql = (
        f"FROM {STORED_TABLE_NAMES[name]} ANTI JOIN accepted USING (match_id)"
    )
    return f"{unchanged_sql} UNION ALL {_incoming_rows_sql(name)}"


def _control_total_sql(data_type: str, source: str) -> str:
    return f"""(SELECT coalesce(sum(cell), 0)::{data_type} FROM (UNPIVOT (
        SELECT if(typeof(COLUMNS(*)) = '{data_type}', TRY_CAST(COLUMNS(*) AS {data_type}), NULL)
        FROM {source}) ON COLUMNS(*) INTO NAME heading VALUE cell))"""


def _table_diff_sql(table: str, before_sql: str, after_sql: str) -> str:
    return f"""(
    WITH earlier AS ({before_sql}), later AS ({after_sql})
    SELECT '{table}' AS table_name, (SELECT count(*) FROM earlier) AS rows_before,
        (SELECT count(*) FROM later) AS rows_after,
        (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed,
        (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added,
        {_control_total_sql("BIGINT", "later")} AS bigint_sum,
        {_control_total_sql("DOUBLE", "later")} AS double_sum)"""


def _with_table_prefix(prefix: str, query: str) -> str:
    """Wrap a query so that it reads the tables with this prefix instead of the stored tables."""
    alias_ctes = ", ".join(
        f"{stored_name} AS (FROM {prefix}_{name})"
        for name, stored_name in STORED_TABLE_NAMES.items()
    )
    return f"WITH {alias_ctes} FROM ({query})"


_STAT_TABLE_SQL = {name: getattr(records_sql, name.upper()) for name in STAT_TABLES}
_MERGED_CTES = ", ".join(
    f"merged_{name} AS MATERIALIZED ({_merged_rows_sql(name)})"
    for name in STORED_TABLE_NAMES
)

MERGE_AND_REFRESH_STATS = f"""
WITH {BASE_TABLE_CTES}, {_MERGED_CTES}
{" UNION ALL ".join(_table_diff_sql(name, sql, _with_table_prefix("merged", sql)) for name, sql in _STAT_TABLE_SQL.items())}
"""

_LEADERBOARD_ENTRIES = f"""
SELECT position, figure, struct_pack(board, holder_id, match_id, innings_no, copy := row_number()
    OVER (PARTITION BY board, holder_id, match_id, innings_no ORDER BY position)) AS entry
FROM ({records_sql.BOARD_PLACES})"""

LEADERBOARD_MOVEMENTS = f"""
WITH {BASE_TABLE_CTES}, {_MERGED_CTES},
old_places AS MATERIALIZED ({_LEADERBOARD_ENTRIES}), new_places AS MATERIALIZED ({_with_table_prefix("merged", _LEADERBOARD_ENTRIES)})
SELECT * EXCLUDE (copy) FROM (
    SELECT unnest(coalesce(b.entry, a.entry)), b.position AS position_before,
        a.position AS position_after, b.figure AS figure_before, a.figure AS figure_after,
        CASE sign(a.position - b.position) WHEN -1 THEN 'rose' WHEN 0 THEN 'restated'
            WHEN 1 THEN 'fell' ELSE if(a.position IS NULL, 'left', 'entered') END AS movement
    FROM old_places b FULL JOIN new_places a ON a.entry IS NOT DISTINCT FROM b.entry)
WHERE movement <> 'restated' OR figure_before <> figure_after
"""

_VIOLATION_COUNTS = f"""
SELECT match_id, check_name, count(*) AS faults FROM (
    SELECT match_id, 'innings_totals' AS check_name FROM ({validation_sql.CHECK_INNINGS_TOTALS})
    UNION ALL SELECT match_id, 'orphan_deliveries'
    FROM stored_deliveries ANTI JOIN stored_matches USING (match_id)
    UNION ALL SELECT match_id, 'unresolved_batters'
    FROM stored_deliveries ANTI JOIN stored_players ON batter_id = player_id
    UNION ALL SELECT match_id, 'unresolved_teams'
    FROM stored_matches ANTI JOIN team_policy ON team1 = franchise_id
    UNION ALL SELECT match_id, 'win_margins' FROM ({validation_sql.CHECK_WIN_MARGINS}))
GROUP BY ALL"""

REFRESH_CHECK_COUNTS = f"""
WITH {BASE_TABLE_CTES}, {_MERGED_CTES}
SELECT match_id, check_name, coalesce(b.faults, 0) AS faults_before,
    coalesce(a.faults, 0) AS faults_after,
    CASE WHEN a.faults IS NULL THEN 'mended' WHEN b.faults IS NULL THEN 'new'
        ELSE 'remaining' END AS status,
    match_id IN (SELECT match_id FROM accepted) AS has_file
FROM ({_VIOLATION_COUNTS}) b FULL JOIN ({_with_table_prefix("merged", _VIOLATION_COUNTS)}) a USING (match_id, check_name)
"""


def _rebuild_table_sql(name: str, prefix: str) -> str:
    return (
        _with_table_prefix(prefix, _STAT_TABLE_SQL[name])
        if name in STAT_TABLES
        else f"FROM {prefix}_{name}"
    )


_INITIAL_BUILD_CTES = ", ".join(
    f"built_{name} AS MATERIALIZED (FROM new_{name})" for name in BASE_TABLES
)
_DIFF_FROM_INITIAL_BUILD = " UNION ALL ".join(
    _table_diff_sql(
        name, _rebuild_table_sql(name, "built"), _rebuild_table_sql(name, "new")
    )
    for name in BASE_TABLES | STAT_TABLES
)

WITHDRAW_MATCHES = f"""
WITH {BASE_TABLE_CTES}, {_INITIAL_BUILD_CTES},
remaining_files AS MATERIALIZED (
    FROM match_files ANTI JOIN ({ingest_sql.DUPLICATE_MATCH_FILES})
    ON file_name = match_id || '.json' AND match_id <> keep_match_id)
FROM (WITH match_files AS (FROM remaining_files), {BASE_TABLE_CTES} {_DIFF_FROM_INITIAL_BUILD})
"""

REBUILD_LATE_SEASONS = f"""
WITH all_files AS (FROM match_files), earlier_files AS ({_EARLIER_FILES})
FROM (
    WITH match_files AS (FROM earlier_files), {BASE_TABLE_CTES}, {_INITIAL_BUILD_CTES}
    FROM (WITH match_files AS (FROM all_files), {BASE_TABLE_CTES} {_DIFF_FROM_INITIAL_BUILD}))
"""


def _table_manifest_sql(name: str) -> str:
    return f"""(
    WITH listed AS ({_rebuild_table_sql(name, "new")}), size AS (SELECT count(*) FROM listed)
    SELECT '{name}' AS table_name, list(column_name) AS column_names,
        list(CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
            ELSE lower(column_type) END) AS column_types,
        (FROM size) AS recorded_rows, (FROM size) AS queried_rows
    FROM (DESCRIBE FROM listed))"""


TABLE_MANIFEST = f"""
WITH {BASE_TABLE_CTES} {" UNION ALL ".join(map(_table_manifest_sql, BASE_TABLES | STAT_TABLES))}
"""

INNINGS_HEADLINES = f"""
SELECT match_id, innings_no, batting_team, total_runs, wickets, top_scorer, top_score, best_bowler,
    best_figures
FROM stored_innings LEFT JOIN (
    SELECT DISTINCT ON (match_id, innings_no) match_id, innings_no, player_id AS top_scorer,
        runs || if(is_out, '', '*') AS top_score
    FROM ({records_sql.BATTING_INNINGS}) ORDER BY runs DESC, balls, player_id
) USING (match_id, innings_no) LEFT JOIN (
    SELECT DISTINCT ON (match_id, innings_no) match_id, innings_no, player_id AS best_bowler,
        wickets || '/' || runs AS best_figures
    FROM ({records_sql.BOWLING_INNINGS}) ORDER BY wickets DESC, runs, player_id
) USING (match_id, innings_no)
WHERE NOT is_super_over
"""

AUDIT_ROW_COUNTS = f"""
WITH {BASE_TABLE_CTES}, {_MERGED_CTES}
SELECT table_name, b.row_count AS rows_before, a.row_count AS recorded_rows,
    a.row_count AS read_rows
FROM ({_sizes(STORED_TABLE_NAMES)}) b
JOIN ({_sizes({name: f"merged_{name}" for name in STORED_TABLE_NAMES})}) a USING (table_name)
"""


def _season_partitions_sql(name: str) -> str:
    bigint_columns = re.findall(r"(\w+) bigint", getattr(schemas, name.upper()))
    return f"""
    SELECT '{STORED_TABLE_NAMES[name]}' AS table_name, coalesce(m.season, '*') AS season,
        m.season IS NULL AS orphans, count(*) AS row_count, count(DISTINCT t.match_id) AS matches,
        {" + ".join(["0::BIGINT", *(total(f"t.{column}") for column in bigint_columns)])} AS bigint_sum
    FROM {STORED_TABLE_NAMES[name]} t LEFT JOIN stored_matches m USING (match_id) GROUP BY m.season"""


EXPORT_BY_SEASON = " UNION ALL ".join(map(_season_partitions_sql, MATCH_TABLES))

_AFFECTED_PARTITIONS = f"""
SELECT (coalesce(season, '*'), season IS NULL)
FROM ({_match_rows_sql({name: STORED_TABLE_NAMES[name] for name in MATCH_TABLES})})
SEMI JOIN accepted USING (match_id) LEFT JOIN stored_matches USING (match_id)"""

REFRESH_SEASON_EXPORT = f"""
WITH {BASE_TABLE_CTES}, {_MERGED_CTES},
touched AS ({_AFFECTED_PARTITIONS} UNION SELECT (season, false) FROM new_matches)
SELECT *, (season, orphans) IN (FROM touched) AS rewritten
FROM ({_with_table_prefix("merged", EXPORT_BY_SEASON)})
"""

LOOK_UP_TOP_SCORERS = f"""
WITH record_claims AS (SELECT display_name AS holder FROM ({records_sql.LB_MOST_RUNS}))
FROM ({ingest_sql.FIND_PLAYERS})
"""


def _restored_metric_sql(agg_expr: str, name: str) -> str:
    from_clause = f"FROM {STORED_TABLE_NAMES[name]} t WHERE t.match_id = m.match_id"
    return f"if(restored, (SELECT {agg_expr} {from_clause}), NULL)"


_INNINGS_JOIN_KEYS = "match_id, innings_no, is_super_over, batting_team, bowling_team"

# Rather than rebuilding the match files, this query flags matches whose stored rows could not
# have been produced by flattening one.
RESTORE_MATCH_FILES = f"""
WITH {BASE_TABLE_CTES},
impossible AS (
    SELECT match_id FROM stored_matches
    WHERE (team1_name, team1) NOT IN (SELECT (raw_name, franchise_id) FROM team_of)
        OR (team2_name, team2) NOT IN (SELECT (raw_name, franchise_id) FROM team_of)
        OR venue_id NOT IN (SELECT venue_id FROM venue_of)
        OR {ingest_sql.season_year("season")} IS NULL OR toss_winner NOT IN (team1, team2)
        OR winner NOT IN (team1, team2) OR eliminator_winner NOT IN (team1, team2)
    UNION SELECT match_id FROM stored_innings i JOIN stored_matches USING (match_id)
    QUALIFY innings_no <> row_number() OVER (PARTITION BY match_id ORDER BY innings_no)
        OR list_sort([batting_team, bowling_team]) <> list_sort([team1, team2])
        OR NOT (isfinite(target_overs) AND isfinite(powerplay_from) AND isfinite(powerplay_to))
    UNION SELECT match_id FROM stored_innings i
    WHERE [total_runs, legal_balls] <> (
            SELECT [{total("runs_total")}, {count_if_sql(records_sql.LEGAL)}] FROM stored_deliveries d
            WHERE d.match_id = i.match_id AND d.innings_no = i.innings_no)
        OR wickets <> (SELECT count(*) FROM stored_dismissals w
            WHERE w.match_id = i.match_id AND w.innings_no = i.innings_no)
    UNION SELECT match_id FROM stored_deliveries ANTI JOIN stored_innings USING ({_INNINGS_JOIN_KEYS})
    UNION SELECT match_id FROM stored_deliveries
    WINDOW balls AS (PARTITION BY match_id, innings_no ORDER BY delivery_seq)
    QUALIFY delivery_seq <> row_number() OVER balls OR (ball_in_over = 1 OR (
        ball_in_over = lag(ball_in_over) OVER balls + 1 AND over_no = lag(over_no) OVER balls
    )) IS NOT TRUE
    UNION SELECT match_id FROM stored_dismissals w
    LEFT JOIN stored_deliveries d USING ({_INNINGS_JOIN_KEYS}, delivery_seq, over_no)
    WHERE d.bowler_id IS NULL
        OR w.bowler_id IS DISTINCT FROM if(kind IN {ingest_sql.BOWLER_WICKET_KINDS}, d.bowler_id, NULL)
    UNION SELECT match_id FROM (SELECT *, fielding_team AS bowling_team FROM stored_fielding)
    ANTI JOIN stored_dismissals USING (match_id, innings_no, is_super_over, bowling_team, kind)
    UNION SELECT match_id FROM stored_appearances a JOIN stored_matches m USING (match_id)
    WHERE team NOT IN (team1, team2) OR a.season <> m.season)
SELECT *, {", ".join(f"{_restored_metric_sql('count(*)', name)} AS {name}" for name in _FACT_TABLES)},
    {_restored_metric_sql(total("runs_total"), "deliveries")} AS runs
FROM (SELECT match_id, match_id NOT IN (FROM impossible) AS restored FROM stored_matches) m
"""


def _correction_diff_sql(name: str) -> str:
    def match_count_sql(query: str) -> str:
        return f"(SELECT count(*) FROM ({query}) r WHERE r.match_id = c.match_id)"

    stored_sql = f"FROM {STORED_TABLE_NAMES[name]}"
    incoming_sql = _incoming_rows_sql(name)
    columns = _MATCH_TABLE_COLUMNS[name]
    join_keys = [
        column
        for column in ("match_id", "innings_no", "delivery_seq")
        if column in columns
    ]
    changed_columns_sql = ", ".join(
        f"if(bool_or(o.{c} IS DISTINCT FROM n.{c}), '{c}', NULL)" for c in columns
    )
    has_unique_key = name in ("matches", "innings", "deliveries")
    return f"""
    SELECT match_id, '{STORED_TABLE_NAMES[name]}' AS table_name, {match_count_sql(stored_sql)} AS stored_rows,
        {match_count_sql(incoming_sql)} AS file_rows, {match_count_sql(f"{stored_sql} EXCEPT ALL {incoming_sql}")} AS rows_removed,
        {match_count_sql(f"{incoming_sql} EXCEPT ALL {stored_sql}")} AS rows_added,
        coalesce(list_sort(list_distinct(names)), []) AS changed_columns
    FROM corrected c LEFT JOIN (
        SELECT match_id, [{changed_columns_sql}] AS names
        FROM ({stored_sql}) o JOIN ({incoming_sql}) n USING ({", ".join(join_keys)}) WHERE {has_unique_key} GROUP BY match_id
    ) USING (match_id)"""


_STORED_ROWS = _match_rows_sql(
    {name: STORED_TABLE_NAMES[name] for name in MATCH_TABLES}
)

DIFF_CORRECTED_MATCHES = f"""
WITH {BASE_TABLE_CTES},
corrected AS (SELECT match_id FROM accepted SEMI JOIN ({_STORED_ROWS}) USING (match_id))
{" UNION ALL ".join(map(_correction_diff_sql, MATCH_TABLES))}
"""

QUARANTINE_BROKEN_MATCHES = f"""
WITH faults(match_id, fault) AS (
    SELECT match_id, 'innings_totals' FROM ({validation_sql.CHECK_INNINGS_TOTALS})
    UNION SELECT match_id, 'orphan_deliveries' FROM ({validation_sql.CHECK_ORPHAN_DELIVERIES})
    UNION SELECT match_id, 'unresolved_batters'
    FROM stored_deliveries ANTI JOIN stored_players ON batter_id = player_id
    UNION SELECT match_id, 'unresolved_teams' FROM ({validation_sql.CHECK_TEAM_REFS}) WHERE side = 1
    UNION SELECT match_id, 'win_margins' FROM ({validation_sql.CHECK_WIN_MARGINS}))
SELECT match_id, if(listed IS NULL, 'released', 'quarantined') AS status,
    coalesce(listed, '') AS failed_checks, {count_if_sql("source = 'matches'")} AS match_rows,
    {", ".join(f"{count_if_sql(f'source = {table!r}')} AS {table}" for table in _FACT_TABLES)}
FROM ({_STORED_ROWS}) LEFT JOIN (
    SELECT match_id, string_agg(fault, ',' ORDER BY fault) AS listed FROM faults GROUP BY match_id
) USING (match_id)
GROUP BY match_id, listed
"""

_REMAPPED_TEAM_ID = "CASE old_id WHEN s.team1 THEN s.now1 WHEN s.team2 THEN s.now2 END"
_NEW_ID_EXPRESSIONS = {
    "team1": "s.now1",
    "team2": "s.now2",
    **dict.fromkeys(
        ["toss_winner", "winner", "eliminator_winner", "team"], _REMAPPED_TEAM_ID
    ),
    **dict.fromkeys(
        ["batting_team", "bowling_team", "fielding_team"], _REMAPPED_TEAM_ID
    ),
    **dict.fromkeys(
        ["player_of_match", "batter_id", "bowler_id", "non_striker_id"], "l.player_id"
    ),
    **dict.fromkeys(["player_out_id", "fielder_id", "player_id"], "l.player_id"),
}
_REMAPPED_ID_VALUES = " UNION ALL ".join(
    f"""SELECT '{STORED_TABLE_NAMES[name]}', '{column}', old_id, coalesce({_NEW_ID_EXPRESSIONS[column]}, old_id)
    FROM (SELECT match_id, {column} AS old_id FROM {STORED_TABLE_NAMES[name]})
    LEFT JOIN sides s USING (match_id) LEFT JOIN links l ON fallback_id = old_id"""
    for name, columns in _MATCH_TABLE_COLUMNS.items()
    for column in columns
    if column in _NEW_ID_EXPRESSIONS
)

RESTATE_IDENTITIES = f"""
WITH links AS (FROM ({LINK_FALLBACK_PLAYERS}) WHERE player_id IS NOT NULL),
sides AS (
    SELECT match_id, team1, team2,
        (SELECT if(count(*) = 1, min(franchise_id), NULL) FROM team_policy
         WHERE list_contains(name_variants, team1_name)) AS now1,
        (SELECT if(count(*) = 1, min(franchise_id), NULL) FROM team_policy
         WHERE list_contains(name_variants, team2_name)) AS now2
    FROM stored_matches),
cells(table_name, column_name, old_id, new_id) AS ({_REMAPPED_ID_VALUES})
SELECT *, count(*) AS rows_changed,
    (sum(count(*)) OVER (PARTITION BY table_name, column_name, new_id))::BIGINT AS rows_after
FROM cells GROUP BY table_name, column_name, old_id, new_id QUALIFY old_id <> new_id
UNION ALL SELECT 'stored_players', 'player_id', fallback_id, player_id, 1, 1 FROM links
"""
