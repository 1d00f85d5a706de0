"""DuckDB SQL versions of the ingest queries. They parse the raw JSON without a declared schema."""

BOWLER_WICKET_KINDS = (
    "('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')"
)


def season_year(label: str) -> str:
    """Return a SQL expression for the end year of a season label."""
    return f"""CASE WHEN regexp_full_match({label}, '[0-9]{{4}}(/[0-9]{{2}}([0-9]{{2}})?)?') THEN
        if(length({label}) = 7, {label}[:2] || {label}[6:], {label}[-4:])::BIGINT END"""


def _player_id_sql(name: str) -> str:
    return f"coalesce(registry[{name}], 'x_' || replace(replace({name}, '.', ''), ' ', '_'))"


def _elements(table: str, extract_args: str, index_col: str, item_col: str) -> str:
    return f"""SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS {index_col},
        unnest(items) AS {item_col} FROM (SELECT *, json_extract({extract_args}) AS items FROM {table})"""


def _missing_fields_sql(json_col: str, type_pattern: str, *fields: str) -> str:
    return " OR ".join(
        f"coalesce(json_type({json_col}, '$.{field}'), '') NOT LIKE '{type_pattern}'"
        for field in fields
    )


def _has_non_string_sql(path: str) -> str:
    return f"len(list_filter(json_type(doc, '$.info.{path}[*]'), lambda t: t <> 'VARCHAR')) > 0"


def _franchise_id_sql(name: str) -> str:
    return f"[team1, team2][list_position(names, {name})]"


_SCREENING_CTES = f"""
files AS MATERIALIZED (
    SELECT *, if(file_name LIKE '%.json', file_name[:-6], NULL) AS match_id,
        TRY_CAST(body AS JSON) AS doc
    FROM match_files),
raw_innings AS MATERIALIZED (
    SELECT match_id, innings_no, inn
    FROM ({_elements("files", "doc, '$.innings[*]'", "innings_no", "inn")})),
raw_overs AS MATERIALIZED (
    SELECT * EXCLUDE (inn) FROM ({_elements("raw_innings", "inn, '$.overs[*]'", "nth", "ov")})),
raw_balls AS MATERIALIZED (
    SELECT match_id, innings_no, ball_in_over, ball, TRY_CAST(ov ->> 'over' AS BIGINT) AS over_no,
        row_number() OVER (PARTITION BY match_id, innings_no ORDER BY nth, ball_in_over)
            AS delivery_seq
    FROM ({_elements("raw_overs", "ov, '$.deliveries[*]'", "ball_in_over", "ball")})),
raw_wickets AS ({_elements("raw_balls", "ball, '$.wickets[*]'", "nth", "wicket")}),
faulty AS (
    SELECT match_id FROM files
    WHERE {_missing_fields_sql("doc", "ARRAY", "innings", "info.teams")}
        OR {_missing_fields_sql("doc", "VARCHAR", "info.venue")}
        OR json_array_length(doc, '$.info.teams') <> 2
        OR {_has_non_string_sql("teams")}
        OR {_has_non_string_sql("player_of_match")}
        OR {_has_non_string_sql("players.*")}
        OR (doc ->> '$.info.dates') = '[]'
        OR {season_year("(doc ->> '$.info.season')")} IS NULL
    UNION SELECT match_id FROM raw_innings WHERE {_missing_fields_sql("inn", "VARCHAR", "team")}
    UNION SELECT match_id FROM raw_overs
    WHERE {_missing_fields_sql("ov", "%BIGINT", "over")} OR {_missing_fields_sql("ov", "ARRAY", "deliveries")}
    UNION SELECT match_id FROM raw_balls
    WHERE {_missing_fields_sql("ball", "VARCHAR", "batter", "bowler", "non_striker")}
        OR {_missing_fields_sql("ball", "%BIGINT", "runs.batter", "runs.extras", "runs.total")}
    UNION SELECT match_id FROM raw_wickets WHERE {_missing_fields_sql("wicket", "VARCHAR", "kind")}),
readable AS MATERIALIZED (
    SELECT match_id, modified_at, body, (doc -> 'info') AS info,
        from_json(info -> 'teams', '["VARCHAR"]') AS names,
        from_json(info -> '$.registry.people', '"MAP(VARCHAR, VARCHAR)"') AS registry,
        info ->> 'venue' AS venue, info ->> 'season' AS season,
        {season_year("season")} AS season_year,
        coalesce(info ->> '$.dates[0]', '0000-00-00') AS match_date
    FROM files ANTI JOIN faulty USING (match_id)
    WHERE match_id IS NOT NULL AND json_type(doc) = 'OBJECT'),
squads AS (
    SELECT match_id, squad.key AS team_name, squad.value AS people
    FROM (
        SELECT match_id,
            unnest(map_entries(from_json(info -> 'players', '"MAP(VARCHAR, VARCHAR[])"'))) AS squad
        FROM readable)
    WHERE people IS NOT NULL),
team_of AS (
    SELECT * FROM (SELECT unnest(list_distinct(name_variants)) AS raw_name, * FROM team_policy)
    QUALIFY count(*) OVER (PARTITION BY raw_name) = 1),
venue_of AS (
    SELECT * FROM (SELECT unnest(list_distinct(name_variants)) AS raw_name, * FROM venue_policy)
    QUALIFY count(*) OVER (PARTITION BY raw_name) = 1),
with_strangers AS (
    SELECT match_id
    FROM (SELECT match_id, team_name FROM squads
          UNION SELECT match_id, inn ->> 'team' FROM raw_innings)
    JOIN readable USING (match_id)
    WHERE NOT list_contains(names, team_name)),
judged AS MATERIALIZED (
    SELECT r.*, a.franchise_id AS team1, b.franchise_id AS team2, venue_id, venue_name, city,
        CASE WHEN match_id IN (FROM with_strangers) THEN 'foreign_team'
             WHEN a.raw_name IS NULL OR b.raw_name IS NULL THEN 'unknown_team'
             WHEN venue_id IS NULL THEN 'unknown_venue' ELSE 'accepted' END AS status
    FROM readable r
    LEFT JOIN team_of a ON a.raw_name = names[1]
    LEFT JOIN team_of b ON b.raw_name = names[2]
    LEFT JOIN venue_of v ON v.raw_name = venue),
accepted AS (FROM judged WHERE status = 'accepted')
"""

_EXTRAS_COLUMNS = ", ".join(
    f"coalesce((ball ->> '$.extras.{kind}')::BIGINT, 0) AS extra_{kind}"
    for kind in ("wides", "noballs", "byes", "legbyes", "penalty")
)

# Common table expressions for the ten base tables, named ``new_<table>``.
BASE_TABLE_CTES = f"""{_SCREENING_CTES},
new_matches AS (
    SELECT match_id, season, season_year, match_date, venue_id, city, team1, team2,
        names[1] AS team1_name, names[2] AS team2_name,
        {_franchise_id_sql("info ->> '$.toss.winner'")} AS toss_winner,
        info ->> '$.toss.decision' AS toss_decision,
        {_franchise_id_sql("info ->> '$.outcome.winner'")} AS winner,
        info ->> '$.outcome.winner' AS winner_name,
        info ->> '$.outcome.result' AS result_type,
        info ->> '$.outcome.method' AS result_method,
        (info ->> '$.outcome.eliminator') IS NOT NULL AS is_eliminator,
        {_franchise_id_sql("info ->> '$.outcome.eliminator'")} AS eliminator_winner,
        (info ->> '$.outcome.by.runs')::BIGINT AS win_by_runs,
        (info ->> '$.outcome.by.wickets')::BIGINT AS win_by_wickets,
        {_player_id_sql("(info ->> '$.player_of_match[0]')")} AS player_of_match,
        info ->> '$.event.name' AS event_name,
        (info ->> '$.event.match_number')::BIGINT AS match_number,
        info ->> '$.event.stage' AS stage, info ->> 'gender' AS gender
    FROM accepted),
picks AS (
    SELECT match_id, unnest(people) AS name, {_franchise_id_sql("team_name")} AS team, season, season_year,
        registry
    FROM squads JOIN accepted USING (match_id)),
new_appearances AS (
    SELECT match_id, {_player_id_sql("name")} AS player_id, team, season, season_year FROM picks),
turns AS MATERIALIZED (
    SELECT match_id, innings_no, (inn ->> 'super_over') IS NOT NULL AS is_super_over,
        inn ->> 'team' AS batting_team_name, {_franchise_id_sql("batting_team_name")} AS batting_team,
        [team2, team1][list_position(names, batting_team_name)] AS bowling_team, registry,
        (inn -> 'target') AS target, json_extract(inn, '$.powerplays[*]') AS powerplays
    FROM raw_innings JOIN accepted USING (match_id)),
played AS MATERIALIZED (FROM raw_balls JOIN turns USING (match_id, innings_no)),
new_deliveries AS MATERIALIZED (
    SELECT match_id, innings_no, is_super_over, batting_team, bowling_team, delivery_seq, over_no,
        ball_in_over,
        {_player_id_sql("(ball ->> 'batter')")} AS batter_id,
        {_player_id_sql("(ball ->> 'bowler')")} AS bowler_id,
        {_player_id_sql("(ball ->> 'non_striker')")} AS non_striker_id,
        (ball ->> '$.runs.batter')::BIGINT AS runs_batter,
        (ball ->> '$.runs.extras')::BIGINT AS runs_extras,
        (ball ->> '$.runs.total')::BIGINT AS runs_total, {_EXTRAS_COLUMNS},
        extra_wides > 0 AS is_wide, extra_noballs > 0 AS is_noball,
        NOT (is_wide OR is_noball) AS is_legal_ball, (NOT is_wide)::BIGINT AS balls_faced,
        runs_batter + extra_wides + extra_noballs AS bowler_runs,
        runs_batter = 4 AS is_four, runs_batter = 6 AS is_six,
        coalesce(json_array_length(ball, '$.wickets'), 0) > 0 AS is_wicket,
        ball ->> '$.wickets[0].kind' AS wicket_kind,
        (wicket_kind IN {BOWLER_WICKET_KINDS}) IS TRUE AS is_bowler_wicket
    FROM played),
falls AS (
    SELECT *, wicket ->> 'kind' AS kind, nullif(wicket ->> 'player_out', '') AS player_out
    FROM raw_wickets JOIN turns USING (match_id, innings_no)),
new_dismissals AS (
    SELECT match_id, innings_no, is_super_over, over_no, delivery_seq,
        {_player_id_sql("player_out")} AS player_out_id, kind,
        if(kind IN {BOWLER_WICKET_KINDS}, {_player_id_sql("(ball ->> 'bowler')")}, NULL) AS bowler_id,
        kind IN {BOWLER_WICKET_KINDS} AS bowler_credited, batting_team, bowling_team
    FROM falls),
fielders AS (
    FROM (SELECT *, unnest(wicket ->> '$.fielders[*].name') AS name FROM falls) WHERE name <> ''),
new_fielding_events AS (
    SELECT match_id, innings_no, is_super_over, {_player_id_sql("name")} AS fielder_id,
        bowling_team AS fielding_team, kind, kind IN ('caught', 'caught and bowled') AS is_catch,
        kind = 'stumped' AS is_stumping, kind = 'run out' AS is_runout
    FROM fielders),
new_innings AS (
    SELECT match_id, innings_no, is_super_over, batting_team, bowling_team, batting_team_name,
        coalesce(runs, 0)::BIGINT AS total_runs, coalesce(entries, 0) AS wickets,
        coalesce(legal, 0)::BIGINT AS legal_balls,
        (target ->> 'runs')::BIGINT AS target_runs, (target ->> 'overs')::DOUBLE AS target_overs,
        (powerplay ->> 'from')::DOUBLE AS powerplay_from,
        (powerplay ->> 'to')::DOUBLE AS powerplay_to
    FROM (
        SELECT *, (list_filter(powerplays, lambda p: (p ->> 'type') = 'mandatory') || powerplays)[1]
            AS powerplay
        FROM turns)
    LEFT JOIN (
        SELECT match_id, innings_no, sum(runs_total) AS runs, count_if(is_legal_ball) AS legal
        FROM new_deliveries GROUP BY ALL) USING (match_id, innings_no)
    LEFT JOIN (SELECT match_id, innings_no, count(*) AS entries FROM falls GROUP BY ALL)
        USING (match_id, innings_no)),
mentions AS (
    SELECT match_id, match_date, name, {_player_id_sql("name")} AS player_id,
        registry[name] IS NULL AS is_fallback
    FROM (
        SELECT match_id, name FROM picks
        UNION ALL SELECT match_id, info ->> '$.player_of_match[0]' FROM accepted
        UNION ALL SELECT match_id, unnest(ball ->> ['batter', 'bowler', 'non_striker']) FROM played
        UNION ALL SELECT match_id, player_out FROM falls
        UNION ALL SELECT match_id, name FROM fielders)
    JOIN accepted USING (match_id)
    WHERE name IS NOT NULL),
spellings AS (
    SELECT player_id, name, count(*) AS mentions, min(match_id) AS first_match,
        max(match_date) AS last_seen
    FROM mentions GROUP BY ALL),
new_players AS (
    SELECT player_id, ranked[1] AS display_name, list_sort(ranked[2:]) AS aliases, last_seen
    FROM (
        SELECT player_id, max(last_seen) AS last_seen,
            list(name ORDER BY mentions DESC, length(name) DESC, first_match, name) AS ranked
        FROM spellings GROUP BY ALL)),
new_teams AS (
    SELECT franchise_id, franchise_name, name_variants, min(season_year) AS first_season,
        max(season_year) AS last_season
    FROM team_policy LEFT JOIN accepted ON franchise_id IN (team1, team2) GROUP BY ALL),
new_venues AS (SELECT DISTINCT venue_id, venue_name, city FROM accepted),
new_seasons AS (SELECT season, season_year, count(*) AS num_matches FROM accepted GROUP BY ALL)
"""

_WITH_CLAUSE = f"WITH {BASE_TABLE_CTES}"

SCREEN_MATCH_FILES = f"""{_WITH_CLAUSE}
SELECT file_name, match_id,
    CASE WHEN match_id IS NULL THEN 'ignored'
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         ELSE coalesce(status, 'bad_field') END AS status
FROM files LEFT JOIN judged USING (match_id)
"""

READ_MATCH_FILES = f"""{_WITH_CLAUSE}
SELECT match_id, season, from_json(info -> 'dates', '["VARCHAR"]') AS dates, names AS teams, venue,
    coalesce(list_count(map_values(registry)), 0) AS registry_size,
    (SELECT coalesce(sum(len(people)), 0) FROM squads s WHERE s.match_id = r.match_id)::BIGINT
        AS squad_entries,
    (SELECT count(*) FROM raw_innings i WHERE i.match_id = r.match_id) AS innings,
    (SELECT count(*) FROM raw_balls b WHERE b.match_id = r.match_id) AS deliveries
FROM readable r
"""

UNKNOWN_IDENTITIES = f"""{_WITH_CLAUSE}
SELECT entity, raw_name, count(*) AS n, min(match_id) AS first_match
FROM (
    SELECT 'team' AS entity, * FROM (SELECT match_id, unnest(names) AS raw_name FROM readable)
    ANTI JOIN team_of USING (raw_name)
    UNION SELECT 'venue', match_id, venue FROM readable ANTI JOIN venue_of ON raw_name = venue)
GROUP BY ALL
"""

RESOLVE_TEAMS = f"""{_WITH_CLAUSE}
SELECT match_id, side, raw_name, franchise_id, franchise_name
FROM (SELECT match_id, unnest([1, 2])::BIGINT AS side, unnest(names) AS raw_name FROM readable)
LEFT JOIN team_of USING (raw_name)
"""

RESOLVE_VENUES = f"""{_WITH_CLAUSE}
SELECT match_id, venue AS raw_name, venue_id, venue_name, city
FROM readable LEFT JOIN venue_of v ON v.raw_name = venue
"""

RESOLVE_PLAYERS = f"""{_WITH_CLAUSE}
SELECT match_id, name, player_id, is_fallback, count(*) AS mentions FROM mentions GROUP BY ALL
"""

DUPLICATE_MATCH_FILES = f"""{_WITH_CLAUSE}
SELECT match_id, first(match_id) OVER same_match AS keep_match_id,
    count(*) OVER same_match AS copies, body = first(body) OVER same_match AS same_body
FROM accepted
WHERE (info ->> '$.dates[0]') IS NOT NULL
WINDOW same_match AS (
    PARTITION BY match_date, venue_id, list_sort([team1, team2]), info ->> '$.event.name',
        info ->> '$.event.match_number'
    ORDER BY modified_at, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY copies >= 2
"""

PLAYER_SPELLINGS = f"{_WITH_CLAUSE} FROM spellings"
INGEST_MATCHES = f"{_WITH_CLAUSE} FROM new_matches"
INGEST_APPEARANCES = f"{_WITH_CLAUSE} FROM new_appearances"
INGEST_INNINGS = f"{_WITH_CLAUSE} FROM new_innings"
INGEST_DELIVERIES = f"{_WITH_CLAUSE} FROM new_deliveries"
INGEST_DISMISSALS = f"{_WITH_CLAUSE} FROM new_dismissals"
INGEST_FIELDING_EVENTS = f"{_WITH_CLAUSE} FROM new_fielding_events"
INGEST_PLAYERS = f"{_WITH_CLAUSE} FROM new_players"
INGEST_TEAMS = f"{_WITH_CLAUSE} FROM new_teams"
INGEST_VENUES = f"{_WITH_CLAUSE} FROM new_venues"
INGEST_SEASONS = f"{_WITH_CLAUSE} FROM new_seasons"

_STORED_SPELLINGS = """(
    SELECT player_id, display_name, unnest(list_append(aliases, display_name)) AS name
    FROM stored_players)"""

LINK_FALLBACK_PLAYERS = f"""
SELECT f.player_id AS fallback_id, f.display_name, count(DISTINCT s.player_id) AS candidates,
    if(candidates = 1, min(s.player_id), NULL) AS player_id
FROM stored_players f
LEFT JOIN {_STORED_SPELLINGS} s ON NOT starts_with(s.player_id, 'x_')
    AND f.player_id = 'x_' || replace(replace(s.name, '.', ''), ' ', '_')
WHERE starts_with(f.player_id, 'x_')
GROUP BY f.player_id, f.display_name
"""

FIND_PLAYERS = f"""
SELECT name, player_id, display_name,
    if(name = display_name, 'display_name', 'alias') AS matched_as,
    count(*) OVER (PARTITION BY name) AS players_found
FROM (SELECT DISTINCT * FROM {_STORED_SPELLINGS})
WHERE name IN (SELECT holder FROM record_claims)
"""

# Regex matching every JSON path in the declared match document schema.
_DECLARED_PATHS_PATTERN = r"""
    \$ (\.info (\.( venue | season | gender | (teams|dates|player_of_match) (\[\])?
        | registry (\.people (\.\*)?)? | players (\.\* (\[\])?)? | toss (\.(winner|decision))?
        | outcome (\.(winner | result | method | eliminator | by (\.(runs|wickets))?))?
        | event (\.(name|match_number|stage))? ))?
    | \.innings (\[\] (\.( team | super_over | target (\.(runs|overs))?
        | powerplays (\[\] (\.(from|to|type))?)?
        | overs (\[\] (\.( over | deliveries (\[\] (\.( batter | bowler | non_striker
            | runs (\.(batter|extras|total))? | extras (\.(wides|noballs|byes|legbyes|penalty))?
            | wickets (\[\] (\.(kind | player_out | fielders (\[\] (\.name)?)?))?)?
        ))?)? ))?)? ))?)? )"""

PROFILE_MATCH_FIELDS = f"""
WITH RECURSIVE nodes AS (
    SELECT file_name, modified_at, {{'path': '$', 'value': TRY_CAST(body AS JSON)}} AS node
    FROM match_files WHERE file_name LIKE '%.json' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT file_name, modified_at, unnest(CASE json_type(node.value)
        WHEN 'ARRAY' THEN list_transform(from_json(node.value, '["JSON"]'),
            lambda v: {{'path': node.path || '[]', 'value': v}})
        WHEN 'OBJECT' THEN list_transform(
            map_entries(from_json(node.value, '"MAP(VARCHAR, JSON)"')),
            lambda e: {{'path': node.path || '.'
                || if(node.path IN ('$.info.players', '$.info.registry.people'), '*', e.key),
                'value': e.value}}) END)
    FROM nodes)
SELECT node.path AS path,
    CASE coalesce(json_type(node.value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT file_name) AS files, min(modified_at) AS first_seen,
    max(modified_at) AS last_seen, min(file_name) AS example_file,
    regexp_full_match(node.path, '{"".join(_DECLARED_PATHS_PATTERN.split())}') AS declared
FROM nodes WHERE node.path <> '$' GROUP BY ALL
"""
