"""DuckDB reference SQL for the cleaning queries."""

from pitchledger.queries import inputs_sql as sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 9)
_RECORD_COLUMNS = sql.RECORD_COLUMNS.split(", ")


def _folded(name: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({name})), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')"


def _unquote_field(name: str) -> str:
    unquoted = (
        f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name})"""
    )
    return f"nullif(nullif({unquoted}, ''), 'NA') AS {name}"


PARSED_LINES = rf"""
WITH cut AS (
    SELECT line_id, file_name, regexp_full_match(line, '{_RECORD_PATTERN}') AS well_formed,
        regexp_extract(line, '^{_RECORD_PATTERN}$', {_RECORD_COLUMNS}) AS f
    FROM result_lines
    WHERE line NOT IN ('', '{",".join(_RECORD_COLUMNS)}')),
texts AS (
    SELECT line_id, file_name, well_formed, {", ".join(map(_unquote_field, _RECORD_COLUMNS))} FROM cut),
judged AS (
    SELECT *, well_formed
        AND coalesce(regexp_full_match(home_score, '-?[0-9]+(\.[0-9]+)?'), true)
        AND coalesce(regexp_full_match(away_score, '-?[0-9]+(\.[0-9]+)?'), true)
        AND coalesce(lower(neutral) IN ('true', 'false'), true) AS accepted
    FROM texts)
SELECT line_id, file_name, accepted,
    if(accepted, date, NULL) AS date,
    if(accepted, home_team, NULL) AS home_team,
    if(accepted, away_team, NULL) AS away_team,
    if(accepted, TRY_CAST(home_score AS DOUBLE), NULL) AS home_score,
    if(accepted, TRY_CAST(away_score AS DOUBLE), NULL) AS away_score,
    if(accepted, tournament, NULL) AS tournament,
    if(accepted, city, NULL) AS city,
    if(accepted, country, NULL) AS country,
    if(accepted, lower(neutral) = 'true', NULL) AS neutral
FROM judged
"""

CLEAN_MATCHES = f"SELECT * FROM {sql.MATCHES}"

UPCOMING_FIXTURES = f"""
SELECT *, TRY_CAST(date AS DATE) AS formated_date, {sql.IS_NEUTRAL} AS is_neutral,
    {sql.tournament_weight("fixtures.tournament")} AS match_importance
FROM (
    SELECT min(row_id) AS row_id, date, home_team, away_team, tournament, city, country, neutral
    FROM raw_matches WHERE {sql.IS_FIXTURE} GROUP BY ALL) fixtures
"""

QUARANTINED_ROWS = f"""
SELECT row_id, date, home_team, away_team,
    CASE WHEN NOT {sql.VALID_DATE} THEN 'bad_date'
         WHEN NOT {sql.HAS_DISTINCT_TEAMS} THEN 'bad_teams'
         WHEN {sql.HOME_SCORE_MISSING} AND {sql.AWAY_SCORE_MISSING} THEN NULL
         WHEN {sql.HOME_SCORE_MISSING} OR {sql.AWAY_SCORE_MISSING} THEN 'one_score'
         WHEN NOT {sql.HAS_VALID_SCORES} THEN 'bad_score'
         WHEN row_id > min(row_id) OVER (PARTITION BY {sql.RECORD_COLUMNS}) THEN 'duplicate'
         WHEN home_score <> trunc(home_score) OR away_score <> trunc(away_score)
             THEN 'fractional_score'
    END AS reason
FROM raw_matches
QUALIFY reason IS NOT NULL
"""

TOURNAMENT_IMPORTANCE = f"""
SELECT tournament, count(entry_no) AS entry_count,
    coalesce(arg_max(weight, entry_no), 20) AS match_importance,
    count(DISTINCT weight) > 1 AS conflicting, count(row_id) AS match_count
FROM (FROM tournament_weights UNION ALL BY NAME SELECT row_id, tournament FROM {sql.MATCHES})
WHERE tournament IS NOT NULL
GROUP BY tournament
"""


def _column_profile(download: str, table: str, name: str) -> str:
    is_nan = f"isnan({name})" if name.endswith("_score") else "false"
    return f"""
SELECT '{download}' AS download, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count,
    count(*) FILTER ({is_nan}) AS nan_count,
    count(DISTINCT {name}) FILTER (NOT {is_nan}) AS distinct_count,
    count(*) FILTER (CAST({name} AS VARCHAR) <> trim(CAST({name} AS VARCHAR), ' ')) AS padded_count
FROM {table}
"""


DOWNLOAD_QUALITY = "UNION ALL".join(
    _column_profile(download, table, name)
    for download, table in (("earlier", "earlier_matches"), ("current", "raw_matches"))
    for name in _RECORD_COLUMNS
)

CONFLICTING_RESULTS = f"""
SELECT formated_date, team_a, team_b, count(*) AS report_count,
    count(DISTINCT (a_score, b_score)) AS score_count,
    count(DISTINCT sign(a_score - b_score)) AS outcome_count,
    count(DISTINCT home_team) = 2 AS sides_swapped, min(row_id) AS first_row_id
FROM {sql.pair_view(sql.MATCHES)}
GROUP BY ALL HAVING count(*) > 1
"""

RESOLVED_ALIASES = f"""
WITH RECURSIVE entries AS (
    SELECT alias_id, {_folded("former_name")} AS former, {_folded("new_name")} AS later
    FROM team_aliases),
links AS (
    SELECT former, arg_max(later, alias_id) AS later FROM entries
    WHERE former <> '' AND later <> '' AND former <> later GROUP BY former),
walks AS (
    SELECT former AS name_key, later AS reached, [former] AS passed FROM links
    UNION ALL
    SELECT name_key, later, list_append(passed, reached)
    FROM walks JOIN links ON former = reached WHERE NOT list_contains(passed, reached))
SELECT name_key,
    if(list_contains(passed, reached), list_min(passed[list_position(passed, reached):]), reached)
        AS current_key,
    if(list_contains(passed, reached), NULL, CAST(len(passed) AS INTEGER)) AS hops
FROM {sql.first_row_per_key("name_key", "walks", "len(passed) DESC")}
"""

NORMALIZED_TEAM_NAMES = f"""
WITH resolved AS ({RESOLVED_ALIASES})
SELECT row_id, home_team, away_team,
    coalesce(home.current_key, home_folded) AS home_key,
    coalesce(away.current_key, away_folded) AS away_key,
    home_key <> home_folded OR away_key <> away_folded AS renamed,
    home_key = away_key AS same_team
FROM (
    SELECT *, {_folded("home_team")} AS home_folded, {_folded("away_team")} AS away_folded
    FROM {sql.MATCHES})
LEFT JOIN resolved home ON home.name_key = home_folded
LEFT JOIN resolved away ON away.name_key = away_folded
"""

NORMALIZED_TOURNAMENTS = f"""
SELECT row_id, coalesce(w.tournament, {_folded("m.tournament")}) AS tournament_name,
    w.tournament IS NOT NULL AS listed, coalesce(weight, 20) AS importance,
    importance <> match_importance AS reweighted
FROM {sql.MATCHES} m
LEFT JOIN {sql.first_row_per_key(_folded("tournament"), "tournament_weights", "entry_no DESC")} w
    ON {_folded("w.tournament")} = {_folded("m.tournament")}
"""

FILLED_VENUES = f"""
WITH matches AS {sql.MATCHES},
evidence AS (
    SELECT city, country, count(*) AS seen FROM matches
    WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT m.*, coalesce(m.city, by_country.city) AS new_city,
        coalesce(m.country, by_city.country) AS new_country,
        coalesce(neutral, new_country <> home_team) AS new_neutral
    FROM matches m
    LEFT JOIN {sql.first_row_per_key("city", "evidence", "seen DESC, country")} by_city
        ON by_city.city = m.city
    LEFT JOIN {sql.first_row_per_key("country", "evidence", "seen DESC, city")} by_country
        ON by_country.country = m.country)
SELECT row_id, new_city AS city, new_country AS country, new_neutral AS neutral,
    CAST(filled.city IS DISTINCT FROM new_city AS INTEGER)
    + CAST(filled.country IS DISTINCT FROM new_country AS INTEGER)
    + CAST(filled.neutral IS DISTINCT FROM new_neutral AS INTEGER) AS filled_count
FROM filled
"""
