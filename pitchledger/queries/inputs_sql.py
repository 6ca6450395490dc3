"""Shared DuckDB SQL fragments: record validation rules and cleaned input tables."""

RECORD_COLUMNS = "date, home_team, away_team, home_score, away_score, tournament, city, country, neutral"
DETAIL_COLUMNS = (
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
)

VALID_DATE = """coalesce(
    regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND date NOT LIKE '0000%' AND TRY_CAST(date AS DATE) IS NOT NULL, false)"""
HAS_DISTINCT_TEAMS = "coalesce(home_team <> away_team, false)"
HOME_SCORE_MISSING = "coalesce(isnan(home_score), true)"
AWAY_SCORE_MISSING = "coalesce(isnan(away_score), true)"
# Parquet statistics exclude NaN, and DuckDB skips a range check that they appear to guarantee.
HAS_VALID_SCORES = """coalesce(
    isfinite(home_score + away_score) AND abs(home_score) < 1e9 AND abs(away_score) < 1e9, false)"""
IS_RESULT = f"({VALID_DATE} AND {HAS_DISTINCT_TEAMS} AND {HAS_VALID_SCORES})"
IS_FIXTURE = f"({VALID_DATE} AND {HAS_DISTINCT_TEAMS} AND {HOME_SCORE_MISSING} AND {AWAY_SCORE_MISSING})"

IS_NEUTRAL = "CASE WHEN neutral THEN 1 ELSE 0 END"


def tournament_weight(tournament: str) -> str:
    """Return SQL that looks up a tournament's latest weight, falling back to the default."""
    return f"""coalesce((
        SELECT arg_max(weight, entry_no) FROM tournament_weights listed
        WHERE listed.tournament = {tournament}), 20)"""


def with_derived_columns(results_query: str) -> str:
    """Wrap a match results query to truncate scores to integers and add the derived columns."""
    return f"""(
    SELECT *, TRY_CAST(date AS DATE) AS formated_date,
        CASE sign(home_score - away_score) WHEN 1 THEN 1 WHEN 0 THEN 0 ELSE 2 END AS match_result,
        home_score + away_score AS total_goals,
        {IS_NEUTRAL} AS is_neutral,
        {tournament_weight("cut.tournament")} AS match_importance
    FROM (
        SELECT * REPLACE (TRY_CAST(trunc(home_score) AS INTEGER) AS home_score,
                          TRY_CAST(trunc(away_score) AS INTEGER) AS away_score)
        FROM ({results_query})) cut)"""


def cleaned(table_name: str) -> str:
    """Return SQL for the valid, deduplicated match results in a raw table."""
    return with_derived_columns(
        f"SELECT min(row_id) AS row_id, {RECORD_COLUMNS} FROM {table_name} WHERE {IS_RESULT} GROUP BY ALL"
    )


def first_row_per_key(key: str, relation: str, order_by: str = "row_id DESC") -> str:
    """Return SQL that selects the first row per key in the given order."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def rounded_quotient(total: str, count: str) -> str:
    """Return SQL that rounds an exact quotient to two decimals, with ties away from zero."""
    hundredths = (
        f"sign({total}) * ((200 * abs({total}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"CAST({hundredths} AS DOUBLE) / 100"


def round_half_even(value: str) -> str:
    """Return SQL that rounds a double to two decimals based on its exact binary value."""
    return f"CAST(printf('%.2f', {value}) AS DOUBLE)"


MATCHES = cleaned("raw_matches")
EARLIER_MATCHES = cleaned("earlier_matches")
FEED_RESULTS = with_derived_columns(
    f"SELECT DISTINCT * FROM match_feed WHERE {IS_RESULT}"
)


def team_timeline(matches: str) -> str:
    """Return SQL that unpivots each match into a home row and an away row."""
    return f"""(
    SELECT *, CAST(goals > goal_conced AS INTEGER) AS win
    FROM (
        SELECT *, unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS team,
            unnest([home_score, away_score]) AS goals,
            unnest([away_score, home_score]) AS goal_conced
        FROM {matches}))"""


def pair_view(matches: str) -> str:
    """Return SQL that adds each match's teams and scores in canonical order, by team name."""
    return f"""(
    SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
        if(home_team < away_team, home_score, away_score) AS a_score,
        if(home_team < away_team, away_score, home_score) AS b_score
    FROM {matches})"""
