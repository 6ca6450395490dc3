"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from pitchledger.queries import inputs_sql as sql
from pitchledger.queries.cleaning_sql import PARSED_LINES
from pitchledger.queries.forecasts_sql import LATEST_VALID_FORECASTS

_KEY = "date, home_team, away_team"
_LATEST_FIRST = "sent_at DESC, message_id DESC"
_SENT_IN_UTC = "make_timestamp(epoch_us(sent_at))"
_LATEST_REPORTS = sql.first_row_per_key(
    _KEY,
    f"(FROM {sql.MATCHES} UNION ALL BY NAME FROM {sql.FEED_RESULTS})",
    f"{_LATEST_FIRST}, row_id DESC",
)

LIVE_MATCH_TABLE = f"SELECT * EXCLUDE (row_id, sent_at) FROM {_LATEST_REPORTS}"

QUARANTINED_MESSAGES = f"""
SELECT DISTINCT * REPLACE ({_SENT_IN_UTC} AS sent_at),
    CASE WHEN NOT {sql.VALID_DATE} THEN 'bad_date'
         WHEN NOT {sql.HAS_DISTINCT_TEAMS} THEN 'bad_teams'
         WHEN {sql.HOME_SCORE_MISSING} OR {sql.AWAY_SCORE_MISSING} THEN 'one_score'
         ELSE 'bad_score'
    END AS reason
FROM match_feed
WHERE NOT {sql.IS_RESULT} AND NOT {sql.IS_FIXTURE}
"""

INGESTED_MATCHES = "SELECT * FROM " + sql.with_derived_columns(
    f"SELECT DISTINCT {sql.RECORD_COLUMNS} FROM ({PARSED_LINES}) WHERE {sql.IS_RESULT}"
)

LIVE_FORM = f"""
SELECT team, CAST(count(*) AS INTEGER) AS played, max(formated_date) AS last_date,
    {sql.rounded_quotient("sum(win)", "count(*)")} AS win_rate,
    {sql.rounded_quotient("sum(goals)", "count(*)")} AS avg_goals,
    {sql.rounded_quotient("sum(goal_conced)", "count(*)")} AS avg_conceded
FROM (
    FROM {sql.team_timeline(_LATEST_REPORTS)}
    QUALIFY row_number() OVER (
        PARTITION BY team ORDER BY formated_date DESC, home_team DESC, away_team DESC) <= 6)
GROUP BY team
"""

LIVE_HEAD_TO_HEAD = f"""
SELECT team_a, team_b, count(*) AS meeting_count,
    count(*) FILTER (a_score > b_score) AS a_wins,
    count(*) FILTER (a_score = b_score) AS draws,
    count(*) FILTER (a_score < b_score) AS b_wins,
    CAST(sum(total_goals) AS BIGINT) AS goal_sum
FROM {sql.pair_view(_LATEST_REPORTS)}
GROUP BY ALL
"""

OPEN_FIXTURES = f"""
SELECT TRY_CAST(date AS DATE) AS formated_date, home_team, away_team,
    min({_SENT_IN_UTC}) OVER (PARTITION BY {_KEY}) AS first_announced,
    count(*) OVER (PARTITION BY {_KEY}) AS announcement_count, tournament, city, country, neutral
FROM (SELECT DISTINCT * FROM match_feed WHERE {sql.IS_FIXTURE})
ANTI JOIN (FROM match_feed WHERE {sql.IS_RESULT}) USING ({_KEY})
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_LATEST_FIRST}) = 1
"""

MONTHLY_FORECAST_ACCURACY = f"""
SELECT model_name, CAST(date_trunc('month', match_date) AS DATE) AS match_month,
    count(*) AS match_count, count(*) FILTER (predicted = match_result) AS correct_count,
    correct_count / match_count AS accuracy
FROM {LATEST_VALID_FORECASTS} f
JOIN {sql.first_row_per_key(_KEY, sql.FEED_RESULTS, _LATEST_FIRST)} m
    ON formated_date = match_date AND m.home_team = f.home_team AND m.away_team = f.away_team
WHERE match_result <> 0
GROUP BY model_name, match_month
"""

DAILY_FEED_COUNTS = f"""
SELECT sent_day, count(*) AS delivery_count, count(DISTINCT message_id) AS message_count,
    count(DISTINCT message_id) FILTER (is_result) AS result_count,
    count(DISTINCT message_id) FILTER (is_fixture) AS announcement_count,
    count(DISTINCT message_id) FILTER (NOT is_result AND NOT is_fixture) AS rejected_count,
    count(DISTINCT message_id) FILTER (is_result AND sent_day - TRY_CAST(date AS DATE) > 2)
        AS late_result_count
FROM (
    SELECT *, CAST({_SENT_IN_UTC} AS DATE) AS sent_day,
        {sql.IS_RESULT} AS is_result, {sql.IS_FIXTURE} AS is_fixture
    FROM match_feed)
GROUP BY sent_day
"""
