"""DuckDB reference SQL for the feature queries that do not depend on ratings."""

from pitchledger.queries import inputs_sql as sql

_TIMELINE = sql.team_timeline(sql.MATCHES)
_ORDER_BY = "ORDER BY formated_date, row_id"


def _form_mean_sql(column: str, default_column: str) -> str:
    mean = sql.rounded_quotient(f"sum({column}) OVER six", "count(*) OVER six")
    return f"coalesce({mean}, (SELECT {default_column} FROM baselines))"


def _rolling_means_sql(window_size: int) -> str:
    window = f"(PARTITION BY team {_ORDER_BY} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"""
    avg(win) OVER {window} AS win_rate_last{window_size},
    avg(goals) OVER {window} AS goals_last{window_size},
    avg(goal_conced) OVER {window} AS conceded_last{window_size}"""


GLOBAL_BASELINES = f"""
SELECT *,
    {sql.round_half_even("decisive_count / nullif(match_count, 0)")} AS default_win_rate,
    {sql.round_half_even("goal_sum / nullif(match_count, 0)")} AS default_goals,
    {sql.rounded_quotient("goal_sum", "(2 * match_count)")} AS default_conceded
FROM (
    SELECT count(*) AS match_count, count(*) FILTER (match_result <> 0) AS decisive_count,
        CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS goal_sum,
        CAST(coalesce(sum(home_score), 0) AS BIGINT) AS home_goal_sum,
        CAST(coalesce(sum(away_score), 0) AS BIGINT) AS away_goal_sum
    FROM {sql.MATCHES})
"""

BASELINES_TO_DATE = f"""
SELECT DISTINCT formated_date, count(*) OVER earlier AS earlier_count,
    avg(CAST(match_result <> 0 AS INTEGER)) OVER earlier AS default_win_rate,
    avg(total_goals) OVER earlier AS default_goals,
    avg(total_goals) OVER earlier / 2 AS default_conceded
FROM {sql.MATCHES}
WINDOW earlier AS (
    ORDER BY formated_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

TEAM_HISTORY = f"SELECT row_id, side, formated_date, team, win, goals, goal_conced FROM {_TIMELINE}"

TEAM_FORM = f"""
WITH baselines AS ({GLOBAL_BASELINES})
SELECT row_id, side, formated_date, team,
    {_form_mean_sql("win", "default_win_rate")} AS win_rate_5,
    {_form_mean_sql("goals", "default_goals")} AS avg_goalsrate_5,
    {_form_mean_sql("goal_conced", "default_conceded")} AS avg_goals_conced_last_5
FROM {_TIMELINE}
WINDOW six AS (PARTITION BY team {_ORDER_BY} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

MULTI_WINDOW_FORM = f"""
SELECT row_id, side, team, {_rolling_means_sql(3)}, {_rolling_means_sql(5)}, {_rolling_means_sql(10)}
FROM {_TIMELINE}
"""

VENUE_FORM = f"""
SELECT row_id, side, team, venue, CAST(count(*) OVER six AS INTEGER) AS played,
    avg(win) OVER six AS win_rate, avg(goals) OVER six AS avg_goals,
    avg(goal_conced) OVER six AS avg_conceded
FROM (SELECT *, if(neutral, 'neutral', side) AS venue FROM {_TIMELINE})
WINDOW six AS (PARTITION BY team, venue {_ORDER_BY} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

TEAM_RECORD_TO_DATE = f"""
SELECT row_id, side, team, count(*) OVER earlier AS played, avg(win) OVER earlier AS win_rate,
    sum(win * match_importance) OVER earlier / nullif(sum(match_importance) OVER earlier, 0)
        AS weighted_win_rate,
    count(*) OVER past_year AS played_365, avg(win) OVER past_year AS win_rate_365,
    CAST(formated_date - max(formated_date) OVER earlier AS INTEGER) AS rest_days
FROM {_TIMELINE}
WINDOW earlier AS (PARTITION BY team ORDER BY formated_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    past_year AS (PARTITION BY team ORDER BY formated_date
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

HEAD_TO_HEAD = f"""
WITH matches AS {sql.pair_view(sql.MATCHES)},
met AS (
    SELECT m.row_id, count(past.row_id) AS meeting_count, sum(past.total_goals) AS goals,
        count(*) FILTER (past.match_result = if(past.home_team = m.home_team, 1, 2)) AS wins
    FROM matches m
    LEFT JOIN matches past
        ON past.team_a = m.team_a AND past.team_b = m.team_b
        AND past.formated_date < m.formated_date
    GROUP BY m.row_id)
SELECT row_id, meeting_count,
    coalesce({sql.rounded_quotient("wins", "meeting_count")}, 0) AS h2h_win_ratio_home,
    coalesce({sql.rounded_quotient("goals", "meeting_count")}, 0) AS h2h_avg_goals
FROM met
"""

MATCH_SEQUENCE = f"""
SELECT row_id, formated_date, row_number() OVER ({_ORDER_BY}) AS inc_id FROM {sql.MATCHES}
"""

RIVALRY_RECORDS = f"""
SELECT team_a, team_b, count(*) AS meeting_count,
    count(*) FILTER (a_score > b_score) AS a_wins,
    count(*) FILTER (a_score = b_score) AS draws,
    count(*) FILTER (a_score < b_score) AS b_wins,
    CAST(sum(a_score) AS BIGINT) AS a_goals, CAST(sum(b_score) AS BIGINT) AS b_goals,
    min(formated_date) AS first_date, max(formated_date) AS last_date,
    last(CASE match_result WHEN 1 THEN home_team WHEN 2 THEN away_team END {_ORDER_BY})
        AS last_winner
FROM {sql.pair_view(sql.MATCHES)}
GROUP BY ALL
"""

VENUE_OUTCOME_RATES = f"""
SELECT CAST(year(formated_date) // 10 * 10 AS INTEGER) AS decade, is_neutral, match_importance,
    count(*) AS match_count,
    count(*) FILTER (match_result = 1) / count(*) AS home_win_rate,
    count(*) FILTER (match_result = 0) / count(*) AS draw_rate,
    count(*) FILTER (match_result = 2) / count(*) AS away_win_rate,
    avg(home_score) AS avg_home_goals, avg(away_score) AS avg_away_goals
FROM {sql.MATCHES}
GROUP BY ALL
"""
