"""DuckDB SQL for the queries that evaluate external forecasts."""

from pitchledger.queries import inputs_sql as sql

LATEST_VALID_FORECASTS = sql.first_row_per_key(
    "model_name, match_date, home_team, away_team",
    "forecasts WHERE predicted IN (0, 1, 2) AND epoch_us(issued_at) < epoch_us(match_date)",
    "issued_at DESC, forecast_id DESC",
)
_SETTLED = f"""(
    SELECT f.*, row_id, is_neutral, match_importance, match_result AS actual,
        predicted = match_result AS correct,
        coalesce(p_draw BETWEEN 0 AND 1 AND p_home BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1
            AND abs(p_draw + p_home + p_away - 1) <= 0.0105, false) AS usable
    FROM {LATEST_VALID_FORECASTS} f
    JOIN {sql.MATCHES} m
        ON formated_date = match_date
        AND m.home_team = f.home_team AND m.away_team = f.away_team)"""
_DECISIVE = f"(FROM {_SETTLED} WHERE actual <> 0)"

SETTLED_FORECASTS = f"""
SELECT model_name, row_id, forecast_id, predicted, actual, correct FROM {_SETTLED}
"""

CONFUSION_MATRIX = f"""
WITH decisive AS {_DECISIVE},
codes AS (SELECT DISTINCT model_name, unnest([actual, predicted]) AS code FROM decisive)
SELECT model_name, actual, predicted, count(row_id) AS match_count
FROM codes happened(model_name, actual)
JOIN codes said(model_name, predicted) USING (model_name)
LEFT JOIN decisive USING (model_name, actual, predicted)
GROUP BY ALL
"""

CLASS_REPORT = f"""
SELECT model_name, label, if(label = 1, 'Home Win', 'Away Win') AS class_name,
    coalesce(hits / nullif(calls, 0), 0) AS "precision",
    coalesce(hits / nullif(support, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support
FROM (
    SELECT model_name, label, count(*) FILTER (actual = label) AS support,
        count(*) FILTER (predicted = label) AS calls,
        count(*) FILTER (actual = label AND correct) AS hits
    FROM (SELECT *, unnest([1, 2]) AS label FROM {_DECISIVE})
    GROUP BY ALL)
"""

FORECAST_ACCURACY = f"""
SELECT model_name, segment, count(*) AS match_count, count(*) FILTER (correct) AS correct_count,
    {sql.round_half_even("correct_count / match_count * 100")} AS accuracy_pct
FROM (
    SELECT *,
        unnest(['all', if(is_neutral = 1, 'neutral', 'home_ground'),
                'importance_' || match_importance]) AS segment
    FROM {_DECISIVE})
GROUP BY model_name, segment
"""

PROBABILITY_SCORES = f"""
SELECT model_name, count(*) FILTER (usable) AS scored_count,
    count(*) FILTER (NOT usable) AS skipped_count,
    avg(-ln(greatest([p_draw, p_home, p_away][actual + 1], 1e-15))) FILTER (usable) AS log_loss,
    avg(pow(p_draw - if(actual = 0, 1, 0), 2) + pow(p_home - if(actual = 1, 1, 0), 2)
        + pow(p_away - if(actual = 2, 1, 0), 2)) FILTER (usable) AS brier_score
FROM {_SETTLED}
GROUP BY model_name
"""

CALIBRATION = f"""
SELECT model_name, outcome, CAST(least(floor(probability * 10), 9) AS INTEGER) AS band,
    count(*) AS forecast_count, avg(probability) AS mean_probability,
    count(*) FILTER (actual = outcome) / count(*) AS observed_rate
FROM (
    SELECT *, unnest([0, 1, 2]) AS outcome, unnest([p_draw, p_home, p_away]) AS probability
    FROM {_SETTLED} WHERE usable)
GROUP BY ALL
"""
