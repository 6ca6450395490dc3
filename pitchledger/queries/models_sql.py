"""DuckDB SQL for the class weights."""

from pitchledger.queries import inputs_sql as sql

CLASS_WEIGHTS = f"""
SELECT match_result, count(*) AS match_count,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS sample_weight
FROM {sql.MATCHES}
WHERE formated_date BETWEEN DATE '1872-11-30' AND DATE '2024-12-31'
GROUP BY match_result
"""
