"""DuckDB SQL for the team pools (connected components of the match graph)."""

from pitchledger.queries import inputs_sql as sql

RATING_POOLS = f"""
WITH RECURSIVE matches AS {sql.MATCHES},
links AS (
    SELECT home_team AS team, away_team AS opponent FROM matches
    UNION SELECT away_team, home_team FROM matches),
reached AS (
    SELECT team AS origin, team FROM links GROUP BY team HAVING team < min(opponent)
    UNION SELECT origin, opponent FROM reached JOIN links USING (team)),
pools AS (SELECT team, min(origin) AS pool_name FROM reached GROUP BY team)
SELECT team, pool_name, count(*) OVER pool AS pool_teams,
    CAST(sum(hosted) OVER pool AS BIGINT) AS pool_matches
FROM pools
LEFT JOIN (SELECT home_team AS team, count(*) AS hosted FROM matches GROUP BY ALL) USING (team)
WINDOW pool AS (PARTITION BY pool_name)
"""
