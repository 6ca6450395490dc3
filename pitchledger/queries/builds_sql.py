"""DuckDB reference SQL for the match table's merge and history queries."""

from pitchledger.queries import inputs_sql as sql

_KEY = "date, home_team, away_team"
_INCOMING = sql.first_row_per_key(f"{_KEY}, match_result", sql.MATCHES)
_JOINED_DOWNLOADS = f"""
{sql.first_row_per_key(_KEY, sql.EARLIER_MATCHES)} old
FULL JOIN {sql.first_row_per_key(_KEY, sql.MATCHES)} new USING ({_KEY})"""
_DERIVED_COLUMNS = (
    "formated_date",
    "match_result",
    "total_goals",
    "is_neutral",
    "match_importance",
)


def _render_per_column(
    template: str, separator: str = ", ", names: tuple[str, ...] = sql.DETAIL_COLUMNS
) -> str:
    return separator.join(template.replace("#", name) for name in names)


_ANY_CHANGE = _render_per_column("old.# IS DISTINCT FROM new.#", " OR ")

MERGED_BY_OUTCOME = f"""
WITH stored AS {sql.EARLIER_MATCHES}, incoming AS {_INCOMING}
SELECT if({_render_per_column("old.# <> new.#", " OR ")}, 'updated', 'kept') AS action,
    old.* REPLACE ({_render_per_column("if(action = 'updated', new.#, old.#) AS #")})
FROM stored old LEFT JOIN incoming new USING ({_KEY}, match_result)
UNION ALL
SELECT 'inserted', * FROM incoming ANTI JOIN stored USING ({_KEY}, match_result)
"""

MERGED_CORRECTIONS = f"""
SELECT
    CASE WHEN old.row_id IS NULL THEN 'inserted' WHEN new.row_id IS NULL THEN 'kept'
         WHEN {_ANY_CHANGE} THEN 'updated' ELSE 'unchanged' END AS action,
    {_KEY}, {_render_per_column("if(new.row_id IS NULL, old.#, new.#) AS #", names=sql.DETAIL_COLUMNS + _DERIVED_COLUMNS)}
FROM {_JOINED_DOWNLOADS}
"""

MERGE_FINDINGS = f"""
WITH merged AS ({MERGED_BY_OUTCOME}), latest AS {_INCOMING}
SELECT action, row_id, finding, {_KEY} FROM (
    SELECT 'stale_derived' AS finding, * FROM merged
    WHERE total_goals <> home_score + away_score OR is_neutral <> {sql.IS_NEUTRAL}
        OR match_importance <> {sql.tournament_weight("merged.tournament")}
    UNION ALL
    SELECT 'missed_change', old.* FROM merged old JOIN latest new USING ({_KEY}, match_result)
    WHERE {_render_per_column("(old.# IS NULL) <> (new.# IS NULL)", " OR ")}
    UNION ALL
    SELECT 'superseded', * FROM merged
    ANTI JOIN latest USING ({_KEY}, match_result) SEMI JOIN latest other USING ({_KEY})
    UNION ALL
    SELECT 'withdrawn', * FROM merged ANTI JOIN latest USING ({_KEY})
    UNION ALL
    SELECT 'repeated_key', * FROM merged
    QUALIFY count(*) OVER (PARTITION BY {_KEY}, match_result) > 1)
"""

DOWNLOAD_CHANGES = f"""
SELECT {_KEY},
    CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed'
         ELSE 'corrected' END AS change,
    if(change = 'corrected',
       concat_ws(',', {_render_per_column("if(old.# IS DISTINCT FROM new.#, '#', NULL)")}), NULL)
        AS changed_columns,
    old.match_result AS old_result, new.match_result AS new_result
FROM {_JOINED_DOWNLOADS}
WHERE {_ANY_CHANGE}
"""

MATCH_TABLE_VERSIONS = f"""
WITH results AS (
    SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(sent_at))) AS DATE) AS sent_month
    FROM {sql.FEED_RESULTS}),
versions AS (
    SELECT CAST(row_number() OVER (ORDER BY batch_month NULLS FIRST) - 1 AS INTEGER) AS version_no,
        batch_month
    FROM (SELECT sent_month AS batch_month FROM results UNION SELECT NULL)),
known AS (
    FROM versions
    LEFT JOIN (FROM {sql.MATCHES} UNION ALL BY NAME FROM results)
        ON sent_month IS NULL OR sent_month <= batch_month)
SELECT version_no, batch_month, count(date) AS row_count,
    count(*) FILTER (match_result = 1) AS home_wins,
    CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS goal_sum
FROM {sql.first_row_per_key(f"version_no, {_KEY}", "known", "sent_at DESC, message_id DESC, row_id DESC")}
GROUP BY ALL
"""

MATCH_REVISIONS = f"""
SELECT {_KEY}, CAST(row_number() OVER sent AS INTEGER) AS revision_no, message_id, {_render_per_column("#")},
    make_timestamp(epoch_us(sent_at)) AS valid_from,
    make_timestamp(epoch_us(lead(sent_at) OVER sent)) AS valid_to
FROM (
    FROM {sql.FEED_RESULTS}
    WINDOW told AS (PARTITION BY {_KEY} ORDER BY sent_at, message_id)
    QUALIFY {_render_per_column("# IS DISTINCT FROM lag(#) OVER told", " OR ")})
WINDOW sent AS (PARTITION BY {_KEY} ORDER BY sent_at, message_id)
"""
