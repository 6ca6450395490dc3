"""DuckDB SQL reference implementations of some corpus queries, used to cross-check results in tests."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, line_no, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))
        AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 5 AS goes
    FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
        count(*) AS n_lines,
        count(*) FILTER (goes) AS n_removed
    FROM lines JOIN spread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text,
    coalesce(n_lines, 0)::INTEGER AS n_lines, coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

EXACT_COPIES = """
WITH folded AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
)
SELECT doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""
