"""Plain-SQL statements of staging, for cross-checking jobs against another engine.

``STAGED_EVENTS_CTE`` restates the staging rules in portable SQL over a view named
``event_lines`` (DuckDB dialect).  Each metric module appends its own final query to
it; tests run both and compare rows.  Case folding follows Unicode default case
mapping: a capital dotted I lower-cases to ``i`` plus a combining dot, and a capital
sigma that ends a word becomes a final sigma.
"""

STAGED_EVENTS_CTE = r"""
WITH distinct_lines AS (
    SELECT DISTINCT file_name, line_no, landed_at, line FROM event_lines
),
json_lines AS (
    SELECT file_name, line_no, landed_at, line,
           CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
    FROM distinct_lines
),
parsed_lines AS (
    SELECT file_name, line_no, landed_at, line,
           CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j,
           COALESCE(json_type(j) = 'OBJECT', false) AS is_object
    FROM json_lines
),
typed_lines AS (
    SELECT *,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) END AS ts
    FROM parsed_lines
),
valid_lines AS (
    SELECT file_name, line_no, landed_at, line, ts AS "timestamp",
           json_extract_string(j, '$.action') AS action,
           json_extract_string(j, '$.path') AS path,
           json_extract_string(j, '$.cid') AS cid,
           json_extract_string(j, '$.repo') AS repo,
           split_part(split_part(json_extract_string(j, '$.path'), '.', 4), '/', 1) AS event_name,
           CASE WHEN json_type(j, '$.record') = 'OBJECT' THEN json_extract(j, '$.record') END AS record
    FROM typed_lines
    WHERE is_object AND ts IS NOT NULL
),
staged AS (
    SELECT file_name, line_no, "timestamp", action, event_name,
           CASE WHEN json_type(record, '$.text') = 'VARCHAR' THEN
               replace(replace(lower(regexp_replace(replace(CAST(json_extract(record, '$.text') AS VARCHAR), 'İ', 'i̇'),
                   '(\p{L}\p{M}*)Σ([^\p{L}\p{M}]|$)', '\1ς\2', 'g')), ',', ''), '.', '')
           END AS record_text,
           repo AS user_id
    FROM valid_lines
)
"""

def unicode_lower_sql(expr: str) -> str:
    """Lower-casing by Unicode default case mapping, as a DuckDB expression."""
    return (
        "lower(regexp_replace(replace(" + expr + ", 'İ', 'i̇'), "
        "'(\\p{L}\\p{M}*)Σ([^\\p{L}\\p{M}]|$)', '\\1ς\\2', 'g'))"
    )


# Distinct valid post lines whose record text is a string, with the decoded text
# lower-cased, and the first declared language when it is a string.
DECODED_POSTS_CTE = STAGED_EVENTS_CTE + """
, decoded_posts AS (
    SELECT file_name, line_no, "timestamp", repo, path,
           """ + unicode_lower_sql("json_extract_string(record, '$.text')") + """ AS text,
           CASE WHEN json_type(record, '$.langs[0]') = 'VARCHAR'
                THEN json_extract_string(record, '$.langs[0]') END AS lang
    FROM valid_lines
    WHERE event_name = 'post' AND json_type(record, '$.text') = 'VARCHAR'
),
post_words AS (
    SELECT "timestamp", lang, regexp_extract_all(text, '[\\p{L}\\p{M}\\p{N}]+') AS words
    FROM decoded_posts
)
"""

STAGE_EVENTS_SQL = STAGED_EVENTS_CTE + "SELECT * FROM staged"

QUARANTINE_LINES_SQL = STAGED_EVENTS_CTE + r"""
SELECT file_name, line_no, landed_at, line,
       CASE WHEN NOT is_object THEN 'not_json' ELSE 'bad_timestamp' END AS reason
FROM typed_lines
WHERE NOT is_object OR ts IS NULL
"""
