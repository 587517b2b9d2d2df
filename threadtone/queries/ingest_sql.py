"""DuckDB statements of the results in :mod:`threadtone.queries.ingest`."""

from threadtone.queries.shared_sql import (
    COMMENT_FIELDS,
    IS_JSON_OBJECT,
    STORY_FIELDS,
    accepted,
    deduplicate_by_id,
    merged,
    parsed_lines,
    join_with_spaces,
    tokenize,
)

INGEST_COMMENT_DUMP = f"SELECT * FROM {accepted('comment_lines', COMMENT_FIELDS)}"

INGEST_SUBMISSION_DUMP = f"SELECT * FROM {accepted('submission_lines', STORY_FIELDS)}"

INGEST_LABEL_FILES = """
    WITH split_lines AS (
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
            [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
             FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
        FROM label_lines
        WHERE trim(line_text, ' ' || chr(9)) <> ''
            AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
    ), headers AS (
        SELECT file_name, [lower(cell) FOR cell IN cells] AS names
        FROM split_lines WHERE line_no = 1
    )
    SELECT cells[list_position(names, 'input_id')] AS input_id,
        cells[list_position(names, 'labeldem')] AS labeldem,
        cells[list_position(names, 'labelgop')] AS labelgop,
        cells[list_position(names, 'labeldjt')] AS labeldjt
    FROM split_lines JOIN headers USING (file_name) WHERE line_no > 1"""

_BODIES = parsed_lines("comment_lines", ("id", "body"))

CLEAN_CORPUS_JOB = f"""
    SELECT id, {join_with_spaces("tokens")} AS parsed_text,
        whole[1] AS unigrams, whole[2] AS bigrams, whole[3] AS trigrams
    FROM {tokenize(_BODIES)} WHERE body IS NOT NULL"""

DUMP_VALIDATION_REPORT = f"""
    SELECT source, file_name, status, count(*) AS n_lines,
        count(*) / sum(count(*)) OVER (PARTITION BY source, file_name) AS share,
        min(line_id) AS first_line_id
    FROM (SELECT 'comments' AS source, * FROM {parsed_lines("comment_lines", COMMENT_FIELDS)}
          UNION ALL BY NAME
          SELECT 'submissions' AS source, * FROM {parsed_lines("submission_lines", STORY_FIELDS)})
    GROUP BY source, file_name, status"""

DUMP_FIELD_PROFILE = f"""
    WITH objects AS (
        SELECT source, line_text, count(*) OVER (PARTITION BY source) AS n_objects
        FROM (SELECT 'comments' AS source, line_text FROM comment_lines
              UNION ALL SELECT 'submissions', line_text FROM submission_lines)
        WHERE {IS_JSON_OBJECT}
    ), typed AS (
        SELECT *, json_type(line_text, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
        FROM (SELECT *, unnest(json_keys(line_text)) AS field FROM objects)
    )
    SELECT source, field,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
             WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
             ELSE 'number' END AS json_type,
        count(*) AS n_lines, count(*) / max(n_objects) AS share
    FROM typed GROUP BY ALL"""

MERGED_COMMENTS = merged("forum_comments", "comment_lines", COMMENT_FIELDS)
MERGED_STORIES = merged("submissions", "submission_lines", STORY_FIELDS)

MERGE_COMMENT_DUMP = f"SELECT * FROM {MERGED_COMMENTS}"

MERGE_SUBMISSION_DUMP = f"""
    SELECT fresh.*, earlier.score AS old_score
    FROM {MERGED_STORIES} fresh
    LEFT JOIN {deduplicate_by_id("submissions", STORY_FIELDS)} earlier USING (id)"""
