"""DuckDB equivalents of the queries in :mod:`threadtone.llm.queries` that SQL can express."""

REPEATED_PASSAGE_REMOVALS = r"""
    WITH words AS (
        SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), repeats AS (
        SELECT doc_id, word, place, size = 20
            AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen
        FROM windows
    ), judged AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS cut
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
