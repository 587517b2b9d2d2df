"""DuckDB statements of the results in :mod:`threadtone.queries.corpus`."""

from threadtone.queries.shared_sql import (
    LABELED_EXAMPLES,
    LABELED,
    label_class,
    parse_label_number,
    pairs,
    state_of,
    utc_day,
)

LABELED_COMMENTS = f"SELECT * FROM {LABELED}"

COMMENTS_WITH_STORIES = f"""
    SELECT comment_id, submission_id, body, created_time, com_state, c_score, post_title, s_score
    FROM {pairs()}"""


def _key_audit_sql(table: str, key: str, match_clause: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count({key}) AS n_null_keys,
            count(DISTINCT {key}) AS n_keys,
            (SELECT count({key}) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1))
                AS n_repeated_keys,
            (SELECT count({key}) FROM (
                SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1))
                AS n_conflicting_keys,
            (SELECT count(*) FROM {table} own WHERE NOT EXISTS (SELECT 1 FROM {match_clause}))
                AS n_unmatched
        FROM {table}"""


INPUT_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_audit_sql(
            "forum_comments", "id", "submissions s WHERE s.id = substr(own.link_id, 4)"
        ),
        _key_audit_sql(
            "submissions", "id", "forum_comments c WHERE own.id = substr(c.link_id, 4)"
        ),
        _key_audit_sql(
            "labeled_data", "input_id", "forum_comments c WHERE c.id = own.input_id"
        ),
    ]
)

SCORING_FUNNEL_BY_DAY = f"""
    SELECT date, outcome, count(*) AS n_comments,
        count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
    FROM (SELECT {utc_day("created_utc")} AS date,
              CASE WHEN (substr(link_id, 4) IN (SELECT id FROM submissions)) IS NOT TRUE
                       THEN 'no_story'
                   WHEN body IS NULL THEN 'null_body' WHEN body LIKE '&gt;%' THEN 'quote'
                   WHEN body LIKE '%/s%' THEN 'sarcasm' ELSE 'kept' END AS outcome
          FROM forum_comments)
    GROUP BY date, outcome"""

FLAIR_TO_STATE = f"""
    SELECT author_flair_text, {state_of("author_flair_text")} AS state, count(*) AS n_comments
    FROM forum_comments GROUP BY ALL"""

LABEL_CLASS_BALANCE = f"""
    SELECT dem_class, gop_class, target_class, count(*) AS n_examples,
        count(*) / sum(count(*)) OVER () AS share,
        count(*) / sum(count(*)) OVER (PARTITION BY target_class) AS share_of_target
    FROM (SELECT {label_class("labeldem")} AS dem_class, {label_class("labelgop")} AS gop_class,
              {label_class("labeldjt")} AS target_class
          FROM {LABELED_EXAMPLES})
    GROUP BY dem_class, gop_class, target_class"""

RATER_AGREEMENT = f"""
    WITH ratings AS MATERIALIZED (
        SELECT target, input_id, {label_class("label")} AS class, row_number() OVER () AS rating_no,
            count(*) OVER (PARTITION BY target, input_id) AS siblings
        FROM (SELECT input_id, unnest(['labeldem', 'labelgop', 'labeldjt']) AS target,
                  unnest([labeldem, labelgop, labeldjt]) AS label
              FROM labeled_data WHERE input_id IS NOT NULL)
        WHERE {parse_label_number("label")} IN (-1, 0, 1)
        QUALIFY siblings > 1
    ), observed AS (
        SELECT target, count(DISTINCT input_id) AS n_comments,
            count(DISTINCT a.rating_no) AS n_ratings,
            sum(CAST(a.class = b.class AS INT) / (a.siblings - 1)) / n_ratings AS agreement
        FROM ratings a JOIN ratings b USING (target, input_id)
        WHERE a.rating_no <> b.rating_no GROUP BY target
    ), expected AS (
        SELECT target, sum(n * (n - 1)) / (sum(n) * (sum(n) - 1)) AS by_chance
        FROM (SELECT target, class, count(*) AS n FROM ratings GROUP BY ALL) GROUP BY target
    )
    SELECT observed.*, (agreement - by_chance) / nullif(1 - by_chance, 0) AS alpha
    FROM observed JOIN expected USING (target)"""
