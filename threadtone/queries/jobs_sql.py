"""DuckDB statements of the saved-model results in :mod:`threadtone.queries.jobs`."""

from threadtone.queries.ingest_sql import MERGED_COMMENTS, MERGED_STORIES
from threadtone.queries.reports_sql import STATE_COMPARISON
from threadtone.queries.shared_sql import (
    CLASSIFIERS,
    COMMENT_FIELDS,
    IS_ELIGIBLE,
    LABELED_EXAMPLES,
    SCORED_COMMENTS,
    SENTIMENT_AGGREGATES,
    STORY_FIELDS,
    deduplicate_by_id,
    pairs,
    select_by_classifier,
    scored,
    score_texts,
    tokenize,
)
from threadtone.queries.training_sql import FIT_VOCABULARY


def _stacked_reports_sql(relation: str) -> str:
    return f"""
    SELECT report, group_key, {SENTIMENT_AGGREGATES}
    FROM (SELECT is_positive, is_negative,
              unnest(['submission', 'day', 'state', 'comment_score', 'submission_score']) AS report,
              unnest([submission_id, CAST(date AS VARCHAR), state, CAST(c_score AS VARCHAR),
                      CAST(s_score AS VARCHAR)]) AS group_key
          FROM {relation})
    WHERE report <> 'state' OR group_key <> 'not_state' GROUP BY ALL"""


SCORE_AND_REPORT_JOB = _stacked_reports_sql(SCORED_COMMENTS)

CHART_DATA_JOB = f"""
    SELECT report AS chart, group_key AS x, classifier AS series,
        {select_by_classifier("pos_prob", "neg_prob")} AS y
    FROM ({SCORE_AND_REPORT_JOB}), {CLASSIFIERS}
    WHERE report IN ('comment_score', 'submission_score')
        OR (report = 'day' AND group_key IS DISTINCT FROM '2018-12-31')
    UNION ALL
    SELECT 'state', state, unnest(['positive', 'negative', 'gap']),
        unnest([pos_scaled, neg_scaled, gap_scaled])
    FROM ({STATE_COMPARISON})"""

_SCORED_BEFORE = scored(
    deduplicate_by_id("forum_comments", COMMENT_FIELDS),
    deduplicate_by_id("submissions", STORY_FIELDS),
)

REFRESH_STORY_REPORT_JOB = f"""
    WITH merged_comments AS MATERIALIZED {MERGED_COMMENTS}, earlier AS (
        SELECT submission_id, [count(*), sum(is_positive), sum(is_negative)] AS old_counts
        FROM {_SCORED_BEFORE} GROUP BY ALL
    ), fresh AS (
        SELECT submission_id, [count(*), sum(is_positive), sum(is_negative)] AS new_counts, {SENTIMENT_AGGREGATES}
        FROM {scored("merged_comments", MERGED_STORIES)} GROUP BY ALL
    )
    SELECT submission_id, coalesce(n_comments, 0) AS n_comments, pos_prob, neg_prob,
        CASE WHEN old_counts IS NULL THEN 'inserted' WHEN new_counts IS NULL THEN 'deleted'
             WHEN old_counts = new_counts THEN 'unchanged' ELSE 'updated' END AS change
    FROM earlier FULL JOIN fresh USING (submission_id)"""

FLAG_COUNTS = """count(is_positive) AS n_comments, count(*) FILTER (is_positive = 1) AS n_positive,
    count(*) FILTER (is_negative = 1) AS n_negative"""

MODEL_SAVE_LOAD = f"""
    SELECT stage, model_name,
        (SELECT count(*) FROM saved_weights w WHERE w.model_name = stages.model_name) AS n_terms,
        {FLAG_COUNTS}
    FROM (VALUES ('saved', 'previous'), ('refused', 'previous'), ('replaced', 'current'))
        AS stages(stage, model_name)
    LEFT JOIN (SELECT * FROM {pairs()} JOIN {score_texts("forum_comments")} USING (body)
               WHERE {IS_ELIGIBLE}) USING (model_name)
    GROUP BY stage, model_name"""


def _published_outputs_sql(run_number: int, comments: str, stories: str) -> str:
    return f"""
    SELECT {run_number} AS run, report AS output, group_key, n_comments AS n_rows, pos_prob, neg_prob
    FROM ({_stacked_reports_sql(scored(comments, stories))})
    UNION ALL SELECT {run_number}, 'comments', NULL, count(*), NULL, NULL FROM {comments}
    UNION ALL SELECT {run_number}, 'submissions', NULL, count(*), NULL, NULL FROM {stories}"""


PUBLISH_OUTPUTS_JOB = f"""
    WITH merged_comments AS MATERIALIZED {MERGED_COMMENTS}
    {_published_outputs_sql(1, "forum_comments", "submissions")}
    UNION ALL {_published_outputs_sql(2, "merged_comments", MERGED_STORIES)}"""

EXPORT_STANDARD_MODEL = f"""
    SELECT id, pos_margin, neg_margin, is_positive, is_negative
    FROM forum_comments JOIN {score_texts("forum_comments")} USING (body)
    WHERE model_name = 'current'"""

EXPORT_TRAINING_TABLE = f"""
    WITH vocabulary AS MATERIALIZED ({FIT_VOCABULARY}), bags AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, id, positive, negative, terms
        FROM {tokenize(LABELED_EXAMPLES)}
    ), cells AS (
        SELECT row_no, term_index, term, CAST(count(*) AS INT) AS term_count
        FROM (SELECT row_no, unnest(terms) AS term FROM bags) JOIN vocabulary USING (term)
        GROUP BY ALL
    )
    SELECT id, positive, negative, CAST((SELECT count(*) FROM vocabulary) AS INT) AS n_features,
        term_index, term, term_count
    FROM bags LEFT JOIN cells USING (row_no)"""
