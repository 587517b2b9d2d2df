"""DuckDB statements of the results in :mod:`threadtone.queries.reports`."""

from threadtone.queries.scoring_sql import (
    CURRENT_PREDICTIONS,
    CLASSIFIER_FLAG,
    TITLE_SCORES,
    SENTIMENT_CATEGORY,
)
from threadtone.queries.shared_sql import (
    CLASSIFIERS,
    COMMENT_FIELDS,
    IS_ELIGIBLE,
    SCORED_COMMENTS,
    SENTIMENT_AGGREGATES,
    deduplicate_by_id,
    select_by_classifier,
    scored,
    tokenize,
)

SENTIMENT_BY_SUBMISSION = (
    f"SELECT submission_id, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} GROUP BY ALL"
)

SENTIMENT_BY_DAY = (
    f"SELECT date, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} GROUP BY ALL"
)

SENTIMENT_BY_STATE = f"SELECT state, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} WHERE state <> 'not_state' GROUP BY ALL"

SENTIMENT_BY_COMMENT_SCORE = (
    f"SELECT c_score, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} GROUP BY ALL"
)

SENTIMENT_BY_SUBMISSION_SCORE = (
    f"SELECT s_score, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} GROUP BY ALL"
)

SENTIMENT_BY_LOCAL_DAY = f"""
    SELECT if(year(local_day) BETWEEN 1 AND 9999, local_day, NULL) AS date, {SENTIMENT_AGGREGATES}
    FROM (SELECT is_positive, is_negative, CAST(
              to_timestamp(if(created_time BETWEEN -1e11 AND 1e12, created_time, NULL))
              AT TIME ZONE 'America/New_York' AS DATE) AS local_day
          FROM {SCORED_COMMENTS})
    GROUP BY ALL"""

STATE_COMPARISON = f"""
    SELECT state, pos_prob, neg_prob, abs(pos_prob - neg_prob) AS gap,
        pos_prob / 0.3 AS pos_scaled, neg_prob / 0.3 AS neg_scaled, gap / 0.3 AS gap_scaled
    FROM (SELECT DISTINCT region_name AS state FROM map_regions)
    LEFT JOIN ({SENTIMENT_BY_STATE}) USING (state)
    WHERE state NOT IN ('District of Columbia', 'Puerto Rico')"""

LATEST_SCORED = scored(
    deduplicate_by_id("forum_comments", COMMENT_FIELDS),
    "(SELECT DISTINCT ON (id) * FROM submissions)",
)

STATE_SHARE_INTERVALS = f"""
    SELECT state, classifier, n_comments, share,
        (2 * share + k - sqrt(k * (k + 4 * share * (1 - share)))) / (2 + 2 * k) AS low,
        (2 * share + k + sqrt(k * (k + 4 * share * (1 - share)))) / (2 + 2 * k) AS high
    FROM (SELECT *, {select_by_classifier("pos_prob", "neg_prob")} AS share, pow(1.96, 2) / n_comments AS k
          FROM (SELECT state, {SENTIMENT_AGGREGATES} FROM {LATEST_SCORED} WHERE state <> 'not_state' GROUP BY 1),
              {CLASSIFIERS})"""

CORRECTED_SENTIMENT_BY_STATE = f"""
    WITH rates AS (
        SELECT classifier, avg(flagged) FILTER (label = 1) AS tpr,
            avg(flagged) FILTER (label = 0) AS fpr
        FROM {CURRENT_PREDICTIONS} WHERE {IS_ELIGIBLE} GROUP BY ALL
    )
    SELECT state, classifier, n_comments, {select_by_classifier("pos_prob", "neg_prob")} AS share, tpr, fpr,
        if(tpr > fpr, least(greatest((share - fpr) / (tpr - fpr), 0), 1), NULL) AS corrected_share
    FROM (SELECT * FROM ({SENTIMENT_BY_STATE}), {CLASSIFIERS}) LEFT JOIN rates USING (classifier)"""

STATE_SENTIMENT_PER_AUTHOR = f"""
    SELECT state, count(*) AS n_authors, CAST(sum(n_comments) AS BIGINT) AS n_comments,
        avg(pos_prob) AS pos_prob, avg(neg_prob) AS neg_prob,
        max(n_comments) / sum(n_comments) AS top_author_share
    FROM (SELECT state, author, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS}
          WHERE state <> 'not_state' AND author NOT IN ('', '[deleted]') GROUP BY ALL)
    GROUP BY state"""

SENTIMENT_BY_STATE_AND_MONTH = f"""
    SELECT ['state_month', 'state', 'month', 'all'][grouping(state, month) + 1] AS level,
        state, month, {SENTIMENT_AGGREGATES}
    FROM {SCORED_COMMENTS} GROUP BY CUBE (state, month) HAVING count(*) > 0"""

ROLLING_STATE_SENTIMENT = f"""
    WITH dated AS MATERIALIZED (
        SELECT state, date, is_positive, is_negative FROM {SCORED_COMMENTS}
        WHERE state <> 'not_state' AND date IS NOT NULL
    )
    SELECT ends.state, ends.date, CAST(count(DISTINCT dated.date) AS INT) AS n_days, {SENTIMENT_AGGREGATES}
    FROM (SELECT DISTINCT state, date FROM dated) ends
    JOIN dated ON dated.state = ends.state AND dated.date BETWEEN ends.date - 6 AND ends.date
    GROUP BY ALL"""

SENTIMENT_SPIKE_DAYS = f"""
    WITH per_story AS (
        SELECT date, classifier, submission_id, count(*) AS total, sum({CLASSIFIER_FLAG}) AS flagged
        FROM {SCORED_COMMENTS}, {CLASSIFIERS} WHERE date IS NOT NULL GROUP BY ALL
    ), daily AS MATERIALIZED (
        SELECT date, classifier, sum(total) AS total, sum(flagged) AS flagged,
            first(submission_id ORDER BY flagged DESC, submission_id) FILTER (flagged > 0) AS leader
        FROM per_story GROUP BY date, classifier
    ), compared AS (
        SELECT *, flagged / total AS share,
            (SELECT sum(past.flagged) / sum(past.total) FROM daily past
             WHERE past.classifier = daily.classifier
                 AND past.date BETWEEN daily.date - 28 AND daily.date - 1) AS baseline
        FROM daily
    )
    SELECT date, classifier, CAST(total AS BIGINT) AS n_comments, share, baseline,
        (share - baseline) / nullif(sqrt(baseline * (1 - baseline) / total), 0) AS z_score,
        coalesce(abs(z_score) > 3, false) AS is_spike, leader AS top_submission_id
    FROM compared"""

TOP_STORIES_BY_SENTIMENT = f"""
    SELECT classifier, CAST(row_number() OVER (
            PARTITION BY classifier ORDER BY share DESC, n_comments DESC, submission_id
        ) AS INT) AS story_rank, submission_id, title, n_comments, share
    FROM (SELECT *, {select_by_classifier("pos_prob", "neg_prob")} AS share
          FROM ({SENTIMENT_BY_SUBMISSION}), {CLASSIFIERS} WHERE n_comments >= 10)
    JOIN (SELECT id, max(title) AS title FROM submissions GROUP BY id) ON id = submission_id
    QUALIFY story_rank <= 10"""

_SCORE_TYPES = "(VALUES ('comment'), ('submission')) AS kinds(score_kind)"

SCORE_SENTIMENT_CORRELATION = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
        FROM (SELECT score_kind, classifier, {CLASSIFIER_FLAG} AS flagged,
                  if(score_kind = 'comment', c_score, s_score) AS score
              FROM {SCORED_COMMENTS}, {_SCORE_TYPES}, {CLASSIFIERS})
        WHERE score IS NOT NULL
        WINDOW by_score AS (PARTITION BY score_kind, classifier ORDER BY score)
    )
    SELECT score_kind, classifier, count(score) AS n_comments,
        nullif(corr(score, flagged), 'NaN') AS pearson,
        nullif(corr(mean_rank, flagged), 'NaN') AS spearman
    FROM (SELECT * FROM {_SCORE_TYPES}, {CLASSIFIERS})
    LEFT JOIN ranked USING (score_kind, classifier) GROUP BY ALL"""

SENTIMENT_BY_TITLE_WORD = f"""
    SELECT word, count(DISTINCT submission_id) AS n_stories, {SENTIMENT_AGGREGATES}
    FROM (SELECT submission_id, is_positive, is_negative, unnest(list_distinct(uni)) AS word
          FROM {tokenize(SCORED_COMMENTS, "post_title")})
    GROUP BY word HAVING n_stories >= 3"""

TITLE_VS_COMMENT_SENTIMENT = f"""
    WITH per_story AS (
        SELECT coalesce(verdict, 'no_title') AS title_verdict, submission_id, {SENTIMENT_AGGREGATES}
        FROM {SCORED_COMMENTS} LEFT JOIN (SELECT title, {SENTIMENT_CATEGORY} AS verdict FROM {TITLE_SCORES})
            ON title = post_title
        GROUP BY ALL
    )
    SELECT title_verdict, count(*) AS n_stories, CAST(sum(n_comments) AS BIGINT) AS n_comments,
        sum(pos_prob * n_comments) / sum(n_comments) AS pos_prob,
        sum(neg_prob * n_comments) / sum(n_comments) AS neg_prob,
        avg(pos_prob) AS story_pos_prob, avg(neg_prob) AS story_neg_prob
    FROM per_story GROUP BY title_verdict"""

FILTERED_OUT_SENTIMENT = f"""
    SELECT body LIKE '&gt;%' AS is_quote, body LIKE '%/s%' AS is_sarcasm, {SENTIMENT_AGGREGATES}
    FROM {scored(keep="true")} GROUP BY ALL"""

SENTIMENT_BY_REPLY_DEPTH = f"""
    WITH RECURSIVE parents AS (
        SELECT id, min(parent_id) AS parent FROM forum_comments WHERE id IS NOT NULL GROUP BY id
    ), depths AS (
        SELECT id, 0 AS depth FROM parents WHERE starts_with(parent, 't3_')
        UNION ALL
        SELECT parents.id, depth + 1 FROM depths JOIN parents ON parent = 't1_' || depths.id
    )
    SELECT depth, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS} LEFT JOIN depths ON id = comment_id GROUP BY ALL"""
