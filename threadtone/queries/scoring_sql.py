"""DuckDB statements of the results in :mod:`threadtone.queries.scoring`."""

from threadtone.queries.shared_sql import (
    CLASSIFIERS,
    IS_ELIGIBLE,
    LABELED_EXAMPLES,
    SCORED_COMMENTS,
    pairs,
    select_by_classifier,
    explode_ngrams,
    score_texts,
    tokenize,
)
from threadtone.queries.text_sql import MONTHLY_NGRAMS

CURRENT_WEIGHTS = "(SELECT * FROM saved_weights WHERE model_name = 'current')"
CLASSIFIER_FLAG = select_by_classifier("is_positive", "is_negative")
SENTIMENT_CATEGORY = """CASE WHEN is_positive = 1 AND is_negative = 1 THEN 'both'
    WHEN is_positive = 1 THEN 'positive' WHEN is_negative = 1 THEN 'negative' ELSE 'neither' END"""

SCORE_COMMENTS = f"""
    SELECT comment_id, submission_id, created_time, state, c_score, s_score,
        p_pos, p_neg, is_positive, is_negative
    FROM {SCORED_COMMENTS}"""

TITLE_SCORES = f"(SELECT * FROM {score_texts('submissions', 'title')} WHERE model_name = 'current')"

SCORE_STORY_TITLES = f"""
    SELECT id AS submission_id, p_pos, p_neg, is_positive, is_negative
    FROM submissions LEFT JOIN {TITLE_SCORES} USING (title)"""

LABELED_PREDICTIONS = f"""(
    SELECT model_name, classifier, body, {select_by_classifier("positive", "negative")} AS label,
        {select_by_classifier("pos_margin", "neg_margin")} AS margin, {select_by_classifier("p_pos", "p_neg")} AS probability,
        {CLASSIFIER_FLAG} AS flagged
    FROM {LABELED_EXAMPLES} JOIN {score_texts(LABELED_EXAMPLES)} USING (body), {CLASSIFIERS})"""

CURRENT_PREDICTIONS = (
    f"(SELECT * FROM {LABELED_PREDICTIONS} WHERE model_name = 'current')"
)

ROC_AUC = f"""
    WITH ranked AS (
        SELECT model_name, classifier, label,
            (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
        FROM {LABELED_PREDICTIONS} WINDOW by_margin AS (PARTITION BY model_name, classifier ORDER BY margin)
    )
    SELECT model_name, classifier,
        count(*) FILTER (label = 1) AS n_ones, count(*) FILTER (label = 0) AS n_zeros,
        (sum(mean_rank * label) - n_ones * (n_ones + 1) / 2) / nullif(n_ones * n_zeros, 0) AS auc
    FROM (SELECT * FROM saved_models, {CLASSIFIERS}) LEFT JOIN ranked USING (model_name, classifier)
    GROUP BY model_name, classifier"""

# The full ROC curve that approx_roc_curve downsamples, excluding the origin.
EXACT_ROC_CURVE = f"""
    SELECT DISTINCT classifier, sum(1 - label) OVER above / sum(1 - label) OVER whole AS fpr,
        sum(label) OVER above / sum(label) OVER whole AS tpr
    FROM {CURRENT_PREDICTIONS}
    WINDOW whole AS (PARTITION BY classifier),
        above AS (PARTITION BY classifier ORDER BY margin DESC)"""

THRESHOLD_SWEEP = f"""
    SELECT classifier, CAST(pct AS INT) AS threshold_pct,
        count(*) FILTER (probability > pct / 100 AND label = 1) AS tp,
        count(*) FILTER (probability > pct / 100 AND label = 0) AS fp,
        count(*) FILTER (probability <= pct / 100 AND label = 1) AS fn,
        count(*) FILTER (probability <= pct / 100 AND label = 0) AS tn,
        tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT * FROM {CLASSIFIERS}, range(1, 100) AS thresholds(pct))
    LEFT JOIN {CURRENT_PREDICTIONS} USING (classifier)
    GROUP BY classifier, pct"""

PROBABILITY_CALIBRATION = f"""
    SELECT classifier, CAST(least(floor(10 * probability), 9) AS INT) AS bin,
        count(*) AS n_examples, avg(probability) AS mean_probability, avg(label) AS label_rate
    FROM {CURRENT_PREDICTIONS} GROUP BY ALL"""

COMPARE_SAVED_MODELS = f"""
    WITH verdicts AS (
        SELECT body, max({SENTIMENT_CATEGORY}) FILTER (model_name = 'previous') AS previous_verdict,
            max({SENTIMENT_CATEGORY}) FILTER (model_name = 'current') AS current_verdict
        FROM {score_texts("forum_comments")} WHERE {IS_ELIGIBLE} GROUP BY body
    )
    SELECT month, previous_verdict, current_verdict, count(*) AS n_comments,
        count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM {pairs()} JOIN verdicts USING (body) GROUP BY month, previous_verdict, current_verdict"""

EXPLAIN_FLAGGED_COMMENTS = f"""
    WITH bags AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, comment_id, is_positive, is_negative, terms
        FROM {tokenize(SCORED_COMMENTS)}
    ), counted AS (
        SELECT row_no, term, pos_weight, neg_weight, CAST(count(*) AS INT) AS n_occurrences
        FROM (SELECT row_no, unnest(terms) AS term FROM bags) JOIN {CURRENT_WEIGHTS} USING (term)
        GROUP BY ALL
    ), strongest AS (
        SELECT *, n_occurrences * {select_by_classifier("pos_weight", "neg_weight")} AS contribution
        FROM counted, {CLASSIFIERS}
        QUALIFY row_number()
            OVER (PARTITION BY row_no, classifier ORDER BY contribution DESC, term) = 1
    )
    SELECT comment_id, classifier, term, n_occurrences, contribution
    FROM (SELECT row_no, comment_id, classifier FROM bags, {CLASSIFIERS} WHERE {CLASSIFIER_FLAG} = 1)
    LEFT JOIN strongest USING (row_no, classifier)"""

TOP_DRIVER_TERMS_BY_WEEK = f"""
    WITH counted AS (
        SELECT week, term, pos_weight, neg_weight, count(*) AS n_occurrences
        FROM (SELECT date - CAST(isodow(date) - 1 AS INT) AS week, unnest(terms) AS term
              FROM {tokenize(pairs())} WHERE {IS_ELIGIBLE} AND date IS NOT NULL)
        JOIN {CURRENT_WEIGHTS} USING (term) GROUP BY ALL
    )
    SELECT week, classifier,
        CAST(row_number() OVER (PARTITION BY week, classifier ORDER BY contribution DESC, term)
             AS INT) AS term_rank,
        term, n_occurrences, contribution
    FROM (SELECT *, n_occurrences * {select_by_classifier("pos_weight", "neg_weight")} AS contribution
          FROM counted, {CLASSIFIERS})
    WHERE contribution > 0 QUALIFY term_rank <= 20"""

VOCABULARY_COVERAGE_BY_MONTH = f"""
    WITH counted AS (
        SELECT month, n, ngram, count(*) AS occurrences, count(term) AS known
        FROM {MONTHLY_NGRAMS} LEFT JOIN {CURRENT_WEIGHTS} ON ngram = term GROUP BY ALL
    )
    SELECT month, n, CAST(sum(occurrences) AS BIGINT) AS n_occurrences,
        CAST(sum(known) AS BIGINT) AS n_known, n_known / n_occurrences AS coverage,
        first(ngram ORDER BY occurrences DESC, ngram) FILTER (known = 0) AS top_unknown
    FROM counted GROUP BY month, n"""

_FLAGGED_NGRAMS = explode_ngrams(tokenize(SCORED_COMMENTS), "is_positive, is_negative")

# The exact counts that approx_frequent_phrases estimates.
EXACT_PHRASE_COUNTS = f"""
    SELECT classifier, n, ngram, count(*) AS n_occurrences,
        sum(count(*)) OVER (PARTITION BY classifier, n) AS n_total
    FROM {_FLAGGED_NGRAMS}, {CLASSIFIERS}
    WHERE n > 1 AND {CLASSIFIER_FLAG} = 1 GROUP BY classifier, n, ngram"""
