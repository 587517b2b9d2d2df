"""DuckDB statements of the results in :mod:`threadtone.queries.text`."""

from threadtone.queries.shared_sql import (
    IS_ELIGIBLE,
    NARROW_URL_PATTERN,
    pairs,
    explode_ngrams,
    join_with_spaces,
    tokenize,
    utc_month,
)

TOKENIZED_COMMENTS = tokenize("forum_comments")

TEXT_STRIP_MARKUP = f"SELECT id, cleaned FROM {TOKENIZED_COMMENTS}"

TEXT_TOKENS = f"""
    SELECT id, {join_with_spaces("tokens")} AS parsed_text, CAST(len(uni) AS INT) AS n_words,
        CAST(len(tokens) - len(uni) AS INT) AS n_marks
    FROM {TOKENIZED_COMMENTS}"""

TEXT_PHRASES = f"""
    WITH phrase_rows AS (
        SELECT id, [trim(p, ' ') FOR p IN string_split(
            array_to_string([coalesce(t, chr(9)) FOR t IN slots], ' '), chr(9))
            IF trim(p, ' ') <> ''] AS phrases
        FROM {TOKENIZED_COMMENTS}
    )
    SELECT *, CAST(len(string_split(phrase, ' ')) AS INT) AS n_words
    FROM (SELECT id, CAST(generate_subscripts(phrases, 1) AS INT) AS phrase_no,
              unnest(phrases) AS phrase
          FROM phrase_rows)"""

TEXT_SANITIZE = f"""
    SELECT id, {join_with_spaces("tokens")} AS parsed_text,
        whole[1] AS unigrams, whole[2] AS bigrams, whole[3] AS trigrams
    FROM {TOKENIZED_COMMENTS}"""

TEXT_FEATURE_TERMS = f"""
    SELECT id, array_to_string(terms, chr(9)) AS terms, CAST(len(terms) AS INT) AS n_terms
    FROM {TOKENIZED_COMMENTS}"""

_DEFAULT_WORD_COUNTS = f"(SELECT id, body, CAST(len(uni) AS INT) AS n_words_default FROM {TOKENIZED_COMMENTS})"

TEXT_NARROW_URL_RULE = f"""
    SELECT id, whole[1] AS unigrams, CAST(len(uni) AS INT) AS n_words, n_words_default
    FROM {tokenize(_DEFAULT_WORD_COUNTS, url=NARROW_URL_PATTERN)}"""

_NUMBERED_COMMENTS = tokenize(
    "(SELECT *, row_number() OVER () AS row_no FROM forum_comments)"
)

NGRAM_COUNTS = f"""
    SELECT n, ngram, count(DISTINCT row_no) AS n_comments, count(*) AS n_occurrences
    FROM {explode_ngrams(_NUMBERED_COMMENTS, "row_no")}
    GROUP BY ALL HAVING n_comments >= 10"""

MONTHLY_NGRAMS = explode_ngrams(
    TOKENIZED_COMMENTS, utc_month("created_utc") + " AS month"
)

# The exact counts that approx_distinct_ngrams estimates.
EXACT_DISTINCT_NGRAMS = f"""
    WITH counted AS (
        SELECT month, n, count(*) AS occurrences,
            month = min(month) OVER (PARTITION BY n, ngram) AS is_new
        FROM {MONTHLY_NGRAMS} WHERE month IS NOT NULL GROUP BY month, n, ngram
    )
    SELECT month, n, sum(occurrences) AS n_occurrences, count(*) AS distinct_in_month,
        sum(count_if(is_new)) OVER (PARTITION BY n ORDER BY month) AS distinct_so_far
    FROM counted GROUP BY month, n"""

SQL_VIEWS_AND_FUNCTIONS = f"""
    SELECT submission_id, count(*) AS n_comments, CAST(sum(len(terms)) AS BIGINT) AS n_terms,
        len(list_distinct(flatten(list(terms)))) AS n_distinct_terms
    FROM {tokenize(pairs())} WHERE {IS_ELIGIBLE} GROUP BY ALL"""
