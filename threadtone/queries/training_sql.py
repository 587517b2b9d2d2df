"""DuckDB statements of the vocabulary results in :mod:`threadtone.queries.training`."""

from threadtone.queries.shared_sql import (
    CLASSIFIERS,
    LABELED_EXAMPLES,
    select_by_classifier,
    tokenize,
)

_TERM_COUNTS = f"""(
    SELECT example_no, positive, negative, term, count(*) AS occurrences
    FROM (SELECT row_number() OVER () AS example_no, positive, negative, unnest(terms) AS term
          FROM {tokenize(LABELED_EXAMPLES)})
    GROUP BY ALL)"""

FIT_VOCABULARY = f"""
    SELECT term,
        CAST(row_number() OVER (ORDER BY sum(occurrences) DESC, term) - 1 AS INT) AS term_index,
        count(*) AS n_examples, CAST(sum(occurrences) AS BIGINT) AS n_occurrences
    FROM {_TERM_COUNTS} GROUP BY term HAVING count(*) >= 10 QUALIFY term_index < 262144"""

TERM_COUNT_VECTORS = f"""
    WITH bags AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, id, terms FROM {tokenize("forum_comments")}
    ), cells AS (
        SELECT row_no, term_index, count(*) AS occurrences
        FROM (SELECT row_no, unnest(terms) AS term FROM bags) JOIN ({FIT_VOCABULARY}) USING (term)
        GROUP BY ALL
    ), vectors AS (
        SELECT row_no, count(*) AS n_nonzero, sum(occurrences) AS n_known,
            string_agg(term_index || ':' || occurrences, ' ' ORDER BY term_index) AS vector
        FROM cells GROUP BY row_no
    )
    SELECT id, if(terms IS NULL, NULL, coalesce(vector, '')) AS vector,
        CAST(if(terms IS NULL, NULL, coalesce(n_nonzero, 0)) AS INT) AS n_nonzero,
        CAST(if(terms IS NULL, NULL, coalesce(n_known, 0)) AS INT) AS n_known
    FROM bags LEFT JOIN vectors USING (row_no)"""

_LABEL = select_by_classifier("positive", "negative")

TERM_LABEL_ASSOCIATION = f"""
    WITH holding AS (
        SELECT classifier, term, sum({_LABEL}) AS a, sum(1 - {_LABEL}) AS b
        FROM {_TERM_COUNTS}, {CLASSIFIERS}
        WHERE term IN (SELECT term FROM ({FIT_VOCABULARY})) GROUP BY ALL
    ), totals AS (
        SELECT classifier, sum({_LABEL}) AS ones, sum(1 - {_LABEL}) AS zeros
        FROM {LABELED_EXAMPLES}, {CLASSIFIERS} GROUP BY ALL
    )
    SELECT classifier, term, CAST(a AS BIGINT) AS n_with_label,
        CAST(b AS BIGINT) AS n_without_label,
        (a + b + c + d) * pow(a * d - b * c, 2)
            / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
        CAST(sign(a * d - b * c) AS INT) AS direction
    FROM (SELECT *, ones - a AS c, zeros - b AS d FROM holding JOIN totals USING (classifier))"""
