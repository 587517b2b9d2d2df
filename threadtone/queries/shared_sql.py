"""Building blocks of the DuckDB statements that the queries are tested against.

The statements are deliberately naive: they pair every row and use none of the library's patterns.
"""

from threadtone.functions.fields import STATES

WHITESPACE_CHARS = r"\x09-\x0d\x1c-\x20\x85\p{Z}"
GREEDY_URL_PATTERN = r"(?s)(https?://|www\.).*\.[a-z]*"
NARROW_URL_PATTERN = rf"(https?://|www\.)[^{WHITESPACE_CHARS}]*"
IS_ELIGIBLE = "body NOT LIKE '&gt;%' AND body NOT LIKE '%/s%'"
SENTIMENT_AGGREGATES = (
    "count(*) AS n_comments, avg(is_positive) AS pos_prob, avg(is_negative) AS neg_prob"
)
CLASSIFIERS = "(VALUES ('positive'), ('negative')) AS classifiers(classifier)"

COMMENT_FIELDS = (
    "id",
    "body",
    "link_id",
    "created_utc",
    "author_flair_text",
    "score",
    "author",
    "parent_id",
    "retrieved_on",
)
STORY_FIELDS = ("id", "title", "score", "created_utc", "retrieved_on")
INTEGER_FIELDS = ("created_utc", "score", "retrieved_on")

# DuckDB's parser allows trailing commas, NaN and Infinity, which JSON does not.
IS_JSON_OBJECT = r"""(
    json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'))"""


def select_by_classifier(positive: str, negative: str) -> str:
    """The value that belongs to the row's classifier."""
    return f"if(classifier = 'positive', {positive}, {negative})"


def utc_day(seconds: str) -> str:
    """The UTC day of epoch seconds."""
    return f"""(DATE '1970-01-01' + CAST(floor(
        if({seconds} BETWEEN -62135596800 AND 253402300799, {seconds}, NULL) / 86400) AS INT))"""


def utc_month(seconds: str) -> str:
    """The first day of the UTC day's month."""
    return f"CAST(date_trunc('month', {utc_day(seconds)}) AS DATE)"


def state_of(flair: str) -> str:
    """The state that a flair names."""
    return f"if({flair} IN {STATES}, {flair}, 'not_state')"


def parse_label_number(label: str) -> str:
    """The number that a hand label spells, if any."""
    number = rf"regexp_extract({label}, '^[\s\v]*([+-]?[0-9]+\.?[0-9]*)[\s\v]*$', 1)"
    return f"try_cast({number} AS DECIMAL(38, 30))"


def label_class(label: str) -> str:
    """1, -1 or 0 for a hand label."""
    return f"CASE {parse_label_number(label)} WHEN 1 THEN 1 WHEN -1 THEN -1 ELSE 0 END"


def tokenize(source: str, text: str = "body", url: str = GREEDY_URL_PATTERN) -> str:
    """``source`` with ``cleaned`` and the lists ``tokens``, ``uni``, ``bi``, ``tri``, ``terms``."""
    return rf"""(
        WITH cleaned_rows AS (
            SELECT *, regexp_replace(
                regexp_replace(translate({text}, chr(10) || chr(9), '  '),
                               '(?s)__|[*#\[\]]|\((https?:|www\.).*?\)', '', 'g'),
                '{url}', '', 'g') AS cleaned
            FROM {source}
        ), token_rows AS (
            SELECT *, regexp_extract_all(
                regexp_replace(
                    lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)),
                                         '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
                    '[{WHITESPACE_CHARS}]', ' ', 'g'),
                '[?.,!:;]|[^ ]*[^ ?.,!:;]') AS tokens
            FROM cleaned_rows
        ), word_rows AS (
            SELECT *, [if(t IN ('?', '.', ',', '!', ':', ';'), NULL, t) FOR t IN tokens] AS slots
            FROM token_rows
        ), ngram_rows AS (
            SELECT *,
                [t FOR t IN slots IF t IS NOT NULL] AS uni,
                [z[1] || '_' || z[2] FOR z IN list_zip(slots, slots[2:])
                 IF z[1] || z[2] IS NOT NULL] AS bi,
                [z[1] || '_' || z[2] || '_' || z[3] FOR z IN list_zip(slots, slots[2:], slots[3:])
                 IF z[1] || z[2] || z[3] IS NOT NULL] AS tri
            FROM word_rows
        ), whole_rows AS (
            SELECT *, if(cleaned IS NULL, NULL,
                         [{join_with_spaces("uni")}, {join_with_spaces("bi")}, {join_with_spaces("tri")}]) AS whole
            FROM ngram_rows
        )
        SELECT *, if(cleaned IS NULL, NULL,
                     whole || flatten([string_split(s, ' ') FOR s IN whole])) AS terms
        FROM whole_rows)"""


def join_with_spaces(items: str) -> str:
    """A list joined by spaces: empty for an empty list, and null for null."""
    return f"if(len({items}) = 0, '', array_to_string({items}, ' '))"


def explode_ngrams(source: str, keep: str) -> str:
    """One row per n-gram of a tokenized ``source``: the columns ``keep``, ``n`` and ``ngram``."""
    return f"""(
        SELECT * EXCLUDE (ngrams), unnest(ngrams) AS ngram
        FROM (SELECT {keep}, unnest([1, 2, 3]) AS n, unnest([uni, bi, tri]) AS ngrams
              FROM {source}))"""


def score_texts(source: str, text: str = "body") -> str:
    """Margins, probabilities and flags of each distinct text in ``source``, under every model."""
    texts = f"(SELECT DISTINCT {text} FROM {source} WHERE {text} IS NOT NULL)"
    return f"""(
        WITH texts AS MATERIALIZED (
            SELECT {text}, terms, row_number() OVER () AS text_no FROM {tokenize(texts, text)}
        ), sums AS (
            SELECT text_no, model_name, sum(pos_weight) AS pos_sum, sum(neg_weight) AS neg_sum
            FROM (SELECT text_no, unnest(terms) AS term FROM texts) JOIN saved_weights USING (term)
            GROUP BY ALL
        )
        SELECT {text}, model_name,
            pos_intercept + coalesce(pos_sum, 0) AS pos_margin,
            neg_intercept + coalesce(neg_sum, 0) AS neg_margin,
            1 / (1 + exp(-pos_margin)) AS p_pos, 1 / (1 + exp(-neg_margin)) AS p_neg,
            CAST(p_pos > 0.2 AS INT) AS is_positive, CAST(p_neg > 0.25 AS INT) AS is_negative
        FROM (SELECT * EXCLUDE (terms) FROM texts, saved_models)
        LEFT JOIN sums USING (text_no, model_name))"""


def pairs(comments: str = "forum_comments", stories: str = "submissions") -> str:
    """Every comment row with every row of its story."""
    return f"""(
        SELECT c.id AS comment_id, s.id AS submission_id, body, c.created_utc AS created_time,
            author_flair_text AS com_state, c.score AS c_score, title AS post_title,
            s.score AS s_score, author, {state_of("author_flair_text")} AS state,
            {utc_day("c.created_utc")} AS date, {utc_month("c.created_utc")} AS month,
            c.retrieved_on, s.created_utc AS story_time
        FROM {comments} c JOIN {stories} s ON substr(link_id, 4) = s.id)"""


def scored(
    comments: str = "forum_comments",
    stories: str = "submissions",
    keep: str = IS_ELIGIBLE,
) -> str:
    """The pairs that meet ``keep``, scored by the current model."""
    return f"""(
        SELECT * FROM {pairs(comments, stories)} JOIN {score_texts(comments)} USING (body)
        WHERE model_name = 'current' AND {keep})"""


def parsed_lines(lines: str, fields: tuple[str, ...]) -> str:
    """Archived JSON lines with their typed ``fields`` and their ``status``."""

    def value(name: str) -> str:
        kind = f"json_type(record, '$.{name}')"
        text = f"(record ->> '$.{name}')"
        if name not in INTEGER_FIELDS:
            return f"if({kind} = 'VARCHAR', {text}, NULL) AS {name}"
        return f"try_cast(if(regexp_full_match({text}, '-?[0-9]+'), {text}, NULL) AS BIGINT) {name}"

    lost = " OR ".join(
        f"(json_type(record, '$.{f}') <> 'NULL' AND {f} IS NULL)" for f in fields
    )
    return f"""(
        SELECT line_id, file_name, {", ".join(map(value, fields))},
            CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                 WHEN record IS NULL THEN 'malformed'
                 WHEN coalesce(id, '') = '' THEN 'no_id'
                 WHEN {lost} THEN 'bad_type' ELSE 'accepted' END AS status
        FROM (SELECT *, if({IS_JSON_OBJECT}, line_text, NULL) AS record FROM {lines}))"""


def accepted(lines: str, fields: tuple[str, ...]) -> str:
    """The usable records of archived JSON lines."""
    columns = ", ".join(fields)
    return f"(SELECT {columns} FROM {parsed_lines(lines, fields)} WHERE status = 'accepted')"


def deduplicate_by_id(source: str, fields: tuple[str, ...], first: str = "") -> str:
    """The winning row of each id; ``first`` breaks ties in time before the fields do."""
    ranking = ["retrieved_on", *filter(None, [first]), *fields[1:-1]]
    order = ", ".join(f"{name} DESC NULLS LAST" for name in ranking)
    return f"""(
        SELECT * FROM {source} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1)"""


def merged(table: str, lines: str, fields: tuple[str, ...]) -> str:
    """A stored table with a crawl merged in, and each row's ``change``."""
    candidates = f"""(
        SELECT *, true AS is_stored FROM {table}
        UNION ALL SELECT *, false FROM {accepted(lines, fields)})"""
    return f"""(
        SELECT * EXCLUDE (is_stored),
            CASE WHEN is_stored THEN 'kept' WHEN id IN (SELECT id FROM {table}) THEN 'updated'
                 ELSE 'inserted' END AS change
        FROM {deduplicate_by_id(candidates, fields, "is_stored")})"""


SCORED_COMMENTS = scored()

LABELED = f"""(
    SELECT id, body, labeldem, labelgop, labeldjt,
        CAST({label_class("labeldjt")} = 1 AS INT) AS positive,
        CAST({label_class("labeldjt")} = -1 AS INT) AS negative
    FROM labeled_data JOIN forum_comments ON input_id = id)"""

LABELED_EXAMPLES = f"(SELECT * FROM {LABELED} WHERE body IS NOT NULL)"
