"""Queries that clean and tokenize comments and extract n-grams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, posexplode, size

from threadtone.forum import Forum
from threadtone.functions import text
from threadtone.operators import ngrams
from threadtone.plans.sizing import repartition_if_small, estimate_term_partitions

# Stories with more text than this are salted into slices to limit skew.
SLICE_BYTES = 256 << 10

# Repartition by story before tokenizing, because the terms are many times larger than the text.
# Only terms of salted stories are shuffled, as ``shared_term``, to deduplicate them across slices.
TERMS_PER_STORY = """
WITH kept AS (
    SELECT strip_prefix(link_id) AS submission_id, body
    FROM comments
    WHERE link_id IS NOT NULL AND body NOT LIKE '&gt;%' AND body NOT LIKE '%/s%'
), large AS (
    SELECT submission_id, ceil(sum(octet_length(body) + 1) / {slice_bytes}) AS slices
    FROM kept
    GROUP BY submission_id
    HAVING slices > 1
), sliced AS (
    SELECT /*+ BROADCAST(large) */ submission_id, body,
           pmod(xxhash64(spark_partition_id(), body), slices) AS slice
    FROM kept LEFT JOIN large USING (submission_id)
), texts AS (
    SELECT submission_id, slice, body, count(*) AS repeats
    FROM (SELECT /*+ REPARTITION({tasks}, submission_id, slice) */ * FROM sliced)
    GROUP BY submission_id, slice, body
    SORT BY submission_id, slice
), bags AS (
    SELECT submission_id, slice, repeats, feature_terms(body) AS terms FROM texts
), per_slice AS (
    SELECT submission_id, slice, sum(repeats) AS n_comments, sum(repeats * size(terms)) AS n_terms,
           array_distinct(flatten(collect_list(terms))) AS terms
    FROM bags
    GROUP BY submission_id, slice
), parts AS (
    SELECT submission_id, shared_term, if(place = 0, n_comments, 0) AS n_comments,
           if(place = 0, n_terms, 0) AS n_terms, n_distinct_terms
    FROM (SELECT *, if(slice IS NULL, size(terms), 1) AS n_distinct_terms FROM per_slice)
    LATERAL VIEW OUTER posexplode(if(slice IS NULL, array(''), terms)) AS place, shared_term
), merged AS (
    SELECT submission_id, sum(n_comments) AS n_comments, sum(n_terms) AS n_terms,
           max(n_distinct_terms) AS n_distinct_terms
    FROM (SELECT /*+ REPARTITION({tasks}, submission_id, shared_term) */ * FROM parts)
    GROUP BY submission_id, shared_term
), per_story AS (
    SELECT submission_id, sum(n_comments) AS n_comments, sum(n_terms) AS n_terms,
           sum(n_distinct_terms) AS n_distinct_terms
    FROM merged
    GROUP BY submission_id
)
SELECT submission_id, n_comments * copies AS n_comments, n_terms * copies AS n_terms,
       n_distinct_terms
FROM per_story
JOIN (SELECT id, count(*) AS copies FROM submissions GROUP BY id) ON id = submission_id
"""


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(Forum(spark, data_dir).comments)


def text_strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line breaks, Markdown and URLs from each comment body."""
    cleaned = text.strip_markup(col("body"))
    return _comments(spark, data_dir).select("id", cleaned.alias("cleaned"))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment into lowercase tokens and count its words and punctuation marks."""
    return (
        _comments(spark, data_dir)
        .withColumn("tokens", text.tokens(col("body")))
        .withColumn("n_marks", array_size(F.filter("tokens", text.is_mark)))
        .select(
            "id",
            array_join("tokens", " ").alias("parsed_text"),
            (array_size("tokens") - col("n_marks")).alias("n_words"),
            "n_marks",
        )
    )


def text_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per punctuation-delimited phrase, numbered within its comment."""
    return (
        _comments(spark, data_dir)
        .select("id", posexplode(text.phrases(col("body"))).alias("place", "words"))
        .select(
            "id",
            (col("place") + 1).alias("phrase_no"),
            array_join("words", " ").alias("phrase"),
            size("words").alias("n_words"),
        )
    )


def text_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's parsed text, unigrams, bigrams and trigrams."""
    cleaned = _comments(spark, data_dir).withColumn(
        "cleaned", text.sanitize(col("body"))
    )
    return cleaned.select("id", "cleaned.*")


def text_feature_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's tab-separated feature terms and term count."""
    terms_df = _comments(spark, data_dir).withColumn(
        "bag", text.feature_terms(col("body"))
    )
    return terms_df.select(
        "id", array_join("bag", "\t").alias("terms"), array_size("bag").alias("n_terms")
    )


def text_narrow_url_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each comment's words using the narrow URL pattern, which removes only the URL.

    The word count under the default pattern is included for comparison.
    """
    body = col("body")
    return (
        _comments(spark, data_dir)
        .withColumn("words", text.words(body, url=text.NARROW_URL))
        .select(
            "id",
            array_join("words", " ").alias("unigrams"),
            array_size("words").alias("n_words"),
            array_size(text.words(body)).alias("n_words_default"),
        )
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the unigrams, bigrams and trigrams found in at least ten comments."""
    return ngrams.count_ngrams(Forum(spark, data_dir).comments)


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct n-gram counts for vocabulary sizing."""
    return ngrams.distinct_ngrams_by_month(Forum(spark, data_dir).comments)


def sql_views_and_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct feature terms per story using Spark SQL."""
    forum = Forum(spark, data_dir)
    forum.register_views()
    num_partitions = estimate_term_partitions(forum.comments)
    return spark.sql(
        TERMS_PER_STORY.format(tasks=num_partitions, slice_bytes=SLICE_BYTES)
    )
