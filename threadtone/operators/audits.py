"""Pre-run data quality checks: profile the dumps and count the rows joins and filters will drop."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from threadtone.functions.dates import utc_day
from threadtone.functions.fields import (
    is_quote,
    is_valid_label,
    is_sarcasm,
    label_class,
    row_hash,
    strip_prefix,
)
from threadtone.operators.pairing import TARGETS, count_examples
from threadtone.plans.scratch import materialize
from threadtone.plans.sizing import repartition_if_small
from threadtone.plans.skew import lookup_join
from threadtone.sources.json_dumps import (
    is_blank,
    parse_lines,
    extract_top_level_fields,
)


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count each archived file's lines by the status they would get on ingestion."""
    status = when(is_blank(col("line_text")), "blank").otherwise(
        coalesce("reason", lit("accepted"))
    )
    return (
        parse_lines(repartition_if_small(lines), schema)
        .groupBy("file_name", status.alias("status"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .withColumn("share", _share("n_lines", "file_name"))
        .select("file_name", "status", "n_lines", "share", "first_line_id")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute the distribution of JSON types for each top-level field, per ``source``."""
    field_counts = materialize(
        repartition_if_small(lines)
        .withColumn("fields", extract_top_level_fields(col("line_text")))
        .select(
            "source",
            isnotnull("fields").alias("is_object"),
            posexplode_outer("fields").alias("place", "entry"),
        )
        .select("source", "is_object", "place", "entry.*")
        .groupBy("source", "field", "json_type")
        .agg(
            F.count("field").alias("n_lines"),
            count_if(col("is_object") & (zeroifnull("place") == 0)).alias("n_objects"),
        ),
        "field-counts",
    )
    totals = field_counts.groupBy("source").agg(F.sum("n_objects").alias("total"))
    share = (col("n_lines") / col("total")).alias("share")
    return lookup_join(field_counts.where(isnotnull("field")), totals, "source").select(
        "source", "field", "json_type", "n_lines", share
    )


def audit_keys(comments: DataFrame, stories: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each table's null, duplicate and conflicting keys, and its unmatched rows.

    Both sides of each join are first aggregated to one row per key to avoid skew.
    """
    comment_keys, story_keys, label_keys = map(
        _profile_keys, (comments, stories, labels)
    )
    link_counts = comments.groupBy(strip_prefix(col("link_id")).alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    audits = (
        _summarize_keys(
            "forum_comments", comment_keys, link_counts.join(story_keys, "key", "anti")
        ),
        _summarize_keys(
            "submissions", story_keys, story_keys.join(link_counts, "key", "anti")
        ),
        _summarize_keys(
            "labeled_data", label_keys, label_keys.join(comment_keys, "key", "anti")
        ),
    )
    return reduce(DataFrame.unionByName, audits)


def scoring_funnel(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Count comments per day by outcome: the first reason for exclusion from scoring, or ``kept``."""
    body = col("body")
    body_outcome = (
        when(body.isNull(), "null_body")
        .when(is_quote(body), "quote")
        .when(is_sarcasm(body), "sarcasm")
        .otherwise("kept")
    )
    comment_counts = comments.groupBy(
        strip_prefix(col("link_id")).alias("story_key"),
        utc_day(col("created_utc")).alias("date"),
        body_outcome.alias("body_outcome"),
    ).count()
    outcome = when(isnull("id"), "no_story").otherwise(col("body_outcome"))
    return (
        comment_counts.join(
            stories.select("id").distinct(), col("story_key") == col("id"), "left"
        )
        .groupBy("date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_comments"))
        .withColumn("share", _share("n_comments", "date"))
    )


def class_balance(examples: DataFrame) -> DataFrame:
    """Count the examples by their three stances. There are at most 27 combinations."""
    label_cols = {
        "dem_class": "labeldem",
        "gop_class": "labelgop",
        "target_class": "labeldjt",
    }
    return (
        examples.groupBy(
            *(label_class(col(c)).alias(name) for name, c in label_cols.items())
        )
        .agg(count_examples().alias("n_examples"))
        .withColumn("share", _share("n_examples"))
        .withColumn("share_of_target", _share("n_examples", "target_class"))
    )


def rater_agreement(labels: DataFrame) -> DataFrame:
    """Compute inter-rater agreement per stance: how often two ratings of a comment share a class.

    ``alpha`` is Krippendorff's alpha: 1 for perfect agreement and 0 for chance level. Both metrics
    are derived from each comment's class counts, so rating pairs are never generated. Missing and
    invalid labels are excluded.
    """
    classes = {"n_for": 1, "n_against": -1, "n_other": 0}
    rating_class = label_class(col("label"))
    n_ratings = col("ratings")
    total_ratings = F.sum(n_ratings)

    def count_ordered_pairs(counts: Iterable[Column]) -> Column:
        return sum(count.cast("double") * (count - 1) for count in counts)

    observed = (
        F.sum(count_ordered_pairs(map(col, classes)) / (n_ratings - 1)) / total_ratings
    )
    expected = count_ordered_pairs(map(F.sum, classes)) / count_ordered_pairs(
        [total_ratings]
    )
    return (
        labels.where(isnotnull("input_id"))
        .unpivot("input_id", TARGETS, "target", "label")
        .where(is_valid_label(col("label")))
        .groupBy("target", "input_id")
        .agg(
            F.count("*").alias("ratings"),
            *(
                count_if(rating_class == value).alias(name)
                for name, value in classes.items()
            ),
        )
        .where(n_ratings > 1)
        .groupBy("target")
        .agg(
            F.count("*").alias("n_comments"),
            total_ratings.alias("n_ratings"),
            observed.alias("agreement"),
            try_divide(observed - expected, 1 - expected).alias("alpha"),
        )
    )


def _share(count_col: str, *partition_cols: str) -> Column:
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def _profile_keys(table: DataFrame) -> DataFrame:
    """Count rows per key (the first column) and flag keys whose 64-bit row hashes differ."""
    content_hash = row_hash(table.columns)
    return table.groupBy(col(table.columns[0]).alias("key")).agg(
        F.count("*").alias("n_rows"),
        (F.min(content_hash) != F.max(content_hash)).alias("conflicts"),
    )


def _summarize_keys(
    table_name: str, key_stats: DataFrame, unmatched_keys: DataFrame
) -> DataFrame:
    has_key = isnotnull("key")
    n_rows = col("n_rows")
    return (
        key_stats.unionByName(
            unmatched_keys.select(n_rows.alias("n_unmatched")), allowMissingColumns=True
        )
        .agg(
            lit(table_name).alias("table_name"),
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(~has_key, n_rows)).alias("n_null_keys"),
            F.count("key").alias("n_keys"),
            count_if(has_key & (n_rows > 1)).alias("n_repeated_keys"),
            count_if(has_key & col("conflicts")).alias("n_conflicting_keys"),
            F.sum("n_unmatched").alias("n_unmatched"),
        )
        .fillna(0)
    )
