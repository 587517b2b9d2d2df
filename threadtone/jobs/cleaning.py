"""Clean every comment in a raw dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from threadtone.functions.text import GREEDY_URL, sanitize
from threadtone.schemas import STRING, build_schema
from threadtone.sources.json_dumps import parse_dump
from threadtone.sources.tables import StoredTable

CLEANED_SCHEMA = build_schema(
    id=STRING, parsed_text=STRING, unigrams=STRING, bigrams=STRING, trigrams=STRING
)


def clean_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    url: str = GREEDY_URL,
    overwrite: bool = False,
) -> DataFrame:
    """Write the parsed text and n-grams of each JSON line's ``body``, and return the table.

    Only the body is validated; invalid lines are quarantined as ``malformed`` or ``no_body``.
    The job runs in a single pass with no shuffle.
    """
    reason = when(col("reason") == "malformed", "malformed").when(
        isnull("body"), "no_body"
    )
    parsed = (
        parse_dump(spark, input_dir, build_schema(id=STRING, body=STRING))
        .withColumn("cleaned", sanitize(col("body"), url))
        .select("id", "cleaned.*", "source_file", "line_text", reason.alias("reason"))
    )
    return StoredTable(spark, output_dir, CLEANED_SCHEMA).ingest(parsed, overwrite)
