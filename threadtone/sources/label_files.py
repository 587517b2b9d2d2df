"""Read manually created CSV label files, each with its own header.

Spark's CSV reader applies one column order to all files and silently repairs bad quoting. This
module reads all files as text in one scan, and joins each line to its own file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collate,
    concat,
    get,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from threadtone.plans.skew import lookup_join
from threadtone.schemas import LABELS_SCHEMA
from threadtone.sources.json_dumps import is_blank
from threadtone.sources.tables import StoredTable

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
VALID_CSV_LINE_PATTERN = rf"^(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+\z"


def parse_label_files(
    spark: SparkSession, path: str, schema: StructType = LABELS_SCHEMA
) -> DataFrame:
    """Return one row per data line under ``path``, with the string columns of ``schema``.

    Columns are matched by header name, ignoring case. Missing and empty fields are null. Lines with
    invalid quoting get the ``reason`` ``bad_quoting``; a file's first valid line is its header.
    """
    line = col("value")
    # Within an input split, the generated ids preserve line order.
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .where(~is_blank(line))
        .select(
            col("_metadata.file_path").alias("source_file"),
            line.alias("line_text"),
            when(~line.rlike(VALID_CSV_LINE_PATTERN), "bad_quoting").alias("reason"),
            position.alias("position"),
        )
    )
    header_names = _split_csv_line(
        lower(collate("header.line_text", "UNICODE")).cast("string")
    )
    headers_df = (
        lines_df.where(isnull("reason"))
        .groupBy("source_file")
        .agg(F.min(struct("position", "line_text")).alias("header"))
        .select(
            "source_file",
            col("header.position").alias("header_position"),
            *(
                array_position(header_names, name).alias(f"{name}_at")
                for name in schema.names
            ),
        )
    )
    value_columns = (
        nullif(get("fields", col(f"{name}_at").cast("int") - 1), lit("")).alias(name)
        for name in schema.names
    )
    return (
        lookup_join(lines_df, headers_df, "source_file", "left")
        .where(~col("position").eqNullSafe(col("header_position")))
        .withColumn("fields", _split_csv_line(col("line_text")))
        .select(*value_columns, "source_file", "line_text", "reason")
    )


def ingest_label_files(
    path: str, table: StoredTable, overwrite: bool = False
) -> DataFrame:
    """Ingest label files into ``table``, quarantine invalid lines, and return the stored rows."""
    return table.ingest(parse_label_files(table.spark, path, table.schema), overwrite)


def _split_csv_line(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({CSV_FIELD_PATTERN})"), 1
    )
    return transform(raw_fields, unquote)
