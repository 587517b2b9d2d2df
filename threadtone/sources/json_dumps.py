"""Strict, typed parsing of compressed or uncompressed JSON Lines dumps.

Dumps are read as text, and each line is decoded once and validated field by field against the
declared schema. See :mod:`threadtone.sources.json_records` for why Spark's JSON reader is not used.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from threadtone.schemas import BIGINT, STRING
from threadtone.sources.json_records import infer_field_types, parse_records
from threadtone.sources.tables import StoredTable


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the non-blank lines under ``path`` into ``line_text`` and ``source_file`` columns.

    Pass ``spark.read`` or ``spark.readStream``. Large bzip2 files are split across tasks.
    """
    return (
        reader.text(path, recursiveFileLookup=True)
        .selectExpr("value AS line_text", "_metadata.file_path AS source_file")
        .where(~is_blank(col("line_text")))
    )


def extract_top_level_fields(line: Column) -> Column:
    """Return each top-level ``field`` and its ``json_type``, or null if not one JSON object."""

    @arrow_udf("array<struct<field: string, json_type: string>>")
    def describe(lines: pa.Array) -> pa.Array:
        return infer_field_types(lines)

    return describe(line)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed columns of ``schema`` and a rejection ``reason``, null for valid lines.

    The first matching reason is reported: ``malformed`` (not exactly one JSON object), ``no_id``
    (``id`` is not a non-empty string) or ``bad_type`` (a field is present with the wrong type).
    Correctly typed fields are populated even on rejected lines.
    """
    if any(field.dataType not in (STRING, BIGINT) for field in schema):
        raise TypeError("dumps hold only string and bigint columns")
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(StructType([*schema]).add("reason", STRING))
    def decode_json(json_lines: pa.Array) -> pa.Array:
        return parse_records(json_lines, arrow_schema)

    return lines.withColumn("_record", decode_json("line_text")).select(
        *lines.columns, "_record.*"
    )


def parse_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the dump at ``path`` and parse its non-blank lines with :func:`parse_lines`."""
    return parse_lines(read_lines(spark.read, path), schema)


def ingest_dump(
    dump_path: str, table: StoredTable, overwrite: bool = False
) -> DataFrame:
    """Ingest a dump into ``table``, quarantine invalid lines, and return the stored rows."""
    return table.ingest(parse_dump(table.spark, dump_path, table.schema), overwrite)
