"""Lossless reading and writing of standard CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadtone.schemas import STRING, build_schema

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker absent from the data, unquoted empty fields read as null and quoted ones as "".
UNUSED_NULL_MARKER = chr(0xFFFF)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as one CSV file per partition, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring column order and extra columns.

    Quoted values may span lines, so files are read in parallel but are not splittable. Mismatched
    headers across files and values of the wrong type fail the read.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=UNUSED_NULL_MARKER
    )
    header = reader.csv(path, header=False).first()
    string_schema = build_schema(
        **{UNUSED_NULL_MARKER if name is None else name: STRING for name in header}
    )
    raw_df = reader.csv(path, string_schema, header=True, enforceSchema=False)
    return raw_df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))
