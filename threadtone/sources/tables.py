"""Plain Parquet tables that are overwritten in full, with rejected input quarantined alongside."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, split, when
from pyspark.sql.types import StructType

from threadtone.folders import StoragePath
from threadtone.plans.literals import create_literal_table
from threadtone.schemas import STRING, build_schema
from threadtone.sources.outputs import OutputStore, get_history_folder

QUARANTINE_SCHEMA = build_schema(source_file=STRING, line_text=STRING, reason=STRING)
SUCCESS_MARKER = "_SUCCESS"


class StoredTable:
    """The Parquet file or folder at ``path``. Rejected lines go to ``<path>.quarantine``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._rows = StoragePath(spark, path)
        self._quarantine = self._rows.parent / f"{self._rows.name}.quarantine"
        self._outputs = OutputStore(self._rows.parent, get_history_folder(self._rows))

    def exists(self) -> bool:
        """Return whether the table's path exists, even if the write is incomplete."""
        if self._rows.exists():
            return True
        self._outputs.finish_replacing()
        return self._rows.exists()

    def is_complete(self) -> bool:
        """Return whether a write completed. Partial output of a failed write does not count."""
        return self.exists() and (
            self._rows.is_file() or (self._rows / SUCCESS_MARKER).exists()
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._rows.read_parquet(self.schema).select(*self.schema.names)

    def read_quarantine(self) -> DataFrame:
        """Return the lines rejected by the last :meth:`ingest`, with source file and reason."""
        return self._quarantine.read_parquet(QUARANTINE_SCHEMA)

    def write(self, df: DataFrame, overwrite: bool = False) -> None:
        """Write ``df``. A complete table is replaced only if ``overwrite`` is set."""
        self._check_replaceable(overwrite)
        with self._outputs.replacing(self._rows.name) as staging_dir:
            df.write.parquet((staging_dir / self._rows.name).path)

    def ingest(self, parsed_df: DataFrame, overwrite: bool = False) -> DataFrame:
        """Write the valid rows of ``parsed_df``, quarantine the rest, and return the table.

        ``parsed_df`` has the table's columns and those of :data:`QUARANTINE_SCHEMA`; ``reason`` is
        null for valid rows.
        """
        self._check_replaceable(overwrite)
        with self._outputs.replacing(
            self._quarantine.name, self._rows.name
        ) as staging_dir:
            valid_dir, rejected_df = _write_and_split_rejected(
                parsed_df, self.schema, staging_dir / "parsed-lines"
            )
            (staging_dir / self._quarantine.name).store(rejected_df)
            valid_dir.move_to(staging_dir / self._rows.name)
        return self.read()

    def _check_replaceable(self, overwrite: bool) -> None:
        if not overwrite and self.is_complete():
            raise FileExistsError(
                f"{self.path} already holds a table; ask to overwrite it"
            )


def _write_and_split_rejected(
    parsed_df: DataFrame, schema: StructType, folder: StoragePath
) -> tuple[StoragePath, DataFrame]:
    """Write a dump in one pass; return the completed valid table's path and the rejected rows.

    The table cannot have extra columns, so rejection details are packed into its first string
    column for the write.
    """
    payload_column = next(field.name for field in schema if field.dataType == STRING)
    payload_fields = ("reason", "source_file", "line_text")
    is_valid = isnull("reason")
    payload = concat_ws("\n", *payload_fields)
    routed_df = parsed_df.withColumn(
        payload_column, when(is_valid, col(payload_column)).otherwise(payload)
    )
    routed_df = routed_df.select(*schema.names, is_valid.alias("usable"))
    routed_df.write.parquet(folder.path, partitionBy="usable")

    valid_dir = folder / "usable=true"
    rejected_dir = folder / "usable=false"
    if valid_dir.exists():
        (valid_dir / SUCCESS_MARKER).write_text("")
    else:
        valid_dir.store(create_literal_table(folder.spark, [], schema))
    rejected_dir.make_folder()
    parts = split(payload_column, "\n", len(payload_fields))
    columns = (
        parts[payload_fields.index(name)].alias(name)
        for name in QUARANTINE_SCHEMA.names
    )
    return valid_dir, rejected_dir.read_parquet(schema).select(*columns)


class LoadResult(NamedTuple):
    """A table's rows, and whether this load had to convert them from the dump."""

    rows: DataFrame
    converted: bool


def load_or_convert(
    table: StoredTable, parse_dump: Callable[[], DataFrame]
) -> LoadResult:
    """Read the table's Parquet copy if it is complete; otherwise convert its dump and save it.

    Only a missing or incomplete copy triggers a conversion. A corrupt or unreadable one
    intentionally fails the read.
    """
    if table.is_complete():
        return LoadResult(table.read(), converted=False)
    return LoadResult(table.ingest(parse_dump()), converted=True)
