"""Restore raw files from archive tables that store one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct, url_encode

from threadtone.plans.sizing import repartition_if_small
from threadtone.sources.json_dumps import is_blank
from threadtone.sources.label_files import VALID_CSV_LINE_PATTERN

LINES_PER_PART = 1_000_000


def restore_json_dump(
    lines_df: DataFrame, path: str, compression: str = "bzip2"
) -> str:
    """Write the lines to a new folder and return its path.

    JSON lines are independent, so each task writes its own file regardless of the original's size.
    """
    repartition_if_small(lines_df).select("line_text").write.text(
        path, compression=compression
    )
    return path


def restore_csv_files(lines_df: DataFrame, path: str) -> str:
    """Write one file per ``file_name``, in ``line_id`` order, and return the folder's path.

    Each file is written by a single task. :func:`restore_csv_parts` has no such limit.
    """
    return _write_files(lines_df.withColumn("part", lit(0)), path)


def restore_csv_parts(
    lines_df: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write each file in parts of at most ``lines_per_part``, and return the folder's path.

    CSV lines cannot be parsed without their file's header, so it is copied to each subsequent part.
    """
    line = col("line_text")
    part = call_function("div", col("line_id"), lit(lines_per_part))
    part_lines_df = lines_df.select(
        "file_name", part.alias("part"), "line_id", "line_text"
    )
    headers_df = (
        lines_df.where(~is_blank(line) & line.rlike(VALID_CSV_LINE_PATTERN))
        .groupBy("file_name")
        .agg(F.min(struct("line_id", "line_text")).alias("header"))
    )
    parts_df = part_lines_df.select("file_name", "part").distinct()
    part_headers_df = parts_df.join(headers_df, "file_name").select(
        "file_name", "part", "header.*"
    )
    return _write_files(
        part_lines_df.union(part_headers_df.where(col("part") > part)), path
    )


def _write_files(lines_df: DataFrame, path: str) -> str:
    (
        lines_df.withColumn("file", url_encode("file_name"))
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "line_id")
        .select("file", "part", "line_text")
        .write.partitionBy("file", "part")
        .text(path)
    )
    return path
