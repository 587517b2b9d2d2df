"""Export the standard reports as CSV, and read reports back."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, regexp_extract, when

from threadtone.folders import StoragePath
from threadtone.operators.reports import REPORT_KEYS
from threadtone.plans.concurrency import map_concurrently
from threadtone.schemas import DOUBLE, STRING, build_schema
from threadtone.sources.csv_files import read_csv, write_csv
from threadtone.sources.outputs import OutputStore

COMBINED_REPORTS_FOLDER = "all_reports.parquet"
SHARE_COLUMNS = ("pos_prob", "neg_prob")
# Dates with known bad data, excluded from time series.
EXCLUDED_DATES = (date(2018, 12, 31),)
# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69


def write_reports(reports_df: DataFrame, report_dir: str) -> DataFrame:
    """Replace the CSV folder ``report_dir/<report>`` of each report, and return the stored rows.

    ``reports_df`` is materialized once as Parquet; the CSV files are exported from that table.
    """
    folder = StoragePath(reports_df.sparkSession, report_dir)
    with OutputStore(folder).replacing(
        COMBINED_REPORTS_FOLDER, *REPORT_KEYS
    ) as staging_dir:
        export_reports(
            (staging_dir / COMBINED_REPORTS_FOLDER).store(reports_df), staging_dir
        )
    return (folder / COMBINED_REPORTS_FOLDER).read_parquet(reports_df.schema)


def export_reports(
    reports_df: DataFrame, folder: StoragePath, columns: Sequence[str] = SHARE_COLUMNS
) -> None:
    """Write each materialized report to a new CSV folder, with its key and ``columns``."""

    def export_report(report: str) -> None:
        key = col("group_key").alias(REPORT_KEYS[report].name)
        df = reports_df.where(col("report") == report).select(key, *columns)
        write_csv(df, (folder / report).path)

    map_concurrently(folder.spark, export_report, REPORT_KEYS)


def read_report(spark: SparkSession, report_dir: str, report: str) -> DataFrame:
    """Read an exported CSV report with typed key, ``pos_prob`` and ``neg_prob`` columns."""
    key = REPORT_KEYS[report]
    schema = build_schema(**{key.name: key.dataType}, pos_prob=DOUBLE, neg_prob=DOUBLE)
    return read_csv(spark, f"{report_dir}/{report}", schema)


def read_daily_series(
    spark: SparkSession, path: str, excluded_dates: Sequence[date] = EXCLUDED_DATES
) -> DataFrame:
    """Read and clean a spreadsheet-format daily report (``1/5/19``, ``pos_pred``, ``neg_pred``)."""
    raw_df = read_csv(
        spark, path, build_schema(date=STRING, pos_pred=DOUBLE, neg_pred=DOUBLE)
    )
    series_df = raw_df.select(
        parse_short_date(col("date")).alias("date"),
        col("pos_pred").alias("pos_prob"),
        col("neg_pred").alias("neg_prob"),
    )
    return exclude_dates(series_df, excluded_dates)


def exclude_dates(
    series_df: DataFrame, dates: Sequence[date] = EXCLUDED_DATES
) -> DataFrame:
    """Drop the rows whose ``date`` is in ``dates``. Rows with a null date are kept."""
    return series_df.where(isnull("date") | ~col("date").isin(*dates))


def parse_short_date(text: Column) -> Column:
    """Parse a month/day/two-digit-year date, returning null if it is invalid."""
    month, day, year = (
        regexp_extract(text, r"^(\d\d?)/(\d\d?)/(\d\d)\z", group).try_cast("int")
        for group in (1, 2, 3)
    )
    full_year = year + when(year < CENTURY_PIVOT, 2000).otherwise(1900)
    return concat_ws("-", full_year, month, day).try_cast("date")
