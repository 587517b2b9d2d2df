"""Prepare data points for the time series, state maps and score plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadtone.folders import StoragePath
from threadtone.operators.reports import REPORT_KEYS, compare_states
from threadtone.plans.concurrency import map_concurrently
from threadtone.sources.outputs import OutputStore
from threadtone.sources.report_files import read_report, exclude_dates

CHARTS = ("day", "state", "comment_score", "submission_score")
POINTS_SCHEMA = "chart string, x string, series string, y double"
# The source column for each plot series and map series.
PLOT_SERIES = {"positive": "pos_prob", "negative": "neg_prob"}
MAP_SERIES = {"positive": "pos_scaled", "negative": "neg_scaled", "gap": "gap_scaled"}


def build_chart_points(chart: str, report: DataFrame, regions: DataFrame) -> DataFrame:
    """Unpivot the report of the same name as the chart into ``chart``, ``x``, ``series``, ``y``."""
    series = PLOT_SERIES
    if chart == "day":
        report = exclude_dates(report)
    elif chart == "state":
        report, series = compare_states(report, regions), MAP_SERIES
    return report.unpivot(
        [
            lit(chart).alias("chart"),
            col(REPORT_KEYS[chart].name).cast("string").alias("x"),
        ],
        [col(column).alias(name) for name, column in series.items()],
        "series",
        "y",
    )


def prepare_charts(
    spark: SparkSession, report_dir: str, regions: DataFrame, chart_dir: str
) -> DataFrame:
    """Overwrite ``chart_dir/<chart>`` with each chart's data points, and return all points."""
    output_dir = StoragePath(spark, chart_dir)
    with OutputStore(output_dir).replacing(*CHARTS) as staging_dir:

        def write_chart_points(chart: str) -> None:
            points = build_chart_points(
                chart, read_report(spark, report_dir, chart), regions
            )
            points.write.parquet((staging_dir / chart).path)

        map_concurrently(spark, write_chart_points, CHARTS)
    return spark.read.schema(POINTS_SCHEMA).parquet(
        *((output_dir / chart).path for chart in CHARTS)
    )
