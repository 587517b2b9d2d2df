"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def get_session(app_name: str = "threadtone") -> SparkSession:
    """Return the active session or create a new one.

    Master, memory and shuffle partition settings come from the launcher.
    """
    # Recording a call site for every column expression more than doubles the time to build a plan.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.appName(app_name).getOrCreate()
