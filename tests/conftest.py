import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_forum import write_edge_case_forum

# JVM options tuned for running thousands of short jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Results must not depend on the host's charset, locale or time zone.
NON_DEFAULT_LOCALE_JVM_OPTIONS = "-Dfile.encoding=US-ASCII -Duser.language=tr"
NON_UTC_TIME_ZONE = "Pacific/Auckland"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{FAST_STARTUP_JVM_OPTIONS} {NON_DEFAULT_LOCALE_JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", NON_UTC_TIME_ZONE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_forum() -> str:
    """Return the path to about 10,000 generated comments, enough to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_forum(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small forum dataset in which nearly every row is an edge case."""
    return write_edge_case_forum(tmp_path_factory.mktemp("odd_forum"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
