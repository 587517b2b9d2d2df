"""Start streaming queries and await their termination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Caps the micro-batch size so that a large backlog is processed incrementally.
MAX_BYTES_PER_BATCH = 64 << 30
# With dynamic allocation, a cluster may have very few cores when a query starts.
MIN_CLUSTER_PARTITIONS = 200

# Use RocksDB because the default state store keeps state on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, up to ``max_bytes`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, job_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``job_dir``.

    ``trigger_interval`` is a duration such as ``"1 minute"``. Without one, the query processes all
    available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def start_stateful(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """:func:`start` a query with unbounded state, using a disk-backed state store.

    The state partition count is fixed on the first run, so use at least one per cluster core. A
    query copies the session config when it starts, so these defaults are set only during startup.
    Values set explicitly on the session take precedence.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS
    num_partitions = str(max(sc.defaultParallelism, min_partitions))
    defaults = {"spark.sql.shuffle.partitions": num_partitions, **STATE_STORE_CONFIG}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return start(writer, job_dir, trigger_interval)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising if it failed. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
