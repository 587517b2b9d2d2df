"""Broadcast fitted models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

MAX_MODEL_BYTES = 256 << 20


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model`` with its class definitions, after checking its serialized size."""
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(serialized)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(_PickledModel(serialized))


class _PickledModel:
    """Unpickles as the wrapped model. A plain broadcast would pickle its class by reference only."""

    def __init__(self, serialized: bytes):
        self.packed = serialized

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)
