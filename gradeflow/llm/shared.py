"""Broadcasting of bounded-size models to executors."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast[Value]:
    """A broadcast value serialized together with its class, so executors do not need this package installed.

    Each Python worker deserializes the value once and caches it across tasks.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The broadcast value, deserialized on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
