"""Broadcast this package's objects to executors that don't have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` with its class definitions. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles to its value. Needed because Spark pickles classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
