"""Broadcast large read-only objects, such as models, to the Python workers."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def cache_per_worker(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast `value`, which must be of bounded size, and return a getter for use in tasks.

    Each worker deserializes the value once and reuses it across tasks, along with any state it has cached.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value.pop("packed"))
        return broadcast.value["value"]

    return get_value
