"""Registry of queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from lotline.queries import (
    addresses,
    geocoding,
    parcels,
    permits,
    places,
    predictions,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        geocoding,
        permits,
        addresses,
        parcels,
        places,
        upkeep,
        streams,
        predictions,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
