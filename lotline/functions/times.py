"""Helpers for local wall-clock timestamps that are independent of time zone settings."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the same wall-clock time as `timestamp`."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.expr(
        f"CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp_col}))"
    )
