"""Reject records for a run's invalid rows, with the columns `source`, `record_key` and `reason`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.wkt import is_unreadable
from lotline.operators.locations import resolved_coordinate


def permit_rejects(resolved: DataFrame) -> DataFrame:
    """Return reject records for resolved permits whose selected coordinates cannot be stored."""
    reason = F.when(F.isnull(resolved_coordinate("y")), "missing_y").otherwise(
        "out_of_range"
    )
    return (
        resolved.filter("rejected")
        .withColumn("reason", reason)
        .selectExpr(
            "'base_permit' AS source", "CAST(base_id AS STRING) AS record_key", "reason"
        )
    )


def orphaned_permit_rejects(resolved: DataFrame, reason: str) -> DataFrame:
    """Return reject records for permits that have no match when re-resolved after a map change."""
    return (
        resolved.filter("source = 'none'")
        .withColumn("reason", F.lit(reason))
        .selectExpr(
            "'base_permit' AS source", "CAST(base_id AS STRING) AS record_key", "reason"
        )
    )


def shape_rejects(polygons: DataFrame) -> DataFrame:
    """Return reject records for shapes in a polygon table whose WKT could not be parsed."""
    return polygons.filter(is_unreadable()).selectExpr(
        "'parcel_shape' AS source",
        "CAST(shape_id AS STRING) AS record_key",
        "status AS reason",
    )
