"""Interpolate coordinates for unmapped house numbers from their mapped neighbours."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotline.functions.addresses import parse_house_number
from lotline.functions.points import is_valid_point
from lotline.functions.text import is_blank, trim_or_empty
from lotline.operators.addresses import address_points
from lotline.operators.partitioning import skew_join
from lotline.operators.recovery import SITE_TO_PERMIT_NAMES
from lotline.sources.scratch import materialize

# Split streets into buckets of this many house numbers to avoid one large sort for a long street.
HOUSE_NUMBER_BUCKET_SIZE = 1024


def street_anchors(sites: DataFrame) -> DataFrame:
    """Return `side, number, object_id, x, y` for deduplicated sites with a plain house number and a valid point."""
    points = address_points(
        sites, "house", "unit", "pre_dir", "street", "suffix_dir", "community"
    )
    buildings = points.filter(is_blank("unit") & is_valid_point()).withColumnsRenamed(
        SITE_TO_PERMIT_NAMES
    )
    return _with_street_side(buildings, "object_id", "x", "y")


def interpolate_house_numbers(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Interpolate a point for each permit that has a lower and a higher anchor on its side of the street."""
    permit_addresses = materialize(_with_street_side(permits, "base_id"))
    anchors = street_anchors(sites).selectExpr(
        "side", "number", "struct(number, object_id, x, y) AS anchor"
    )
    house_numbers = (
        anchors.unionByName(permit_addresses.drop("base_id"), allowMissingColumns=True)
        .groupBy("side", "number")
        .agg(F.max("anchor").alias("anchor"))
    )
    bounds = _with_neighbours(materialize(house_numbers)).dropna(
        subset=["lower", "upper"]
    )
    fraction = "(number - lower.number) / (upper.number - lower.number)"
    return skew_join(permit_addresses, bounds, ["side", "number"]).selectExpr(
        "base_id",
        "lower.object_id AS lower_id",
        "upper.object_id AS upper_id",
        *(
            f"lower.{axis} + {fraction} * (upper.{axis} - lower.{axis}) AS {axis}"
            for axis in "xy"
        ),
    )


def _with_street_side(addresses: DataFrame, *columns: str) -> DataFrame:
    parsed = addresses.withColumn("number", parse_house_number("addr_number")).dropna(
        subset=["number", "street", "city"]
    )
    directions = [trim_or_empty(name).alias(name) for name in ("pre_dir", "post_dir")]
    side = F.struct("city", "street", *directions, F.expr("number % 2 AS parity"))
    return parsed.select(side.alias("side"), "number", *columns)


def _with_neighbours(house_numbers: DataFrame) -> DataFrame:
    """Find the nearest anchors strictly below and above each number in its bucket, falling back to other buckets."""
    house_numbers = house_numbers.selectExpr(
        "*", f"number DIV {HOUSE_NUMBER_BUCKET_SIZE} AS stretch"
    )
    side_window = Window.partitionBy("side")
    bucket_window = Window.partitionBy("side", "stretch")
    buckets = (
        house_numbers.groupBy("side", "stretch")
        .agg(F.min("anchor").alias("lowest"), F.max("anchor").alias("highest"))
        .withColumn(
            "before",
            F.max("highest").over(
                _preceding_rows_window(side_window, F.asc("stretch"))
            ),
        )
        .withColumn(
            "after",
            F.min("lowest").over(
                _preceding_rows_window(side_window, F.desc("stretch"))
            ),
        )
    )
    return house_numbers.join(buckets, ["side", "stretch"]).select(
        "side",
        "number",
        F.coalesce(
            F.max("anchor").over(
                _preceding_rows_window(bucket_window, F.asc("number"))
            ),
            "before",
        ).alias("lower"),
        F.coalesce(
            F.min("anchor").over(
                _preceding_rows_window(bucket_window, F.desc("number"))
            ),
            "after",
        ).alias("upper"),
    )


def _preceding_rows_window(window: WindowSpec, order_by: Column) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
