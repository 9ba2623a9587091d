"""Resolve each permit's location and apply the updates to the permit table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import round_to_int
from lotline.functions.times import timestamp_ntz_literal
from lotline.operators.eligibility import PENDING_COLUMNS
from lotline.operators.partitioning import skew_join
from lotline.sources.schemas import STORED_COORDINATES


def resolve_locations(
    permits: DataFrame, addresses: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Geocode permits by their address point, falling back to their parcel's centroid.

    `permits` requires `lookup_key` and `parcel_no`; its other columns pass through, except that stored
    coordinates are replaced by:

    - `address_x`, `address_y`, `parcel_x`, `parcel_y`: both points, or zeros where there is no match;
    - `source`: `address` or `parcel` for the first point with a nonzero x, otherwise `none`;
    - `x`, `y`: the selected point, rounded to integer map units;
    - `rejected`: true if the point does not fit in 32-bit integers, in which case `x` and `y` are NULL.
    """
    addresses = addresses.selectExpr("lookup_key", "x AS address_x", "y AS address_y")
    centroids = centroids.selectExpr(
        "pin AS parcel_no", "x AS parcel_x", "y AS parcel_y"
    )
    joined = skew_join(
        permits.drop(*STORED_COORDINATES), addresses, "lookup_key", "left"
    )
    joined = skew_join(joined, centroids, "parcel_no", "left")
    zero_filled = {
        f"{source}_{axis}": F.expr(f"IF({source}_x IS NULL, 0D, {source}_{axis})")
        for source in ("address", "parcel")
        for axis in "xy"
    }
    source_expr = "CASE WHEN address_x != 0 THEN 'address' WHEN parcel_x != 0 THEN 'parcel' ELSE 'none' END"
    return (
        joined.withColumns(zero_filled)
        .withColumn("source", F.expr(source_expr))
        .withColumns({axis: round_to_int(resolved_coordinate(axis)) for axis in "xy"})
        .withColumn("rejected", F.expr("x IS NULL OR y IS NULL"))
        .withColumns({axis: F.expr(f"IF(rejected, NULL, {axis})") for axis in "xy"})
    )


def resolved_coordinate(axis: str) -> Column:
    """Return the unrounded x or y from a resolved permit's selected source."""
    return F.expr(
        f"CASE source WHEN 'address' THEN address_{axis} WHEN 'parcel' THEN parcel_{axis} ELSE 0D END"
    )


def is_located() -> Column:
    """Return whether a resolved permit has a valid location to save. Never NULL."""
    return F.expr("coalesce(x, 0) != 0")


def build_change_set(resolved: DataFrame) -> DataFrame:
    """Build the rows to write back: each located permit's coordinates and geocoding inputs."""
    coordinates = [f"CAST({name} AS DOUBLE) AS {name}" for name in STORED_COORDINATES]
    return resolved.filter(is_located()).selectExpr(*PENDING_COLUMNS, *coordinates)


def prepare_updates(changes: DataFrame, run_at: datetime) -> DataFrame:
    """Map a change set to the permit table's column names. Evaluation fails on a duplicate `base_id`."""
    with_counts = changes.selectExpr(
        "*", "count(*) OVER (PARTITION BY base_id) AS n_changes"
    )
    validated = with_counts.filter(
        "assert_true(n_changes = 1, 'more than one change for permit ' || base_id) IS NULL"
    )
    return validated.selectExpr(
        "base_id",
        *STORED_COORDINATES,
        "parcel_no AS geocoded_parcel",
        "lookup_key AS geocoded_address",
    ).withColumn("geocoded_at", timestamp_ntz_literal(run_at))


def apply_changes(
    permits: DataFrame, changes: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the full permit table with the changes applied and an `updated` flag. No rows are added or removed."""
    updates = prepare_updates(changes, run_at)
    update_cols = [name for name in updates.columns if name != "base_id"]
    joined = permits.join(
        updates.withColumnsRenamed({name: f"new_{name}" for name in update_cols}),
        "base_id",
        "left",
    )
    return joined.withColumn(
        "updated", F.expr("new_geocoded_at IS NOT NULL")
    ).selectExpr(
        *(
            (
                f"IF(updated, new_{name}, {name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in permits.columns
        ),
        "updated",
    )


def changed_permits(
    permits: DataFrame, changes: DataFrame, run_at: datetime
) -> DataFrame:
    """Apply the changes and return only the updated permit rows."""
    return apply_changes(permits, changes, run_at).filter("updated").drop("updated")
