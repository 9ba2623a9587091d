"""Proximity analysis: nearest address per parcel, and permit neighbours, hotspots and density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import (
    MAX_COORDINATE,
    is_valid_point,
    round_to_six_decimals,
)
from lotline.functions.text import blank_to_null
from lotline.geometry.proximity import TIE_TOLERANCE, RadiusSearch
from lotline.operators.components import with_components
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

POINT_COLUMNS = ["x", "y"]


def nearest_addresses(
    centroids: DataFrame, addresses: DataFrame, radius: float = 500
) -> DataFrame:
    """Return the nearest address point within `radius` of each parcel centroid. Ties go to the newest site."""
    centroids = materialize(centroids.select("pin", *POINT_COLUMNS))
    addresses = materialize(addresses.filter(is_valid_point()))
    latest_sites = materialize(
        addresses.groupBy(*POINT_COLUMNS).agg(F.max("object_id").alias("object_id"))
    )
    centroids_in_range = centroids.filter(
        f"greatest(abs(x), abs(y)) <= {MAX_COORDINATE + radius}D"
    )
    locations = centroids_in_range.select(*POINT_COLUMNS).distinct()
    nearest = (
        RadiusSearch(latest_sites, radius + TIE_TOLERANCE)
        .nearest_candidates(locations)
        .withColumn("distance", round_to_six_decimals(F.col("distance")))
        .filter(f"distance <= {radius}")
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.expr("max(struct(-distance, near.object_id)).object_id AS object_id"),
            F.expr("min(distance) AS distance"),
        )
    )
    nearest_with_keys = skew_join(
        nearest, addresses.select("object_id", "lookup_key"), "object_id"
    )
    return skew_join(centroids, nearest_with_keys, POINT_COLUMNS, "left").select(
        "pin", "object_id", "lookup_key", "distance"
    )


def located_points(permits: DataFrame) -> DataFrame:
    """Materialize `base_id, x, y` for the permits with valid coordinates."""
    return materialize(
        permits.filter(is_valid_point()).select("base_id", *POINT_COLUMNS)
    )


def aggregate_by_location(permit_points: DataFrame) -> DataFrame:
    """Materialize one row per location, with its permit count (`weight`) and lowest permit ID (`first_id`)."""
    locations = permit_points.groupBy(*POINT_COLUMNS).agg(
        F.count("*").alias("weight"), F.min("base_id").alias("first_id")
    )
    return materialize(locations)


def nearby_permits(permit_points: DataFrame, radius: float = 300) -> DataFrame:
    """Return the neighbour count and nearest neighbour within `radius` for each permit from `located_points`.

    The search runs over distinct locations. Only the lowest-ID permit at each location needs a nearest
    neighbour lookup; it is itself the nearest neighbour of the other permits at that location.
    """
    locations = aggregate_by_location(permit_points)
    search = RadiusSearch(locations, radius)
    counts = (
        search.weights_within(locations.select(*POINT_COLUMNS))
        .groupBy(*POINT_COLUMNS)
        .agg(F.expr("sum(weight) - 1 AS n_nearby"))
    )
    other_locations = (
        search.nearest_candidates(locations.filter("weight = 1").select(*POINT_COLUMNS))
        .filter("near.x != x OR near.y != y")
        .selectExpr(*POINT_COLUMNS, "distance", "near.first_id AS base_id")
    )
    members = skew_join(permit_points, locations, POINT_COLUMNS)
    same_location = members.filter("base_id != first_id").selectExpr(
        *POINT_COLUMNS, "0D AS distance", "base_id"
    )
    candidates = other_locations.union(same_location)
    nearest_to_first = candidates.groupBy(*POINT_COLUMNS).agg(
        F.expr("min(struct(distance, base_id)) AS other")
    )
    return skew_join(
        members, counts.join(nearest_to_first, POINT_COLUMNS, "left"), POINT_COLUMNS
    ).selectExpr(
        "base_id",
        "n_nearby",
        "IF(base_id = first_id, other.base_id, first_id) AS nearest_id",
        "IF(base_id = first_id, other.distance, 0D) AS nearest_distance",
    )


def hotspots(
    permit_points: DataFrame, radius: float = 200, min_permits: int = 8
) -> DataFrame:
    """Cluster the output of `located_points` with DBSCAN, returning `base_id, point_role, hotspot_id`.

    A `core` permit has at least `min_permits` within `radius`, including itself. Connected core permits
    form a hotspot, identified by its lowest core ID. A `border` permit is assigned to the nearby hotspot
    with the lowest ID. All other permits are `noise`.
    """
    locations = aggregate_by_location(permit_points)
    density = (
        RadiusSearch(locations, radius)
        .weights_within(locations.drop("weight"))
        .groupBy(*POINT_COLUMNS, "first_id")
    )
    locations = materialize(
        density.agg(F.expr(f"sum(weight) >= {min_permits:d} AS is_core"))
    )

    # All points in a cell of this size are within `radius` of each other, so cells can serve as the graph nodes.
    cell_expr = (
        f"floor(x / {0.7 * radius}) || ',' || floor(y / {0.7 * radius}) AS square"
    )
    locations = locations.selectExpr("*", cell_expr)
    core_points = locations.filter("is_core")
    adjacency = RadiusSearch(
        core_points.select(*POINT_COLUMNS, "square"), radius
    ).weights_within(locations)
    adjacency = materialize(
        adjacency.selectExpr(
            *POINT_COLUMNS, "is_core", "square AS own_square", "near.square AS square"
        ).distinct()
    )

    core_cells = core_points.groupBy("square").agg(F.min("first_id").alias("first_id"))
    core_cells = materialize(
        with_components(
            core_cells,
            "square",
            adjacency.filter("is_core").select("own_square", "square"),
        )
    )
    hotspot_ids = core_cells.groupBy("component").agg(
        F.min("first_id").alias("hotspot_id")
    )
    assignments = (
        skew_join(adjacency, skew_join(core_cells, hotspot_ids, "component"), "square")
        .groupBy(*POINT_COLUMNS, "is_core")
        .agg(F.min("hotspot_id").alias("hotspot_id"))
    )
    role = (
        "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END"
    )
    return skew_join(permit_points, assignments, POINT_COLUMNS, "left").selectExpr(
        "base_id", f"{role} AS point_role", "hotspot_id"
    )


def density_grid(
    permits: DataFrame, cell_sizes: Sequence[int] = (500, 4000, 32000)
) -> DataFrame:
    """Count located permits, open permits and distinct parcels per grid cell at each size. Requires `is_open`."""
    sizes = ", ".join(f"{size:d}" for size in cell_sizes)
    return (
        permits.filter(is_valid_point())
        .selectExpr("*", f"explode(array({sizes})) AS cell_size")
        .groupBy(
            "cell_size",
            *(
                F.expr(f"floor({axis} / cell_size) AS cell_{axis}")
                for axis in POINT_COLUMNS
            ),
        )
        .agg(
            F.count("*").alias("n_permits"),
            F.count_if("is_open").alias("n_open"),
            F.count_distinct(blank_to_null("parcel_no")).alias("n_parcels"),
        )
    )
