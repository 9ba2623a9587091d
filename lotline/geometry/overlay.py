"""Spatial overlays: point-in-parcel joins and parcel intersections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import distance, is_valid_point, round_to_six_decimals
from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.containment import points_in_polygons
from lotline.geometry.grid import overlapping_boxes
from lotline.geometry.stacks import (
    find_stacks,
    select_stack_representatives,
    expand_to_pin_pairs,
)
from lotline.geometry.sweep import TRAPEZOID_AREA, region_trapezoids
from lotline.operators.pairing import block_join
from lotline.operators.partitioning import first_row_per_key, rows_matching, skew_join
from lotline.sources.scratch import materialize

# Point-in-parcel distance tolerances, for mapped points and for centroids rounded to six decimals.
BOUNDARY_TOLERANCE = 1e-6
CENTROID_TOLERANCE = 1e-5


def points_on_parcels(
    points: DataFrame, footprints: DataFrame, tolerance: float = BOUNDARY_TOLERANCE
) -> DataFrame:
    """Deduplicate `points` and join each row to the `pin` of every parcel that covers it.

    If `points` already has a `pin` column, each point is tested against that parcel only.
    """
    join_keys = ["pin"] if "pin" in points.columns else []
    points = materialize(points.distinct())
    matches = (
        points_in_polygons(
            points, footprints, ["pin", "outline_hash"], tolerance, join_keys
        )
        .drop("outline_hash")
        .distinct()
    )
    return block_join(points, materialize(matches), [*join_keys, "x", "y"])


def sites_in_parcels(sites: DataFrame, footprints: DataFrame) -> DataFrame:
    """Return `object_id, pin` for every parcel that covers a site, with the site's parcel count."""
    points = sites.filter(is_valid_point()).select("object_id", "x", "y")
    site_parcels = materialize(
        points_on_parcels(points, footprints).select("object_id", "pin")
    )
    return skew_join(
        site_parcels,
        site_parcels.groupBy("object_id").agg(F.count("*").alias("n_parcels")),
        "object_id",
    )


def parcels_at_addresses(
    permits: DataFrame, addresses: DataFrame, footprints: DataFrame
) -> DataFrame:
    """Return permits whose address point lies on a parcel, with `n_parcels` and, for unique matches, the `pin`."""
    points = rows_matching(
        addresses.filter(is_valid_point()), permits, "lookup_key"
    ).select("lookup_key", "x", "y")
    parcels = points_on_parcels(points, footprints).groupBy("lookup_key")
    parcels = parcels.agg(
        F.expr("count(*) AS n_parcels"),
        F.expr("IF(count(*) = 1, min(pin), NULL) AS pin"),
    )
    return skew_join(permits, parcels, "lookup_key")


def address_offsets(
    permits: DataFrame, addresses: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Inner join permits to their address point and parcel centroid, adding `pin` and the `distance` between the two."""
    centroid_lookup = centroids.selectExpr("pin", "x AS centre_x", "y AS centre_y")
    permits_with_pin = permits.drop("x", "y").withColumnRenamed("parcel_no", "pin")
    matched = skew_join(
        skew_join(permits_with_pin, addresses.filter(is_valid_point()), "lookup_key"),
        centroid_lookup,
        "pin",
    )
    return matched.withColumn("distance", distance("x", "y", "centre_x", "centre_y"))


def with_on_parcel_flag(offsets: DataFrame, footprints: DataFrame) -> DataFrame:
    """Return `base_id, object_id, pin, distance, on_parcel` for `address_offsets` rows, testing shared addresses once."""
    join_keys = ["pin", "object_id"]
    offsets = materialize(offsets.select("base_id", *join_keys, "x", "y", "distance"))
    matches = points_on_parcels(
        offsets.select(*join_keys, "x", "y").distinct(), footprints
    ).selectExpr(*join_keys, "true AS hit")
    return skew_join(offsets, matches, join_keys, "left").selectExpr(
        "base_id", "object_id", "pin", "distance", "hit IS NOT NULL AS on_parcel"
    )


def interior_points(footprints: DataFrame) -> DataFrame:
    """Return a representative point on each parcel.

    Use the centroid if `centroid_inside`; otherwise use the midpoint of the trapezoid with the most clearance.
    """
    centroids = materialize(parcel_centroids(footprints).select("pin", "x", "y"))
    interior_centroids = materialize(
        points_on_parcels(centroids, footprints, CENTROID_TOLERANCE)
    )
    unmatched_footprints = materialize(
        skew_join(footprints, interior_centroids.select("pin"), "pin", "left_anti")
    )
    midpoints = region_trapezoids(unmatched_footprints, "pin").selectExpr(
        "pin",
        "(x0 + x1) / 2 AS x",
        "(low0 + low1 + high0 + high1) / 4 AS y",
        "least(x1 - x0, (high0 - low0 + high1 - low1) / 2) AS room",
    )
    fallback_points = first_row_per_key(midpoints, ["pin"], [F.desc("room"), "x", "y"])
    return interior_centroids.selectExpr(
        "pin", "true AS centroid_inside", "x", "y"
    ).union(fallback_points.selectExpr("pin", "false AS centroid_inside", "x", "y"))


def parcel_overlaps(footprints: DataFrame, min_area: float = 1) -> DataFrame:
    """Return parcel pairs that overlap by more than `min_area`, with the overlap as a fraction of each parcel's area."""
    stacks = find_stacks(footprints)
    trapezoids = materialize(
        region_trapezoids(
            materialize(select_stack_representatives(footprints, stacks)), "pin"
        )
    )
    boxes = trapezoids.selectExpr(
        "*",
        "x0 AS xmin",
        "least(low0, low1) AS ymin",
        "x1 AS xmax",
        "greatest(high0, high1) AS ymax",
    ).drop("x0", "x1")
    self_pair_areas = trapezoids.selectExpr(
        "pin AS pin_a", "pin AS pin_b", f"{TRAPEZOID_AREA} AS area"
    )
    pair_areas = (
        _intersection_areas(overlapping_boxes(boxes, "pin"))
        .union(self_pair_areas)
        .groupBy("pin_a", "pin_b")
    )
    pair_areas = materialize(pair_areas.agg(F.sum("area").alias("overlap_area")))
    overlaps = expand_to_pin_pairs(
        pair_areas.filter(round_to_six_decimals(F.col("overlap_area")) > min_area),
        stacks,
    )

    stack_areas = pair_areas.filter("pin_a = pin_b").selectExpr(
        "pin_a AS stack", "overlap_area"
    )
    parcel_areas = skew_join(stacks, stack_areas, "stack").select("pin", "overlap_area")
    for side in "ab":
        overlaps = skew_join(
            overlaps, parcel_areas.toDF(f"pin_{side}", f"area_{side}"), f"pin_{side}"
        )
    return overlaps.selectExpr(
        "pin_a",
        "pin_b",
        "overlap_area",
        *(f"least(overlap_area / area_{side}, 1D) AS share_{side}" for side in "ab"),
    )


def _intersection_areas(pairs: DataFrame) -> DataFrame:
    """Compute the intersection area of trapezoids `a` and `b`.

    Writing v+ for max(v, 0), two vertical intervals overlap by
    (a.high - b.low)+ - (a.high - b.high)+ - (a.low - b.low)+ + (a.low - b.high)+.
    Each difference is linear in x, so the mean of its positive part has a closed form.
    """

    def interpolate_y(side: str, edge: str, x: str) -> str:
        start, end = f"{side}.{edge}0", f"{side}.{edge}1"
        return f"{start} + ({end} - {start}) * (({x} - {side}.xmin) / ({side}.xmax - {side}.xmin))"

    def mean_positive_diff(edge_a: str, edge_b: str) -> str:
        v0, v1 = (f"(a_{edge_a}{end} - b_{edge_b}{end})" for end in "01")
        return f"coalesce(try_divide(pow(greatest({v0}, 0D) + greatest({v1}, 0D), 2), 2 * (abs({v0}) + abs({v1}))), 0D)"

    y_exprs = [
        f"{interpolate_y(side, edge, f'x{end}')} AS {side}_{edge}{end}"
        for side in "ab"
        for edge in ("low", "high")
        for end in "01"
    ]
    mean_overlap = f"""{mean_positive_diff("high", "low")} - {mean_positive_diff("high", "high")}
                     - {mean_positive_diff("low", "low")} + {mean_positive_diff("low", "high")}"""
    return (
        pairs.selectExpr(
            "*", "greatest(a.xmin, b.xmin) AS x0", "least(a.xmax, b.xmax) AS x1"
        )
        .selectExpr("*", *y_exprs)
        .selectExpr(
            "least(a.pin, b.pin) AS pin_a",
            "greatest(a.pin, b.pin) AS pin_b",
            f"(x1 - x0) * ({mean_overlap}) AS area",
        )
    )
