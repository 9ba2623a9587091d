"""Build parcel footprints: polygons whose union is the parcel's region, with only a few overlapping at any point.

The footprint table is the input to the region operators. It has the polygon table's schema without
the shape identifier columns. Holes within a footprint polygon never overlap.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.geometry.outlines import trace_outlines
from lotline.geometry.shapes import (
    has_area,
    load_polygons,
    may_have_area,
    with_measures,
)
from lotline.geometry.sweep import region_trapezoids
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize, materialize_if_any

# A spatial bucket (same parcel, similar size and location) with more polygons than this is a cluster.
MAX_CLUSTER_POLYGONS = 24
# Clusters are merged by tree reduction, with about this many inputs per group at each level.
MERGE_FAN_IN = 6

_SHAPE_COLUMNS = ("shape_id", "status", "polygon_no")


def load_footprints(shapes: DataFrame) -> DataFrame:
    """Return the footprints of all parcels in a `parcel_shape` table."""
    return build_parcel_footprints(load_polygons(shapes))


def build_parcel_footprints(polygons: DataFrame) -> DataFrame:
    """Filter a materialized polygon table to rows with a pin and an area, replacing each cluster with its union.

    Tiling cannot separate thousands of near-duplicate polygons, whose edges all cross one another.
    Merging a few at a time discards interior edges early and keeps every task small.
    """
    parcel_polygons = polygons.filter("pin IS NOT NULL")
    buckets = (
        _with_spatial_bucket(parcel_polygons)
        .groupBy("spot")
        .agg(
            F.expr(
                f"count(*) > {MAX_CLUSTER_POLYGONS} OR any(holes_may_overlap) AS is_hard"
            )
        )
    )
    if buckets.filter("is_hard").isEmpty():
        return _with_spatial_bucket(parcel_polygons).drop("spot")

    bucketed = _with_spatial_bucket(resolve_overlapping_holes(parcel_polygons))
    clusters = materialize_if_any(
        bucketed.groupBy("spot").count().filter(f"count > {MAX_CLUSTER_POLYGONS}")
    )
    if clusters is None:
        return bucketed.drop("spot")
    merged = _union_clusters(
        skew_join(bucketed, clusters, "spot", "left_semi")
        .select("spot", "rings")
        .distinct()
    )
    unclustered = skew_join(bucketed, clusters, "spot", "left_anti")
    return materialize(
        unclustered.unionByName(merged.withColumn("pin", F.col("spot.pin"))).drop(
            "spot"
        )
    )


def resolve_overlapping_holes(polygons: DataFrame) -> DataFrame:
    """Decompose each polygon whose holes may overlap into trapezoids. `polygons` should be materialized.

    Otherwise, area shared by two holes would be subtracted twice, from the polygon and from any that fills them.
    """
    flagged = polygons.filter("holes_may_overlap AND xmin < xmax AND ymin < ymax")
    flagged = materialize_if_any(
        flagged.withColumn("polygon", F.struct("pin", *_SHAPE_COLUMNS))
    )
    unaffected = polygons.filter("NOT holes_may_overlap")
    if flagged is None:
        return unaffected
    corners = (
        ("x0", "low0"),
        ("x1", "low1"),
        ("x1", "high1"),
        ("x0", "high0"),
        ("x0", "low0"),
    )
    ring = f"array({', '.join(f'struct({x} AS x, {y} AS y)' for x, y in corners)})"
    trapezoids = region_trapezoids(flagged, "polygon").selectExpr(
        "polygon.*", f"array({ring}) AS rings"
    )
    return unaffected.unionByName(materialize(with_measures(materialize(trapezoids))))


def _with_spatial_bucket(polygons: DataFrame) -> DataFrame:
    """Filter to polygons that may have an area and add `spot`, a bucket key based on pin, size and location."""
    size = "pow(2, ceil(log2(greatest(xmax - xmin, ymax - ymin))))"
    bucket_key = f"struct(pin, {size} AS size, floor(xmin / {size}) AS x, floor(ymin / {size}) AS y) AS spot"
    return (
        polygons.filter(may_have_area())
        .drop(*_SHAPE_COLUMNS)
        .selectExpr("*", bucket_key)
    )


def _union_clusters(clustered: DataFrame) -> DataFrame:
    clustered = materialize(with_measures(clustered))
    cluster_sizes = materialize(clustered.groupBy("spot").count())
    (max_cluster_size,) = cluster_sizes.agg(F.max("count")).first()
    grouped = skew_join(clustered, cluster_sizes, "spot").selectExpr(
        *clustered.columns, "pmod(xxhash64(rings), count) AS group_no"
    )
    for _ in range(math.ceil(math.log(max_cluster_size, MERGE_FAN_IN))):
        members = grouped.selectExpr(
            "*", f"struct(spot, group_no DIV {MERGE_FAN_IN} AS group_no) AS members"
        )
        unions = trace_outlines(region_trapezoids(members, "members"), "members")
        merged = unions.selectExpr("members.*", "explode(shape) AS rings")
        grouped = materialize(with_measures(merged)).filter(has_area())
    return grouped.drop("group_no")
