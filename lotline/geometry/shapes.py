"""Parse the map's well-known text (WKT) into typed geometry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import any_boxes_overlap, area_and_centroid, bounds
from lotline.functions.wkt import is_unreadable, parse_wkt, wkt_status
from lotline.operators.bloom import bloom_semi_join
from lotline.operators.partitioning import repartition_if_small
from lotline.sources.scratch import materialize

POLYGON_KEY = ["shape_id", "polygon_no"]
BOUNDS = ("xmin", "ymin", "xmax", "ymax")

# Below this average thickness, a polygon is degenerate: a line whose area is only floating-point error.
MIN_THICKNESS = 1e-8
# Above this many bounding boxes, skip the pairwise comparison and assume that some overlap.
MAX_PAIRWISE_BOXES = 16


def filter_referenced_shapes(shapes: DataFrame, permits: DataFrame) -> DataFrame:
    """Return the shapes whose pin matches a `parcel_no` in the materialized `permits` table."""
    return bloom_semi_join(shapes, permits.selectExpr("parcel_no AS pin"), "pin")


def parse_shapes(shapes: DataFrame) -> DataFrame:
    """Parse the `wkt` column, adding `shape` and `status`. Never raises on invalid WKT."""
    # A generator keeps the optimizer from inlining the parser into every filter on its result.
    parsed = repartition_if_small(shapes, "shape_id").select(
        "*", F.explode(F.array(parse_wkt("wkt"))).alias("shape")
    )
    return parsed.withColumn("status", wkt_status("wkt", "shape"))


def quarantined_shapes(parsed: DataFrame) -> DataFrame:
    """Return `shape_id, pin, wkt, reason` for shapes whose WKT could not be parsed as a polygon."""
    return parsed.filter(is_unreadable()).selectExpr(
        "shape_id", "pin", "wkt", "status AS reason"
    )


def describe_shapes(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each parsed shape's status, size and bounding box, followed by `extra_columns`."""
    return parsed.selectExpr("*", "flatten(flatten(shape)) AS points").selectExpr(
        "shape_id",
        "pin",
        "status",
        "array_size(shape) AS n_polygons",
        "array_size(flatten(shape)) AS n_rings",
        "array_size(points) AS n_points",
        *bounds("points"),
        *extra_columns,
    )


def split_polygons(parsed: DataFrame) -> DataFrame:
    """Build the *polygon table*, the input to the other geometry operators, with one row per polygon.

    Columns are `shape_id`, `pin`, `status`, `polygon_no`, `rings`, `n_rings`, `n_points`, the bounding box, and
    the polygon's own `area` and centroid `x`, `y`. A shape without polygons keeps one row with its status.
    """
    polygons = parsed.selectExpr(
        "shape_id", "pin", "status", "posexplode_outer(shape) AS (polygon_no, rings)"
    )
    return with_measures(polygons)


def with_measures(polygons: DataFrame) -> DataFrame:
    """Add the `outline_hash`, size, bounding box, area and centroid of the polygon in the `rings` column.

    Area and centroid subtract every hole in full, so they are unreliable when `holes_may_overlap` is true.
    """
    hole_boxes = f"transform(slice(rings, 2, size(rings)), hole -> struct({', '.join(bounds('hole'))}))"
    measured = polygons.selectExpr(
        "*",
        "flatten(rings) AS points",
        f"{hole_boxes} AS holes",
        f"{area_and_centroid('rings')} AS mass",
    )
    sizes = ["array_size(rings) AS n_rings", "array_size(points) AS n_points"]
    overlap_flag = f"(size(holes) > {MAX_PAIRWISE_BOXES} OR {any_boxes_overlap('holes')}) IS TRUE AS holes_may_overlap"
    outline_hash = "xxhash64(rings) AS outline_hash"
    return measured.selectExpr(
        *polygons.columns,
        outline_hash,
        *sizes,
        *bounds("points"),
        "mass.*",
        overlap_flag,
    )


def load_polygons(shapes: DataFrame) -> DataFrame:
    """Parse `parcel_shape` rows once into a materialized polygon table that operators can scan repeatedly."""
    return materialize(split_polygons(parse_shapes(shapes)))


def has_area() -> Column:
    """Return whether a row of the polygon table encloses an area. Never NULL."""
    return F.expr(
        f"(area > {MIN_THICKNESS} * (xmax - xmin + ymax - ymin) AND area < double('inf')) IS TRUE"
    )


def may_have_area() -> Column:
    """Return whether a polygon satisfies `has_area` or has holes that make its computed area unreliable."""
    return has_area() | F.col("holes_may_overlap")


def explode_rings(polygons: DataFrame) -> DataFrame:
    """Explode to one row per ring, replacing `rings` with `ring_no` (0 for the shell) and `ring`."""
    return polygons.selectExpr("*", "posexplode(rings) AS (ring_no, ring)").drop(
        "rings"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode to one row per edge of nonzero length, replacing `ring` with `edge_no` and endpoints `a` and `b`."""
    vertices = rings.selectExpr("*", "posexplode(ring) AS (edge_no, a)")
    return (
        vertices.selectExpr("*", "get(ring, edge_no + 1) AS b")
        .filter("a != b")
        .drop("ring")
    )
