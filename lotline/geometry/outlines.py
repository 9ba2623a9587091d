"""Reconstruct polygons from a trapezoidal decomposition.

Edges shared by trapezoids cancel out. The remaining segments are linked at their vertices and
traced into rings, and each hole is assigned to its shell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import bounds, signed_area
from lotline.geometry.containment import points_in_polygons
from lotline.geometry.paths import merge_path_fragments
from lotline.geometry.sweep import X_COLUMNS, Y_COLUMNS
from lotline.operators.partitioning import repartition_for_compute, union_all
from lotline.sources.scratch import materialize

# Snap computed vertices to this many steps per map unit, so that coincident vertices compare equal.
VERTEX_SNAP_SCALE = 1e8
# Initial tile size for tracing. Paths that remain open are merged in progressively larger tiles.
TRACE_TILE_SIZE = 8192
TRACE_TILE_GROWTH_FACTOR = 8


def trace_outlines(trapezoids: DataFrame, key: str) -> DataFrame:
    """Return the `shape` covered by the trapezoids of each `key` as simple rings, each shell followed by its holes."""
    rings = F.expr("sort_array(collect_list(struct(is_hole, ring))).ring AS rings")
    polygons = trace_rings(trapezoids, key).groupBy(key, "shell").agg(rings)
    return polygons.groupBy(key).agg(F.expr("sort_array(collect_list(rings)) AS shape"))


def trace_rings(trapezoids: DataFrame, key: str) -> DataFrame:
    """Return one row per `ring` of `trace_outlines`, with `is_hole` and a `shell` value identifying its polygon.

    Each task traces only the paths that cross the boundaries of the smaller tiles within its own tile.
    """
    vertices = _link_at_vertices(_boundary_segments(trapezoids, key), key)
    fragments = vertices.selectExpr(
        "*",
        f"array(floor(point.x / {TRACE_TILE_SIZE}), floor(point.y / {TRACE_TILE_SIZE})) AS tile",
    )
    closed_paths = []
    while not closed_paths or not fragments.isEmpty():
        paths = materialize(
            _merge_linked_fragments(
                repartition_for_compute(fragments, key, "tile"), key
            )
        )
        closed_paths.append(paths.filter("piece.head IS NULL"))
        parent_tile = F.expr(
            f"transform(tile, place -> place DIV {TRACE_TILE_GROWTH_FACTOR})"
        )
        fragments = paths.filter("piece.head IS NOT NULL").withColumn(
            "tile", parent_tile
        )
    rings = union_all(closed_paths).selectExpr(
        key,
        "transform(piece.points, p -> struct(p.x, p.y)) AS ring",
        f"{signed_area('piece.points')} AS area",
    )
    return _assign_holes_to_shells(materialize(rings), key)


def _boundary_segments(trapezoids: DataFrame, key: str) -> DataFrame:
    """Return boundary segments, each with an `id`, directed from `a` to `b` with the region on their left.

    Each trapezoid is traversed anticlockwise, and overlapping edges with opposite directions cancel out.
    Collinear segments stay split at every vertex, since another part of the boundary may touch them there.
    """
    snapped_coords = {
        name: F.expr(f"rint({name} * {VERTEX_SNAP_SCALE}D) / {VERTEX_SNAP_SCALE}D")
        for name in X_COLUMNS + Y_COLUMNS
    }
    edges = (
        trapezoids.withColumns(snapped_coords)
        .filter("x0 < x1")
        .selectExpr(
            key,
            "struct(x0 AS x, low0 AS y) AS sw",
            "struct(x1 AS x, low1 AS y) AS se",
            "struct(x1 AS x, high1 AS y) AS ne",
            "struct(x0 AS x, high0 AS y) AS nw",
        )
        .selectExpr(key, "stack(4, sw, se, se, ne, ne, nw, nw, sw) AS (a, b)")
    )
    line_hash = """CASE WHEN a.x = b.x THEN xxhash64('x', a.x)
                   WHEN a.y = b.y THEN xxhash64('y', a.y)
                   ELSE xxhash64(least(a, b), greatest(a, b)) END"""
    line_window = f"OVER (PARTITION BY {key}, line ORDER BY point)"
    return (
        edges.selectExpr(
            key, f"{line_hash} AS line", "stack(2, a, 1, b, -1) AS (point, change)"
        )
        .groupBy(key, "line", "point")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            key,
            "point",
            f"lead(point) {line_window} AS next_point",
            f"sum(change) {line_window} AS flow",
        )
        .filter("flow != 0")
        .selectExpr(
            "*",
            "IF(flow > 0, point, next_point) AS a",
            "IF(flow > 0, next_point, point) AS b",
        )
        .selectExpr("*", "explode(sequence(1, abs(flow))) AS copy")
        .selectExpr(key, "a", "b", "xxhash64(a, b, copy) AS id")
    )


def _link_at_vertices(segments: DataFrame, key: str) -> DataFrame:
    """Build path fragments (`piece`) at each vertex (`point`), with the incoming segment as head and the outgoing as tail.

    At a junction, each outgoing segment is paired with the next incoming one by angle, so no paths cross.
    """
    endpoints = segments.selectExpr(
        key, "id", "stack(2, a, b, true, b, a, false) AS (point, other, leaves)"
    )
    incident_edge = "struct(atan2(other.y - point.y, other.x - point.x) AS angle, id)"
    vertices = endpoints.groupBy(key, "point").agg(
        F.expr(
            f"sort_array(collect_list(IF(leaves, {incident_edge}, NULL))) AS leaving"
        ),
        F.expr(
            f"sort_array(collect_list(IF(leaves, NULL, {incident_edge}))) AS arriving"
        ),
    )
    next_incoming = (
        "arriving[(i + int(arriving[0].angle < leaving[0].angle)) % size(arriving)]"
    )
    points = "array(struct(point.x, point.y, size(leaving) > 1 AS is_junction))"
    return vertices.selectExpr("*", "posexplode(leaving) AS (i, leaver)").selectExpr(
        key,
        "point",
        f"struct({next_incoming}.id AS head, leaver.id AS tail, {points} AS points) AS piece",
    )


def _merge_linked_fragments(fragments: DataFrame, key: str) -> DataFrame:
    grouped = fragments.groupBy(key, "tile").agg(
        F.collect_list("piece").alias("pieces")
    )
    return grouped.select(
        key, "tile", F.explode(merge_path_fragments("pieces")).alias("piece")
    )


def _assign_holes_to_shells(rings: DataFrame, key: str) -> DataFrame:
    """Assign each hole (a clockwise ring) to the smallest shell containing the midpoint of its first edge."""
    shells = rings.filter("area > 0").selectExpr(
        key,
        "struct(area, ring[0] AS first, ring[1] AS second) AS shell",
        "false AS is_hole",
        "ring",
    )
    holes = rings.filter("area < 0").selectExpr(
        key,
        "true AS is_hole",
        "ring",
        "(ring[0].x + ring[1].x) / 2 AS x",
        "(ring[0].y + ring[1].y) / 2 AS y",
    )
    if holes.isEmpty():
        return shells
    outlines = shells.selectExpr(key, "shell", "array(ring) AS rings", *bounds("ring"))
    containing_shells = points_in_polygons(holes, outlines, [key, "shell"], by=[key])
    smallest_shells = containing_shells.groupBy(key, "x", "y").agg(
        F.min("shell").alias("shell")
    )
    return shells.unionByName(
        holes.join(smallest_shells, [key, "x", "y"]).drop("x", "y")
    )
