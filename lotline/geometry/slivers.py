"""Close slivers, the thin gaps and overlaps between neighbouring parcels.

Vertices and edges are deduplicated and the results are joined back to every polygon that contains
them, so duplicate outlines are processed only once. Most are not near a sliver, so each step
prefilters on coordinates alone and looks up pins only for the remaining candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import edge_distance, projection_fraction
from lotline.geometry.grid import points_in_boxes
from lotline.geometry.shapes import (
    BOUNDS,
    MIN_THICKNESS,
    POLYGON_KEY,
    may_have_area,
    explode_rings,
    explode_edges,
)
from lotline.operators.bloom import possibly_matching, bloom_semi_join
from lotline.operators.pairing import block_join
from lotline.operators.partitioning import first_row_per_key, skew_join
from lotline.sources.scratch import materialize

# Vertices are bucketed into cells of size tolerance / CELLS_PER_TOLERANCE. Above sqrt(2), all vertices in a
# cell are within tolerance of each other; up to 2, any match is at most two cells away.
CELLS_PER_TOLERANCE = 1.5
# Vertices are joined on square patches this many cells wide, so only those near a patch boundary are replicated.
PATCH_CELLS = 16

_SINGLE_PIN_RANGE = ("pin AS first_pin", "pin AS last_pin")
_PIN_RANGE_AGGS = ("min(first_pin) AS first_pin", "max(last_pin) AS last_pin")
_SPANS_MULTIPLE_PARCELS = (
    "least(first_pin, other.first_pin) < greatest(last_pin, other.last_pin)"
)


def close_slivers(polygons: DataFrame, tolerance: float) -> DataFrame:
    """Snap polygons to their neighbours and return `shape_id, polygon_no, rings` for those that change.

    Nearby vertices of different parcels snap to the most central one, with ties going to the smallest
    coordinates. A vertex that then lies near the interior of another parcel's edge is inserted into
    that edge. Neither step moves a boundary by more than `tolerance`.
    """
    boundaries = polygons.filter(F.col("pin").isNotNull() & may_have_area()).select(
        *POLYGON_KEY, "pin", "rings"
    )
    snapped = materialize(_with_snapped_rings(boundaries, tolerance))
    endpoints = (
        "coalesce(moved[ring_no][edge_no], a) AS a",
        "coalesce(get(moved[ring_no], edge_no + 1), b) AS b",
    )
    edges = explode_edges(explode_rings(snapped)).selectExpr(
        *POLYGON_KEY, "ring_no", "edge_no", *endpoints, *_SINGLE_PIN_RANGE
    )
    insertions = first_row_per_key(
        _find_vertices_near_edges(edges, tolerance),
        [*POLYGON_KEY, "corner"],
        ["gap", "ring_no", "edge_no"],
    )
    return _rewrite_rings(snapped, insertions)


def _aggregate_pin_ranges(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and return the minimum and maximum pin of each group."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, _PIN_RANGE_AGGS))


def _explode_to_patches(
    vertices: DataFrame, tolerance: float, reach: int = 0
) -> DataFrame:
    """Replicate each row to every `patch` within `reach` cells of its `corner`."""
    exploded = vertices
    for axis in "xy":
        cell_coord = f"corner.{axis} * {CELLS_PER_TOLERANCE / tolerance}D"
        first, last = (
            f"floor(({cell_coord} {sign} {reach}) / {PATCH_CELLS})" for sign in "-+"
        )
        exploded = exploded.withColumn(
            f"patch_{axis}",
            F.expr(f"explode(sequence({first}, {last}))" if reach else first),
        )
    return exploded.selectExpr(*vertices.columns, "xxhash64(patch_x, patch_y) AS patch")


def _with_snapped_rings(boundaries: DataFrame, tolerance: float) -> DataFrame:
    """Add `moved`: the rings with each vertex snapped to its target, or NULL if no vertex moves."""
    vertices = explode_edges(explode_rings(boundaries)).selectExpr(
        *POLYGON_KEY, "a AS corner", *_SINGLE_PIN_RANGE
    )
    has_multiple = F.expr(
        "min(corner.x) < max(corner.x) OR min(corner.y) < max(corner.y) AS has_several"
    )
    patches = (
        _explode_to_patches(vertices, tolerance, reach=2)
        .groupBy("patch")
        .agg(has_multiple)
        .filter("has_several")
    )
    vertices = bloom_semi_join(
        _explode_to_patches(vertices, tolerance),
        materialize(patches.select("patch")),
        "patch",
    )
    vertices = materialize(vertices.drop("patch"))

    targets = materialize(
        _find_snap_targets(
            materialize(_aggregate_pin_ranges(vertices, "corner")), tolerance
        )
    )
    moves = skew_join(vertices, targets, "corner").groupBy(*POLYGON_KEY)
    moves = moves.agg(F.expr("collect_list(struct(corner, target)) AS moves"))
    target = "coalesce(get(filter(moves, m -> m.corner = point), 0).target, point)"
    snapped_rings = f"IF(moves IS NULL, NULL, transform(rings, ring -> transform(ring, point -> {target}))) AS moved"
    return boundaries.join(moves, POLYGON_KEY, "left").selectExpr(
        *boundaries.columns, snapped_rings
    )


def _find_snap_targets(vertices: DataFrame, tolerance: float) -> DataFrame:
    """Return `corner, target` pairs. Targets never move, so displacement cannot accumulate along a chain of vertices.

    Only each cell's *representative*, its minimum vertex, can be a target. This limits each vertex to
    25 candidates regardless of the local density.
    """
    cell_key = [
        f"floor(corner.{axis} * {CELLS_PER_TOLERANCE / tolerance}D) AS cell_{axis}"
        for axis in "xy"
    ]

    def join_within_tolerance(left: DataFrame, right: DataFrame) -> DataFrame:
        replicated = _explode_to_patches(right, tolerance, reach=2).select(
            "patch", F.struct(*right.columns).alias("other")
        )
        pairs = skew_join(_explode_to_patches(left, tolerance), replicated, "patch")
        distance = "hypot(corner.x - other.corner.x, corner.y - other.corner.y)"
        return pairs.filter(
            f"{distance} <= {tolerance}D AND (corner = other.corner OR {_SPANS_MULTIPLE_PARCELS})"
        )

    representatives = vertices.groupBy(*map(F.expr, cell_key)).agg(
        F.min("corner").alias("corner"), *map(F.expr, _PIN_RANGE_AGGS)
    )
    representatives = materialize(representatives.select(*vertices.columns))
    ranked = (
        join_within_tolerance(representatives, representatives)
        .groupBy(*vertices.columns)
        .count()
    )
    candidates = ranked.filter("count > 1 OR first_pin < last_pin")
    ranked = materialize(
        candidates.selectExpr(
            *vertices.columns, "struct(-count AS remoteness, corner) AS rank"
        )
    )
    best_ranks = (
        join_within_tolerance(ranked, ranked)
        .groupBy(*ranked.columns)
        .agg(F.min("other.rank").alias("best"))
    )
    targets = materialize(best_ranks.filter("rank = best"))

    movable = skew_join(vertices, targets.select("corner"), "corner", "left_anti")
    return (
        join_within_tolerance(movable, targets)
        .groupBy("corner")
        .agg(F.expr("min(other.rank).corner AS target"))
    )


def _find_vertices_near_edges(edges: DataFrame, tolerance: float) -> DataFrame:
    """Join each edge to other parcels' vertices within `tolerance`, excluding those on it or near its endpoints."""
    bbox = [
        f"{func}(a.{bound[0]}, b.{bound[0]}) AS {bound}"
        for bound, func in zip(BOUNDS, ["least"] * 2 + ["greatest"] * 2)
    ]
    diagonals = edges.filter("a != b").selectExpr(
        "*", *bbox, "least(a, b).y <= greatest(a, b).y AS rises"
    )
    diagonal_key = F.xxhash64(*BOUNDS, "rises").alias("diagonal")
    candidates = _find_points_near_diagonals(
        edges.select("a.*"), diagonals.select(*BOUNDS, "rises"), tolerance
    )
    candidates = materialize(
        candidates.select(diagonal_key, F.struct("x", "y").alias("corner"))
    )

    matched_edges = materialize(
        bloom_semi_join(
            diagonals.select(*edges.columns, diagonal_key), candidates, "diagonal"
        )
    )
    vertices = possibly_matching(
        edges.selectExpr("a AS corner", "first_pin", "last_pin"), candidates, "corner"
    )
    vertices = _aggregate_pin_ranges(vertices, "corner").selectExpr(
        "corner", "struct(first_pin, last_pin) AS other"
    )
    far_from_endpoints = (
        f"least(hypot(x - a.x, y - a.y), hypot(x - b.x, y - b.y)) > {tolerance}D"
    )
    nearby_vertices = (
        skew_join(
            skew_join(candidates, vertices, "corner"),
            _aggregate_pin_ranges(matched_edges, "diagonal", "a", "b"),
            "diagonal",
        )
        .select("*", "corner.*")
        .filter(f"{_SPANS_MULTIPLE_PARCELS} AND {far_from_endpoints}")
        .selectExpr(
            "a",
            "b",
            "corner",
            f"{projection_fraction(*'xyab')} AS share",
            f"{edge_distance(*'xyab')} AS gap",
        )
        .filter(f"gap BETWEEN {MIN_THICKNESS} AND {tolerance}D")
    )
    return block_join(
        matched_edges.drop("diagonal", "first_pin", "last_pin"),
        materialize(nearby_vertices),
        ["a", "b"],
    )


def _find_points_near_diagonals(
    points: DataFrame, boxes: DataFrame, tolerance: float
) -> DataFrame:
    """Join each distinct box to the points within `tolerance` of its diagonal, excluding those exactly on it.

    The result may include false positives. `rises` indicates whether the diagonal ascends from left to right.
    """
    width = "(xmax - xmin)"
    height = "(ymax - ymin)"
    dx = "(x - xmin)"
    dy = "IF(rises, y - ymin, ymax - y)"
    cross_product = f"abs({width} * {dy} - {height} * {dx})"
    lower = f"{MIN_THICKNESS / 4}D * ({width} + {height})"
    upper = f"{2 * tolerance}D * ({width} + {height})"
    pairs = points_in_boxes(
        materialize(points.distinct()), materialize(boxes.distinct()), tolerance
    )
    return pairs.filter(f"{cross_product} BETWEEN {lower} AND {upper}")


def _rewrite_rings(snapped: DataFrame, insertions: DataFrame) -> DataFrame:
    sorted_insertions = F.expr(
        "sort_array(collect_list(struct(ring_no, edge_no, share, corner))) AS insertions"
    )
    changed = (
        snapped.selectExpr(
            *POLYGON_KEY,
            "coalesce(moved, rings) AS rings",
            "moved IS NOT NULL AS has_moved",
        )
        .join(
            insertions.groupBy(*POLYGON_KEY).agg(sorted_insertions), POLYGON_KEY, "left"
        )
        .filter("has_moved OR insertions IS NOT NULL")
    )
    new_points = """concat(array(point),
                           coalesce(filter(insertions, n -> n.ring_no = i AND n.edge_no = j).corner, array()))"""
    return changed.selectExpr(
        *POLYGON_KEY,
        f"transform(rings, (ring, i) -> flatten(transform(ring, (point, j) -> {new_points}))) AS rings",
    )
