"""Simplify detailed polygon outlines for display."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import edge_distance
from lotline.functions.wkt import is_multipolygon, multipolygon_wkt, polygon_wkt
from lotline.session import register_module_by_value

register_module_by_value(__name__)

# Minimum number of edges for a ring to enclose an area.
MIN_EDGES = 3
# Beam width: how many of the farthest reachable points are expanded at each search depth.
MAX_CANDIDATE_EDGES = 16


def simplify_shapes(parsed: DataFrame, tolerance: float = 1) -> DataFrame:
    """Simplify every successfully parsed shape, returning `shape_id, wkt, n_points_before, n_points_after`.

    Each dropped point lies within `tolerance` of the edge that replaces it; see `simplify_ring`. Each ring
    retains at least four points, including its first and last.
    """
    # Triangles, and quadrilaterals with no near-collinear vertex, cannot be simplified and are not sent to Python.
    distances = (
        edge_distance(
            f"ring[{i}].x", f"ring[{i}].y", f"ring[{i - 1}]", f"ring[{i + 1}]"
        )
        for i in (1, 2, 3)
    )
    may_simplify = f"IF(size(ring) = 5, least({', '.join(distances)}) <= {tolerance}D, size(ring) > 5)"
    rings = F.expr(
        f"transform(flatten(shape), ring -> IF({may_simplify}, concat(ring.x, ring.y), NULL))"
    )
    simplified = """transform(shape, (rings, i) -> transform(rings, (ring, j) ->
        coalesce(transform(kept[size(flatten(slice(shape, 1, i))) + j], k -> ring[k]), ring)))"""
    wkt = F.when(is_multipolygon("wkt"), multipolygon_wkt("thinned")).otherwise(
        polygon_wkt("thinned[0]")
    )
    return (
        parsed.filter("shape IS NOT NULL")
        .withColumn("kept", _retained_point_indices(rings, tolerance))
        .withColumn("thinned", F.expr(simplified))
        .select(
            "shape_id",
            wkt.alias("wkt"),
            F.expr("size(flatten(flatten(shape))) AS n_points_before"),
            F.expr("size(flatten(flatten(thinned))) AS n_points_after"),
        )
    )


def _retained_point_indices(rings: Column, tolerance: float) -> Column:
    """Return the point indices to retain for each ring, which is encoded as its x values followed by its y values."""

    def indices_for_ring(ring: list[float] | None) -> list[int] | None:
        if ring is None:
            return None
        x, y = np.reshape(ring, (2, -1))
        return simplify_ring(x + 1j * y, tolerance)

    @F.arrow_udf("array<array<int>>")
    def retained_indices_udf(shapes: pa.Array) -> pa.Array:
        indices = [
            [indices_for_ring(ring) for ring in shape] for shape in shapes.to_pylist()
        ]
        return pa.array(indices, pa.list_(pa.list_(pa.int32())))

    return retained_indices_udf(rings)


def simplify_ring(points: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices to retain from a closed ring whose points are complex numbers.

    Runs a breadth-first search for a short path of at least `MIN_EDGES` edges, each within `tolerance` of all the
    points it skips (Imai and Iri, 1988). Only the `MAX_CANDIDATE_EDGES` farthest points are expanded at each depth,
    so the runtime is roughly linear in the number of points, and the path is rarely longer than the shortest.
    """

    @lru_cache(maxsize=4 * MAX_CANDIDATE_EDGES)
    def get_successors(start: int) -> list[int]:
        return [
            start + 1 + n_skipped
            for n_skipped in _longest_edges(
                points[start], points[start + 1 :], tolerance
            )
        ]

    # Each BFS layer maps the points reached at that depth to their predecessors.
    last_index, layers = len(points) - 1, [{0: 0}]
    while last_index not in layers[-1]:
        max_index = last_index - max(MIN_EDGES - len(layers), 0)
        predecessors = {
            end: start
            for start in layers[-1]
            for end in get_successors(start)
            if end <= max_index
        }
        layers.append(
            {
                end: predecessors[end]
                for end in sorted(predecessors)[-MAX_CANDIDATE_EDGES:]
            }
        )

    path = [last_index]
    for layer in reversed(layers[1:]):
        path.append(layer[path[-1]])
    return path[::-1]


def _longest_edges(origin: complex, targets: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices of the first target and the last few targets with a valid edge from `origin`.

    An edge is valid if it passes within `tolerance` of all earlier targets. Checking its ray is sufficient when no
    earlier target is farther from the origin; otherwise the point-to-segment distances are computed.
    """
    candidates = np.flatnonzero(_rays_within_tolerance(origin, targets, tolerance))
    offsets = targets[: candidates[-1] + 1] - origin
    is_outermost = (abs(offsets) == np.maximum.accumulate(abs(offsets)))[candidates]

    def is_valid_edge(end: int) -> bool:
        fractions = (
            np.clip((offsets[:end] / offsets[end]).real, 0, 1) if offsets[end] else 0
        )
        return bool((abs(offsets[:end] - fractions * offsets[end]) <= tolerance).all())

    return [
        0,
        *candidates[is_outermost][-MAX_CANDIDATE_EDGES:].tolist(),
        *filter(
            is_valid_edge, candidates[~is_outermost][-MAX_CANDIDATE_EDGES:].tolist()
        ),
    ]


def _rays_within_tolerance(
    origin: complex, targets: np.ndarray, tolerance: float, look_ahead: int = 256
) -> np.ndarray:
    """Return a mask of targets whose ray is within `tolerance` of all earlier ones, truncated after the last True."""
    offsets = targets[:look_ahead] - origin
    distances = abs(offsets)
    exceeds_tolerance = distances > tolerance
    angles = np.angle(offsets * np.conj(offsets[exceeds_tolerance.argmax()]))
    half_angles = np.where(
        exceeds_tolerance,
        np.arcsin(tolerance / np.maximum(distances, tolerance)),
        np.inf,
    )
    lower = np.maximum.accumulate(angles - half_angles)
    upper = np.minimum.accumulate(angles + half_angles)
    if look_ahead < len(targets) and lower[-1] <= upper[-1]:
        return _rays_within_tolerance(origin, targets, tolerance, 4 * look_ahead)
    is_valid = (
        (lower <= angles)
        & (angles <= upper)
        & ((distances > 0) | ~np.logical_or.accumulate(exceeds_tolerance))
    )
    return is_valid[: np.flatnonzero(is_valid)[-1] + 1].copy()
