"""Point-in-polygon joins using ray casting.

Each polygon is split into horizontal bands, and a point is joined only to the edges in its band. An
eastward ray from the point crosses no other edges, so the cost per test is independent of vertex count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import edge_distance
from lotline.geometry.grid import points_in_boxes
from lotline.geometry.shapes import BOUNDS, explode_rings, explode_edges
from lotline.operators.partitioning import disable_broadcast, skew_join
from lotline.sources.scratch import materialize

# Band height, as a multiple of the polygon's mean edge height.
EDGES_PER_BAND = 4


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    key_cols: Sequence[str],
    tolerance: float = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `x`, `y` and the `key_cols` of each polygon that contains the point or is within `tolerance` of it.

    `polygons` must have `rings` with non-overlapping holes and a bounding box; rows sharing a key are duplicates.
    `by` lists the key columns that must also match in `points`. `points` is scanned twice and deduplicated for the test.
    """
    edge_heights = "flatten(transform(rings, ring -> transform(ring, (p, i) -> abs(p.y - ring[greatest(i - 1, 0)].y))))"
    mean_edge_height = f"aggregate({edge_heights}, 0D, (total, rise) -> total + rise) / size(flatten(rings))"
    outlines = polygons.select(*key_cols, "rings", *BOUNDS).dropDuplicates(
        list(key_cols)
    )
    outlines = materialize(
        outlines.selectExpr(
            "*", f"{EDGES_PER_BAND} * {mean_edge_height} + {tolerance}D AS band_height"
        )
    )

    def band_index(y: str) -> str:
        return f"floor(greatest({y} - ymin, 0D) / band_height)"

    candidates = points_in_boxes(
        points.select(*by, "x", "y").distinct(), outlines.drop("rings"), tolerance, by
    )
    min_band = band_index(f"least(a.y, b.y) - {tolerance}D")
    max_band = band_index(f"greatest(a.y, b.y) + {tolerance}D")
    edges = explode_edges(explode_rings(outlines)).selectExpr(
        *key_cols,
        "ring_no = 0 AS of_shell",
        "a",
        "b",
        f"explode(sequence({min_band}, {max_band})) AS band",
    )
    probes = candidates.selectExpr(*key_cols, "x", "y", f"{band_index('y')} AS band")
    point_edges = skew_join(probes, disable_broadcast(edges), [*key_cols, "band"])

    crosses = "(a.y > y) != (b.y > y) AND x - b.x < try_divide((y - b.y) * (a.x - b.x), a.y - b.y)"
    is_inside = f"count_if(of_shell AND {crosses}) % 2 = 1 AND count_if(NOT of_shell AND {crosses}) % 2 = 0"
    is_on_boundary = f"any({edge_distance('x', 'y', 'a', 'b')} <= {tolerance}D)"
    coverage = point_edges.groupBy(*key_cols, "x", "y").agg(
        F.expr(f"{is_inside} OR {is_on_boundary} AS is_covered")
    )
    return coverage.filter("is_covered").drop("is_covered")
