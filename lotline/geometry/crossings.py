"""Detect self-intersecting polygons. Edges that only touch or are collinear do not count as crossing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import consecutive_pairs, cross_product
from lotline.geometry.shapes import POLYGON_KEY
from lotline.operators.partitioning import skew_join

# A polygon with up to this many points is checked within its own row, without a shuffle.
MAX_IN_ROW_POINTS = 32
# Maximum relative floating-point error between a coordinate and its source decimal value.
RELATIVE_EPSILON = 2e-15

_EDGES_EXPR = (
    f"flatten(transform(rings, ring -> {consecutive_pairs('ring', 'a', 'b')})) AS edges"
)
_NOISE_EXPR = f"{RELATIVE_EPSILON} * greatest(-xmin, -ymin, xmax, ymax) AS noise"


def polygon_crossings(polygons: DataFrame) -> DataFrame:
    """Return one `shape_id, polygon_no, pin` row per pair of crossing edges within a polygon."""
    crossing_pairs = f"flatten(transform(edges, (p, i) -> filter(slice(edges, i + 2, size(edges)), q -> {_edges_cross_expr()})))"
    in_row_crossings = (
        polygons.filter(f"n_points <= {MAX_IN_ROW_POINTS}")
        .selectExpr("*", _EDGES_EXPR, _NOISE_EXPR)
        .selectExpr(*POLYGON_KEY, "pin", f"explode({crossing_pairs})")
    )
    grid_crossings = _crossings_by_cell(
        polygons.filter(
            f"n_points > {MAX_IN_ROW_POINTS} AND xmin < xmax AND ymin < ymax"
        )
    )
    return in_row_crossings.select(*POLYGON_KEY, "pin").union(
        grid_crossings.select(*POLYGON_KEY, "pin")
    )


def find_self_intersecting_shapes(polygons: DataFrame) -> DataFrame:
    """Return `shape_id, pin, n_crossings` for each shape that has crossing edges."""
    return (
        polygon_crossings(polygons)
        .groupBy("shape_id", "pin")
        .agg(F.count("*").alias("n_crossings"))
    )


def _edges_cross_expr() -> str:
    """Build a SQL predicate for whether edges `p` and `q` straddle each other by more than the `noise` tolerance."""

    def straddles(edge: str, line: str) -> str:
        error_bound = (
            f"noise * (abs({line}.b.x - {line}.a.x) + abs({line}.b.y - {line}.a.y))"
        )
        sides = (
            f"rint(try_divide({cross_product(f'{line}.a', f'{line}.b', f'{edge}.{end}')}, {error_bound}))"
            for end in "ab"
        )
        return f"{' * '.join(sides)} < 0"

    return (
        f"p.b != q.a AND p.a != q.b AND {straddles('p', 'q')} AND {straddles('q', 'p')}"
    )


def _crossings_by_cell(polygons: DataFrame) -> DataFrame:
    """Find crossings among edges that share a grid cell. Cell size scales with the polygon's mean edge length."""
    perimeter = "aggregate(edges, 0D, (total, e) -> total + abs(e.b.x - e.a.x) + abs(e.b.y - e.a.y))"
    scaled_endpoints = [
        f"({sql_func}(edge.a, edge.b).{axis} - {axis}min) / cell_size AS {axis}{i}"
        for i, sql_func in enumerate(("least", "greatest"))
        for axis in "xy"
    ]
    edge_cells = (
        polygons.selectExpr("*", _EDGES_EXPR, _NOISE_EXPR)
        .selectExpr("*", f"2 * {perimeter} / size(edges) AS cell_size")
        .selectExpr("*", "posexplode(edges) AS (edge_no, edge)")
        .selectExpr("*", *scaled_endpoints)
        .selectExpr("*", "explode(sequence(floor(x0), floor(x1))) AS cell_x")
        .selectExpr(
            "*",
            "y0 + (y1 - y0) * coalesce(try_divide(greatest(x0, cell_x) - x0, x1 - x0), 0) AS y_in",
            "y0 + (y1 - y0) * coalesce(try_divide(least(x1, cell_x + 1) - x0, x1 - x0), 1) AS y_out",
        )
        .selectExpr(
            "*",
            "floor(least(y_in, y_out) - 1e-6) AS lowest",
            "floor(greatest(y_in, y_out) + 1e-6) AS highest",
        )
        .selectExpr("*", "explode(sequence(lowest, highest)) AS cell_y")
    )
    join_keys = [*POLYGON_KEY, "cell_x", "cell_y"]
    left_edges = edge_cells.selectExpr(
        *join_keys, "pin", "noise", "edge_no AS i", "edge AS p"
    )
    pairs = skew_join(
        left_edges,
        edge_cells.selectExpr(*join_keys, "edge_no AS j", "edge AS q"),
        join_keys,
    )
    return (
        pairs.filter(f"i < j AND {_edges_cross_expr()}")
        .select(*POLYGON_KEY, "pin", "i", "j")
        .distinct()
    )
