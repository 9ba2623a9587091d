"""Compute the union of each group of polygons as a table of non-overlapping trapezoids.

A trapezoid has vertical sides at `x0` and `x1`, a lower edge from height `low0` to `low1` and an
upper edge from `high0` to `high1`. With this decomposition, area and centroid reduce to sums,
and containment and overlap reduce to joins.

Each group's plane is partitioned into tiles for parallelism, so a parcel with widely scattered parts
is merged by as many tasks as it has tiles. Each tile is split into vertical slabs at every vertex
and intersection. Edges cannot cross inside a slab, so sorting them by height gives the covered
intervals. Near-coincident edges may sort in either order, but that only affects the sliver between
them, so the method is robust to floating-point error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import interpolate, consecutive_pairs, signed_area
from lotline.geometry.shapes import explode_rings, explode_edges
from lotline.operators.partitioning import skew_join, repartition_for_compute
from lotline.sources.scratch import materialize, materialize_if_any

X_COLUMNS = ("x0", "x1")
Y_COLUMNS = ("low0", "low1", "high0", "high1")
TRAPEZOID_AREA = "(x1 - x0) * (high0 - low0 + (high1 - low1)) / 2"

# Approximate tile width in edges and tile height in polygons, based on the group's typical polygon.
EDGES_PER_TILE = 16
POLYGONS_PER_TILE = 2
# A tile with more edges than this is subdivided, provided its polygons are small enough to benefit.
MAX_TILE_EDGES = 4096
# Within a tile, edges are first bucketed into runs of this many slabs, to avoid scanning all edges for each slab.
SLABS_PER_RUN = 32

# Intervals closer than MERGE_GAP are merged; those thinner than MIN_HEIGHT are dropped as noise.
MERGE_GAP = 1e-7
MIN_HEIGHT = 1e-9

_TILE_BOUNDS = ("west", "east", "south", "north")


def tile_grids(polygons: DataFrame, key: str) -> DataFrame:
    """Return each group's `n_polygons`, `n_rings`, `n_points`, grid origin and tile size.

    Tile size scales with the root mean square size of the group's polygons, which keeps the number
    of (edge, tile) pairs proportional to the number of edges for any size distribution.
    """
    return polygons.groupBy(key).agg(
        F.expr("count(*) AS n_polygons"),
        F.expr("sum(n_rings) AS n_rings"),
        F.expr("sum(n_points) AS n_points"),
        F.expr("min(xmin) AS origin_x"),
        F.expr("min(ymin) AS origin_y"),
        F.expr(
            f"{_tile_size(f'{EDGES_PER_TILE} * (xmax - xmin) / n_points', 'n_points')} AS tile_width"
        ),
        F.expr(
            f"{_tile_size(f'{POLYGONS_PER_TILE} * (ymax - ymin)', 'n_points')} AS tile_height"
        ),
    )


def sweep(
    polygons: DataFrame, grids: DataFrame, key: str, even_odd: bool = False
) -> DataFrame:
    """Return the trapezoids of every group in `grids`, a materialized subset of the `tile_grids` output.

    Coordinates are relative to the group's `origin_x` and `origin_y` to preserve precision in sums;
    see `to_map_coordinates`. Set `even_odd` to use the even-odd fill rule, which gives intersecting
    rings a well-defined interior. If a grid has a `frame`, which must be a multiple of its tile sizes,
    the sweep is clipped to the square with that side length at the grid's origin.
    """
    edges = tiled_edges(polygons, grids, key)
    tiles = (
        repartition_for_compute(edges, key, "west", "south")
        .groupBy(key, "origin_x", "origin_y", *_TILE_BOUNDS)
        .agg(F.expr("collect_list(struct(x0, y0, x1, y1, opens)) AS edges"))
    )
    trapezoids = _slabs_to_trapezoids(
        _split_at_crossings(_split_at_vertices(tiles)), even_odd
    )
    return trapezoids.select(key, "origin_x", "origin_y", *X_COLUMNS, *Y_COLUMNS)


def tiled_edges(polygons: DataFrame, grids: DataFrame, key: str) -> DataFrame:
    """Replicate each edge to every tile in its x range and its polygon's y range, adding the tile bounds.

    Including tiles above and below the edge lets each tile compute its coverage independently. Dense
    tiles, such as those with small lots next to a huge polygon, are subdivided based on their contents.
    """
    frame = "frame" if "frame" in grids.columns else "double(NULL) AS frame"
    grid_params = grids.selectExpr(
        key, "origin_x", "origin_y", "tile_width", "tile_height", frame
    )
    polygons_with_grid = skew_join(
        polygons.select(key, "rings", "ymin", "ymax"), grid_params, key
    ).distinct()
    edges = _explode_to_tiles(_directed_edges(polygons_with_grid, key))
    if grids.filter(f"n_points > {MAX_TILE_EDGES}").isEmpty():
        return edges

    tile_key = [key, *_TILE_BOUNDS]
    size_columns = ["tile_width", "tile_height"]
    width = _tile_size(
        f"{EDGES_PER_TILE // 4} * (least(x1, east) - greatest(x0, west))"
    )
    height = _tile_size(
        f"{POLYGONS_PER_TILE} * (least(top, north) - greatest(bottom, south))"
    )
    while True:
        edges = materialize(edges)
        tile_stats = edges.groupBy(*tile_key, *size_columns).agg(
            F.expr("count(*) AS n_edges"),
            F.expr(f"{width} AS width"),
            F.expr(f"{height} AS height"),
        )
        dense_tiles = tile_stats.filter(
            f"n_edges > {MAX_TILE_EDGES} AND (width < tile_width OR height < tile_height)"
        )
        dense_tiles = materialize_if_any(
            dense_tiles.select(*tile_key, "width", "height")
        )
        if dense_tiles is None:
            return edges
        new_sizes = {
            name: F.least(name, name.removeprefix("tile_")) for name in size_columns
        }
        edges = _explode_to_tiles(
            skew_join(edges, dense_tiles, tile_key, "left")
            .withColumns(new_sizes)
            .select(*edges.columns)
        )


def to_map_coordinates(trapezoids: DataFrame) -> DataFrame:
    """Translate the output of `sweep` back to map coordinates, dropping slabs whose width rounds to zero."""
    translated = {name: F.expr(f"origin_x + {name}") for name in X_COLUMNS}
    translated |= {name: F.expr(f"origin_y + {name}") for name in Y_COLUMNS}
    return (
        trapezoids.withColumns(translated)
        .drop("origin_x", "origin_y")
        .filter("x0 < x1")
    )


def region_trapezoids(polygons: DataFrame, key: str) -> DataFrame:
    """Return the trapezoids of every group in a materialized polygon table, in map coordinates."""
    return to_map_coordinates(
        sweep(polygons, materialize(tile_grids(polygons, key)), key)
    )


def _tile_size(extent: str, weight: str = "1") -> str:
    """Build SQL for the root mean square extent, rounded up to a power of two so finer tiles nest in coarser ones."""
    return f"pow(2, ceil(log2(sqrt(sum({weight} * pow({extent}, 2)) / sum({weight})))))"


def _directed_edges(polygons: DataFrame, key: str) -> DataFrame:
    """Return each edge oriented left to right, with its polygon's `bottom` and `top`.

    The frame, if any, is the initial tile. `opens` is true if the polygon's interior lies above the edge.
    Vertical edges do not affect coverage and are dropped.
    """
    rings = explode_rings(polygons).selectExpr(
        "*", f"({signed_area('ring')} > 0) = (ring_no = 0) AS filled_on_left"
    )
    edges = explode_edges(rings).selectExpr(
        key,
        "origin_x",
        "origin_y",
        "tile_width",
        "tile_height",
        "least(a, b).x - origin_x AS x0",
        "least(a, b).y - origin_y AS y0",
        "greatest(a, b).x - origin_x AS x1",
        "greatest(a, b).y - origin_y AS y1",
        "(a.x < b.x) = filled_on_left AS opens",
        "ymin - origin_y AS bottom",
        "ymax - origin_y AS top",
        *(
            f"{factor} * frame AS {bound}"
            for factor, bound in zip((0, 1, 0, 1), _TILE_BOUNDS)
        ),
    )
    return edges.filter(
        "greatest(x0, west) < least(x1, east) AND (bottom < north AND top > south) IS NOT FALSE"
    )


def _explode_to_tiles(edges: DataFrame) -> DataFrame:
    """Replicate each edge to the `tile_width` by `tile_height` subtiles of its current tile."""

    def explode_tile_range(low: str, high: str, size: str) -> str:
        return f"explode(sequence(floor({low} / {size}), ceil({high} / {size}) - 1))"

    return (
        edges.selectExpr(
            "*",
            f"{explode_tile_range('greatest(x0, west)', 'least(x1, east)', 'tile_width')} AS tile_x",
        )
        .selectExpr(
            "*",
            f"{explode_tile_range('greatest(bottom, south)', 'least(top, north)', 'tile_height')} AS tile_y",
        )
        .selectExpr(
            *(name for name in edges.columns if name not in _TILE_BOUNDS),
            "tile_x * tile_width AS west",
            "(tile_x + 1) * tile_width AS east",
            "tile_y * tile_height AS south",
            "(tile_y + 1) * tile_height AS north",
        )
    )


def _split_at_vertices(tiles: DataFrame) -> DataFrame:
    """Return one row per slab between consecutive vertices, with the sorted heights of the `lines` that span it."""

    def interpolate_y(x: str) -> str:
        return interpolate("e.y0", "e.y1", f"(({x} - e.x0) / (e.x1 - e.x0))")

    split_points = (
        "transform(concat(edges.x0, edges.x1), x -> least(greatest(x, west), east))"
    )
    lines = f"""sort_array(transform(filter(run_edges, e -> e.x0 <= s.x0 AND e.x1 >= s.x1),
        e -> struct({interpolate_y("s.x0")} AS y0, {interpolate_y("s.x1")} AS y1, e.opens AS opens)))"""
    runs = f"""transform(
        transform(sequence(1, size(cuts) - 1, {SLABS_PER_RUN}), first -> slice(cuts, first, {SLABS_PER_RUN + 1})),
        run -> struct(run AS run_cuts,
                      filter(edges, e -> e.x1 > run[0] AND e.x0 < element_at(run, -1)) AS run_edges))"""
    slabs = f"""transform({consecutive_pairs("run_cuts", "x0", "x1")},
        s -> struct(s.x0 AS slab_x0, s.x1 AS slab_x1, {lines} AS lines))"""
    return (
        tiles.selectExpr("*", f"sort_array(array_distinct({split_points})) AS cuts")
        .selectExpr("*", f"inline({runs})")
        .selectExpr("*", f"inline({slabs})")
        .filter("size(lines) > 0")
    )


def _split_at_crossings(slabs: DataFrame) -> DataFrame:
    """Split slabs further wherever a line crosses another line or the tile boundary.

    Each part spans the fractions `share0` to `share1` of its slab's width.
    """
    has_crossings = """lines.y1 != sort_array(lines.y1) OR exists(lines, p ->
        (p.y0 < south) != (p.y1 < south) OR (p.y0 > north) != (p.y1 > north))"""
    boundary_lines = (
        "transform(array(south, north), y -> struct(y AS y0, y AS y1, false AS opens))"
    )
    crossings = """flatten(transform(rivals, p -> transform(filter(rivals, q -> p.y0 < q.y0 AND p.y1 > q.y1),
        q -> (q.y0 - p.y0) / ((q.y0 - p.y0) + (p.y1 - q.y1)))))"""
    return (
        slabs.selectExpr(
            "*",
            f"IF({has_crossings}, concat(lines, {boundary_lines}), array()) AS rivals",
        )
        .selectExpr(
            "*", f"sort_array(array_union(array(0D, 1D), {crossings})) AS shares"
        )
        .selectExpr("*", f"inline({consecutive_pairs('shares', 'share0', 'share1')})")
    )


def _slabs_to_trapezoids(slabs: DataFrame, even_odd: bool) -> DataFrame:
    """Convert each slab to trapezoids, clipped to its tile.

    With opening and closing lines sorted separately, the interval between the n-th of each is
    covered. Overlapping intervals are merged: a new one starts wherever an opening line lies above
    the previous closing line.
    """
    mid_y, left_y, right_y = (
        interpolate("p.y0", "p.y1", fraction)
        for fraction in ("((share0 + share1) / 2)", "share0", "share1")
    )
    sorted_lines = f"sort_array(transform(lines, p -> struct({mid_y} AS middle, {left_y} AS y0, {right_y} AS y1, p.opens)))"
    is_opening = "i % 2 = 0" if even_odd else "p.opens"
    starts = f"filter(opening, (p, i) -> i = 0 OR p.middle > closing[i - 1].middle + {MERGE_GAP})"
    ends = f"filter(closing, (p, i) -> i = size(closing) - 1 OR opening[i + 1].middle > p.middle + {MERGE_GAP})"
    x_exprs = [
        f"{interpolate('slab_x0', 'slab_x1', f'share{end}')} AS x{end}" for end in "01"
    ]
    y_exprs = [
        f"least(greatest({line}.y{end}, south), north) AS {line}{end}"
        for line in ("low", "high")
        for end in "01"
    ]
    return (
        slabs.selectExpr("*", f"{sorted_lines} AS stack")
        .selectExpr(
            "*",
            f"filter(stack, (p, i) -> {is_opening}) AS opening",
            f"filter(stack, (p, i) -> NOT {is_opening}) AS closing",
        )
        .selectExpr("*", f"inline(arrays_zip({starts}, {ends})) AS (low, high)")
        .selectExpr("*", *x_exprs, *y_exprs)
        .filter(f"x0 < x1 AND (high0 - low0) + (high1 - low1) > {MIN_HEIGHT}")
    )
