"""Parcel measures computed per tile on a fixed grid, so an update only recomputes the affected tiles.

A polygon's area cannot be subtracted from a union, because another polygon may cover the same area. Tiles do not
overlap, so one tile's measures can be replaced and the parcel's centroid re-aggregated from all of its tiles.

A `tile` is a struct of `pin`, `level`, `col` and `row`. Its side length is `TILE_SIZE * 2**level`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.geometry.centroids import parcel_measures, trapezoid_measures
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.shapes import has_area, may_have_area
from lotline.geometry.sweep import sweep, tile_grids
from lotline.operators.bloom import possibly_matching
from lotline.operators.partitioning import can_broadcast, skew_join
from lotline.sources.scratch import materialize, materialize_if_any

# Must be a power of two so that the smaller sweep tiles nest inside it.
TILE_SIZE = 4096
# A parcel's tile size is doubled until no polygon's width or height exceeds this many tiles.
MAX_TILES_ACROSS = 16

_MEASURES = ("area", "x", "y")


def tile_levels(polygons: DataFrame) -> DataFrame:
    """Return the `pin` and minimum required tile `level` for each polygon."""
    min_level = F.expr(
        f"ceil(log2(greatest(xmax - xmin, ymax - ymin) / {TILE_SIZE * MAX_TILES_ACROSS}))"
    )
    return polygons.select(
        "pin", F.greatest(F.when(may_have_area(), min_level), F.lit(0)).alias("level")
    )


def with_levels(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the `level` for each row's pin. Pins missing from `levels` default to 0, so that table can stay small."""
    return skew_join(df, levels.select("pin", "level"), "pin", "left").fillna(
        {"level": 0}
    )


def assign_tiles(polygons: DataFrame, levels: DataFrame) -> DataFrame:
    """Explode each polygon to every `tile` its bounding box overlaps at its parcel's level, flagging one `is_first`."""
    tiled_polygons = with_levels(polygons, levels)
    for name, axis in (("col", "x"), ("row", "y")):
        first = F.expr(f"floor({axis}min / {_tile_side_length('level')})")
        last = F.when(
            may_have_area(),
            F.expr(f"ceil({axis}max / {_tile_side_length('level')}) - 1"),
        )
        tiled_polygons = tiled_polygons.select(
            "*",
            F.posexplode(F.sequence(first, F.greatest(first, last))).alias(
                f"{name}_no", name
            ),
        )
    tile_expr = "struct(pin, level, col, row) AS tile"
    return tiled_polygons.selectExpr(
        tile_expr, "col_no + row_no = 0 AS is_first", *polygons.columns
    )


def measure_tiles(tiled_polygons: DataFrame) -> DataFrame:
    """Compute `pin, tile, n_shapes, area, x, y` per tile from materialized `assign_tiles` output.

    The input must include all polygons of each tile. Area and centroid describe the union within the tile, and are
    NULL if it is empty. Each shape is counted on its first tile. Most tiles hold a single, fully contained polygon
    and reuse its measures. Only the remaining tiles need the polygon geometry.
    """
    crosses_boundary = "xmin < origin_x OR ymin < origin_y OR xmax > origin_x + frame OR ymax > origin_y + frame"
    agg_exprs = (
        F.expr("count_if(is_first AND polygon_no = 0) AS n_shapes"),
        F.expr(f"any({crosses_boundary}) AS is_cut"),
        F.expr("count(*) > 1 OR any(holes_may_overlap) AS may_overlap"),
        *(F.max(F.when(has_area(), F.col(name))).alias(name) for name in _MEASURES),
    )
    tiles = materialize(
        tiled_polygons.withColumns(_tile_frame_columns("tile"))
        .groupBy("tile")
        .agg(*agg_exprs)
    )
    measures = tiles.filter("NOT (is_cut OR may_overlap)")
    if (
        complex_tiles := materialize_if_any(
            tiles.filter("is_cut OR may_overlap").drop(*_MEASURES)
        )
    ) is not None:
        measures = measures.unionByName(
            complex_tiles.join(
                _measure_unions(tiled_polygons, complex_tiles), "tile", "left"
            )
        )
    return measures.select("tile.pin", "tile", "n_shapes", *_MEASURES)


def parcel_totals(tiles: DataFrame) -> DataFrame:
    """Aggregate all tile measures into `pin, x, y, union_area, n_shapes` for each parcel with positive area."""
    totals = tiles.groupBy("pin").agg(
        *(
            F.expr(f"round(try_divide(sum(area * {axis}), sum(area)), 6) AS {axis}")
            for axis in "xy"
        ),
        F.expr("sum(area) AS union_area"),
        F.expr("sum(n_shapes) AS n_shapes"),
    )
    return totals.filter("union_area > 0")


def _measure_unions(tiled_polygons: DataFrame, tiles: DataFrame) -> DataFrame:
    """Measure each tile's union like a parcel, or with a sweep clipped to the tile bounds if `is_cut` is set."""
    polygons = (
        tiled_polygons
        if can_broadcast(tiles)
        else possibly_matching(tiled_polygons, tiles, "tile")
    )
    polygons = skew_join(polygons, tiles.select("tile", "is_cut"), "tile").withColumn(
        "pin", F.struct("tile", "is_cut")
    )
    footprints = build_parcel_footprints(
        materialize(polygons.drop("tile", "is_cut", "is_first"))
    )
    contained = footprints.filter("NOT pin.is_cut")
    crossing = footprints.filter("pin.is_cut")

    measures = parcel_measures(contained).withColumnRenamed("union_area", "area")
    clamped_sizes = {
        name: F.least(name, "frame") for name in ("tile_width", "tile_height")
    }
    grids = materialize_if_any(
        tile_grids(crossing, "pin")
        .withColumns(_tile_frame_columns("pin.tile"))
        .withColumns(clamped_sizes)
    )
    if grids is not None:
        measures = measures.unionByName(
            trapezoid_measures(sweep(crossing, grids, "pin"))
        )
    return measures.select("pin.tile", *_MEASURES)


def _tile_frame_columns(tile_col: str) -> dict[str, Column]:
    side_length = F.expr(_tile_side_length(f"{tile_col}.level"))
    return {
        "frame": side_length,
        "origin_x": F.col(f"{tile_col}.col") * side_length,
        "origin_y": F.col(f"{tile_col}.row") * side_length,
    }


def _tile_side_length(level_col: str) -> str:
    return f"({TILE_SIZE} * pow(2, {level_col}))"
