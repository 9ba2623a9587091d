"""Compute the area and centroid of the union of each parcel's polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import any_boxes_overlap
from lotline.geometry.ground import build_parcel_footprints, resolve_overlapping_holes
from lotline.geometry.shapes import BOUNDS, MAX_PAIRWISE_BOXES
from lotline.geometry.sweep import sweep, tile_grids
from lotline.operators.partitioning import top_n_per_key
from lotline.sources.scratch import materialize


def parcel_centroids(footprints: DataFrame) -> DataFrame:
    """Return `parcel_measures` with centroids rounded to six decimals so summation order cannot affect tie-breaking."""
    return parcel_measures(footprints).selectExpr(
        "pin", "round(x, 6) AS x", "round(y, 6) AS y", "union_area"
    )


def parcel_measures(footprints: DataFrame) -> DataFrame:
    """Return `pin, x, y, union_area` for every parcel with a footprint.

    Overlaps count once, and holes are subtracted unless another polygon covers them. Most parcels consist of a
    few duplicate or disjoint polygons, so their precomputed areas and centroids are aggregated directly. Only
    the remaining parcels go through the sweep-line algorithm.
    """
    parts = footprints.select(
        "pin", F.struct("outline_hash", *BOUNDS, "area", "x", "y").alias("piece")
    )
    capped_parts = top_n_per_key(
        parts, ["pin"], ["piece.outline_hash"], MAX_PAIRWISE_BOXES + 1, "rank"
    )
    parcels = capped_parts.groupBy("pin").agg(
        F.expr("sort_array(collect_set(piece)) AS pieces"), F.expr("count(*) AS n_seen")
    )

    def sum_expr(term: str) -> str:
        return f"aggregate(pieces, 0D, (so_far, piece) -> so_far + {term})"

    def centroid_expr(axis: str) -> str:
        origin = f"pieces[0].{axis}"
        return f"{origin} + {sum_expr(f'piece.area * (piece.{axis} - {origin})')} / {sum_expr('piece.area')} AS {axis}"

    may_overlap = (
        f"n_seen > {MAX_PAIRWISE_BOXES} OR {any_boxes_overlap('pieces')} AS may_overlap"
    )
    totals = parcels.selectExpr(
        "pin",
        *map(centroid_expr, "xy"),
        f"{sum_expr('piece.area')} AS area",
        may_overlap,
    )
    totals = materialize(
        totals.join(
            tile_grids(footprints, "pin").filter("n_polygons > 1"), "pin", "left"
        )
    )
    measures = totals.filter("NOT may_overlap").select("pin", "x", "y", "area")
    overlap_candidates = totals.filter("may_overlap")
    if not overlap_candidates.isEmpty():
        measures = measures.unionByName(
            trapezoid_measures(sweep(footprints, overlap_candidates, "pin"))
        )
    return measures.withColumnRenamed("area", "union_area")


def parcel_areas(polygons: DataFrame) -> DataFrame:
    """Return `parcel_centroids` plus `n_shapes` (parsed shape count) and `summed_area` (double-counts overlaps)."""
    parsed_polygons = polygons.filter("status = 'ok' AND pin IS NOT NULL")
    resolved_polygons = resolve_overlapping_holes(parsed_polygons)
    shape_counts = parsed_polygons.groupBy("pin").agg(
        F.expr("count_if(polygon_no = 0) AS n_shapes")
    )
    area_sums = resolved_polygons.groupBy("pin").agg(F.expr("sum(area) AS summed_area"))
    return (
        parcel_centroids(build_parcel_footprints(resolved_polygons))
        .join(shape_counts, "pin")
        .join(area_sums, "pin")
    )


def trapezoid_measures(trapezoids: DataFrame) -> DataFrame:
    """Aggregate the trapezoids produced by `sweep` into `pin, x, y, area` for each parcel."""
    with_dimensions = trapezoids.selectExpr(
        "*",
        "x1 - x0 AS width",
        "high0 - low0 AS height0",
        "high1 - low1 AS height1",
        "(low0 + high0) / 2 AS y0",
        "(low1 + high1) / 2 AS y1",
    )
    area = "sum(width * (height0 + height1) / 2)"

    def centroid_expr(axis: str) -> str:
        moment = f"width * ({axis}0 * (2 * height0 + height1) + {axis}1 * (height0 + 2 * height1)) / 6"
        return f"min(origin_{axis}) + sum({moment}) / {area} AS {axis}"

    return with_dimensions.groupBy("pin").agg(
        F.expr(centroid_expr("x")),
        F.expr(centroid_expr("y")),
        F.expr(f"{area} AS area"),
    )
