"""Repair invalid parcel geometries so that more parcels get a reliable centroid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.wkt import multipolygon_wkt, polygon_wkt, salvage_wkt
from lotline.geometry.crossings import polygon_crossings
from lotline.geometry.outlines import trace_outlines
from lotline.geometry.shapes import (
    POLYGON_KEY,
    parse_shapes,
    split_polygons,
    with_measures,
)
from lotline.geometry.slivers import close_slivers
from lotline.geometry.sweep import to_map_coordinates, sweep, tile_grids
from lotline.operators.partitioning import union_all
from lotline.sources.scratch import materialize

SLIVER_TOLERANCE = 0.1


def repair_shapes(
    shapes: DataFrame, sliver_tolerance: float = SLIVER_TOLERANCE
) -> DataFrame:
    """Return the `parcel_shape` table with repaired `wkt`, plus `status_before`, `status` and `repairs`.

    WKT that needs no repair or cannot be repaired is unchanged. `repairs` lists the steps applied, in order:

    - `salvaged`: complete points were recovered from truncated or unclosed WKT and its rings were closed.
    - `snapped`: vertices were moved or inserted to close slivers between neighbouring parcels.
    - `untangled`: intersecting rings were rebuilt as the simple polygons that they enclose.
    """
    salvaged = materialize(_salvage_malformed_shapes(parse_shapes(shapes)))
    polygons = materialize(split_polygons(salvaged.filter("status = 'ok'")))
    snapped = materialize(with_measures(close_slivers(polygons, sliver_tolerance)))
    unsnapped = _find_self_intersecting_polygons(polygons).join(
        snapped, POLYGON_KEY, "left_anti"
    )
    resolved = _resolve_self_intersections(
        unsnapped.unionByName(_find_self_intersecting_polygons(snapped))
    )
    return _rewrite_wkt(
        salvaged,
        snapped.select(*POLYGON_KEY, "rings").join(resolved, POLYGON_KEY, "full"),
    )


def repair_layers(**layers: DataFrame) -> DataFrame:
    """Run `repair_shapes` on several layers together so that their boundaries align.

    Each shape keeps its id and gains a `layer` column. Ids need to be unique only within a layer.
    """
    combined = union_all(
        shapes.withColumn("layer", F.lit(name)) for name, shapes in layers.items()
    )
    repaired = repair_shapes(
        combined.withColumn("shape_id", F.struct("shape_id", "layer"))
    )
    return repaired.select("shape_id.shape_id", *repaired.columns[1:], "shape_id.layer")


def _salvage_malformed_shapes(parsed: DataFrame) -> DataFrame:
    return (
        parsed.withColumn(
            "shape",
            F.when(F.col("status") == "malformed", salvage_wkt("wkt")).otherwise(
                F.col("shape")
            ),
        )
        .withColumnRenamed("status", "status_before")
        .selectExpr("*", "IF(shape IS NULL, status_before, 'ok') AS status")
    )


def _find_self_intersecting_polygons(polygons: DataFrame) -> DataFrame:
    """Filter a materialized table to self-intersecting polygons. If there are few, the rest are not shuffled."""
    crossings = polygon_crossings(polygons.withColumn("pin", F.lit(None)))
    keys = materialize(crossings.select(*POLYGON_KEY).distinct())
    return polygons.drop("pin", "status").join(keys, POLYGON_KEY, "left_semi")


def _resolve_self_intersections(polygons: DataFrame) -> DataFrame:
    """Decompose each polygon into the simple polygons that it encloses, returned as `parts`."""
    polygons = materialize(polygons.withColumn("polygon", F.struct(*POLYGON_KEY)))
    trapezoids = to_map_coordinates(
        sweep(
            polygons,
            materialize(tile_grids(polygons, "polygon")),
            "polygon",
            even_odd=True,
        )
    )
    return trace_outlines(trapezoids, "polygon").selectExpr(
        "polygon.*", "shape AS parts"
    )


def _rewrite_wkt(shapes: DataFrame, changed_polygons: DataFrame) -> DataFrame:
    """Replace changed polygons with their snapped `rings` or simple `parts`, and serialize repaired shapes to WKT."""
    changes = changed_polygons.groupBy("shape_id").agg(
        F.expr(
            "map_from_entries(collect_list(struct(polygon_no, coalesce(parts, array(rings))))) AS replacements"
        ),
        F.expr("IF(count(rings) > 0, 'snapped', NULL) AS snapped"),
        F.expr("IF(count(parts) > 0, 'untangled', NULL) AS untangled"),
    )
    # A well-formed single-polygon shape either keeps its WKT or is fully replaced, so avoid shuffling its points.
    shapes = shapes.withColumn(
        "shape",
        F.expr("IF(status_before = 'ok' AND size(shape) = 1, array(NULL), shape)"),
    )
    rebuilt = shapes.join(changes, "shape_id", "left").selectExpr(
        "*",
        "flatten(transform(shape, (rings, i) -> coalesce(try_element_at(replacements, i), array(rings)))) AS repaired",
        "concat_ws(',', IF(status != status_before, 'salvaged', NULL), snapped, untangled) AS repairs",
    )
    wkt = (
        F.when(F.col("repairs") == "", F.col("wkt"))
        .when(F.size("repaired") == 1, polygon_wkt("repaired[0]"))
        .otherwise(multipolygon_wkt("repaired"))
    )
    return rebuilt.select(
        "shape_id", "pin", wkt.alias("wkt"), "status_before", "status", "repairs"
    )
