"""Dissolve each parcel's shapes into a single geometry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.polygons import drop_consecutive_duplicates
from lotline.functions.wkt import multipolygon_wkt, ring_wkt
from lotline.geometry.outlines import trace_rings
from lotline.geometry.sweep import TRAPEZOID_AREA, to_map_coordinates, sweep, tile_grids
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize


def dissolve_parcels(footprints: DataFrame) -> DataFrame:
    """Dissolve each parcel into one clean MULTIPOLYGON, returning `pin, wkt, n_polygons, n_holes, union_area`."""
    grids = materialize(
        tile_grids(footprints, "pin").filter("n_polygons > 1 OR n_rings > 2")
    )
    simple_parcels = skew_join(
        footprints, grids.select("pin"), "pin", "left_anti"
    ).select(
        "pin",
        multipolygon_wkt(
            f"array(transform(rings, ring -> {drop_consecutive_duplicates('ring')}))"
        ).alias("wkt"),
        F.expr("1 AS n_polygons"),
        F.expr("n_rings - 1 AS n_holes"),
        F.expr("area AS union_area"),
    )
    trapezoids = materialize(sweep(footprints, grids, "pin"))
    areas = trapezoids.groupBy("pin").agg(
        F.expr(f"sum({TRAPEZOID_AREA}) AS union_area")
    )
    return simple_parcels.unionByName(
        _rings_to_wkt(trace_rings(to_map_coordinates(trapezoids), "pin")).join(
            areas, "pin"
        )
    )


def _rings_to_wkt(rings: DataFrame) -> DataFrame:
    """Build each parcel's WKT. Rings are serialized before the shuffle, so the aggregation only concatenates strings."""
    serialized_rings = rings.select(
        "pin",
        "shell",
        F.struct("is_hole", ring_wkt("ring").alias("text")).alias("ring"),
    )
    polygons = serialized_rings.groupBy("pin", "shell").agg(
        F.expr(
            "'(' || array_join(sort_array(collect_list(ring)).text, ', ') || ')' AS text"
        ),
        F.expr("count_if(ring.is_hole) AS n_holes"),
    )
    return polygons.groupBy("pin").agg(
        F.expr(
            "'MULTIPOLYGON (' || array_join(sort_array(collect_list(text)), ', ') || ')' AS wkt"
        ),
        F.expr("int(count(*)) AS n_polygons"),
        F.expr("int(sum(n_holes)) AS n_holes"),
    )
