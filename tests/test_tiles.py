"""Tests for the shuffle cost of computing parcel measurements per tile."""

from lotline.geometry.shapes import load_polygons
from lotline.geometry.tiles import measure_tiles, assign_tiles, tile_levels
from lotline.sources.schemas import PARCEL_SHAPE
from lotline.sources.scratch import materialize
from tests.support import (
    box_ring_wkt,
    collect_by_key,
    make_df,
    measuring,
    polygon_wkt,
    make_shape_rows,
)


def test_single_polygon_tiles_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shapes_by_pin = {
        f"P{x}": [polygon_wkt(box_ring_wkt(x, 0, x + 2, 2))] for x in range(1000)
    }
    shape_rows = make_shape_rows(
        shapes_by_pin
        | {
            "two pieces": [
                polygon_wkt(box_ring_wkt(0, 0, 4, 2)),
                polygon_wkt(box_ring_wkt(2, 0, 8, 2)),
            ]
        }
    )
    polygons_df = load_polygons(make_df(spark, PARCEL_SHAPE, shape_rows))
    tiled_df = materialize(
        assign_tiles(polygons_df, tile_levels(polygons_df).distinct())
    )
    with measuring(spark) as metrics:
        actual = collect_by_key(
            measure_tiles(tiled_df), "pin", "n_shapes", "area", "x", "y"
        )
    assert actual == {f"P{x}": (1, 4, x + 1, 1) for x in range(1000)} | {
        "two pieces": (2, 16, 4, 1)
    }
    assert metrics["rows_shuffled"] < 1.5 * len(shape_rows)
