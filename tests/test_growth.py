"""Tests for the shuffle cost of incrementally adding polygons to parcels."""

from lotline.geometry.growth import with_measure_deltas
from lotline.geometry.shapes import load_polygons
from lotline.sources.schemas import PARCEL_SHAPE
from tests.support import (
    box_ring_wkt,
    collect_by_key,
    make_df,
    measuring,
    polygon_wkt,
    make_shape_rows,
)


def test_neighbor_search_is_limited_to_parcels_with_existing_polygons(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    new_parcels = {
        f"P{x}": [polygon_wkt(box_ring_wkt(x, 0, x + 2, 2))] for x in range(1000)
    }
    shape_rows = make_shape_rows(
        {
            "growing": [
                polygon_wkt(box_ring_wkt(0, 0, 4, 2)),
                polygon_wkt(box_ring_wkt(2, 0, 8, 2)),
            ]
        }
        | new_parcels
    )
    polygons_df = load_polygons(make_df(spark, PARCEL_SHAPE, shape_rows))
    with measuring(spark) as metrics:
        deltas_df = with_measure_deltas(
            polygons_df.filter("shape_id > 1"), polygons_df.filter("shape_id = 1")
        )
        actual = collect_by_key(deltas_df.select("pin", "gain.area"), "pin", "area")
    assert actual == dict.fromkeys(new_parcels, 4) | {"growing": 8}
    assert metrics["rows_shuffled"] < 12 * len(shape_rows)
