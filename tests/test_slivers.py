"""Tests for the shuffle cost of closing slivers on a layer that has few of them."""

from itertools import product

from lotline.geometry.shapes import load_polygons
from lotline.geometry.slivers import close_slivers
from lotline.sources.schemas import PARCEL_SHAPE
from tests.support import (
    box_ring_wkt,
    collect_by_key,
    make_df,
    measuring,
    polygon_wkt,
    make_shape_rows,
)


def test_shuffle_volume_is_bounded_for_vertices_far_from_slivers(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    lots = [(-8, -8, -0.02, 0), (0.03, -8, 8, -4)]
    lots += [(x, y, x + 9, y + 9) for x, y in product(range(100, 500, 20), repeat=2)]
    polygons = load_polygons(
        make_df(
            spark,
            PARCEL_SHAPE,
            make_shape_rows(
                {str(lot): [polygon_wkt(box_ring_wkt(*lot))] for lot in lots}
            ),
        )
    )
    with measuring(spark) as metrics:
        changed_rings = collect_by_key(
            close_slivers(polygons, 0.1), "shape_id", "rings"
        )
    assert {
        shape_id: [(p["x"], p["y"]) for p in shell]
        for shape_id, (shell,) in changed_rings.items()
    } == {
        1: [(-8, -8), (-0.02, -8), (0.03, -4), (-0.02, 0), (-8, 0), (-8, -8)],
        2: [(-0.02, -8), (8, -8), (8, -4), (0.03, -4), (-0.02, -8)],
    }
    assert metrics["rows_shuffled"] < 12 * 4 * len(lots)
