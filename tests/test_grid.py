"""Tests for the results and shuffle volume of grid-based spatial joins."""

from lotline.geometry.grid import points_in_boxes
from tests.support import collect_by_key, measuring

BOXES_SCHEMA = "name int, xmin double, ymin double, xmax double, ymax double"


def test_points_are_shuffled_once_with_skewed_cell_and_mixed_box_sizes(spark):
    boxes = [(box_id, 0.0, 0.0, 1.0, 2.0) for box_id in range(300)] + [
        (300, 0.5, 0.0, 20.0, 20.0)
    ]
    points_df = spark.range(16_384).selectExpr("id / 4096 AS x", "1D AS y")
    with measuring(spark) as metrics:
        pairs_df = points_in_boxes(
            points_df, spark.createDataFrame(boxes, BOXES_SCHEMA)
        )
        actual = collect_by_key(pairs_df.groupBy("name").count(), "name", "count")
    assert actual == dict.fromkeys(range(300), 4097) | {300: 16_384 - 2048}
    # The skewed cell has 128 point blocks and 3 box blocks; each row is replicated to every block of the other side.
    assert metrics["rows_shuffled"] < 3 * 16_384 + 128 * 301 + 5000
