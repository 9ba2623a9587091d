"""Tests for finding pairs of overlapping bounding boxes."""

import random
from itertools import combinations

from lotline.geometry.grid import MAX_CELL_BOXES, overlapping_boxes
from lotline.sources.scratch import materialize
from tests.support import measuring, collect_sorted_tuples


def test_finds_each_overlap_once_with_bounded_shuffle(spark):
    rng = random.Random(5)
    squares = [
        (rng.uniform(0, 900), rng.uniform(0, 900), side)
        for side in [2] * 20 + [9] * 2000 + [90, 500]
    ]
    bounds = [(x, y, x + side, y + side) for x, y, side in squares]
    bounds += [(1 + i / 16, 1.0, 1.1 + i / 16, 9.0) for i in range(MAX_CELL_BOXES + 1)]
    boxes = [(box_id, *bbox) for box_id, bbox in enumerate(bounds)]
    boxes_df = materialize(
        spark.createDataFrame(
            boxes, "name int, xmin double, ymin double, xmax double, ymax double"
        )
    )
    with measuring(spark) as metrics:
        pairs_df = overlapping_boxes(boxes_df, "name")
        actual = collect_sorted_tuples(
            pairs_df.selectExpr(
                "least(a.name, b.name) AS first", "greatest(a.name, b.name) AS second"
            )
        )
    assert sorted(actual) == [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if a[1] < b[3] and b[1] < a[3] and a[2] < b[4] and b[2] < a[4]
    ]
    assert metrics["rows_shuffled"] < 5 * len(boxes)
