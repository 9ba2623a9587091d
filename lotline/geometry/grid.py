"""Spatial joins as equi-joins on grid cells.

Each bounding box is assigned to the finest level of a hierarchical grid where it spans at most two cells
per axis, so a county-sized polygon produces no more rows than a house lot. Every level in use has to be
probed, however, so boxes on a sparsely populated level are reassigned to a finer one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.geometry.shapes import BOUNDS
from lotline.operators.pairing import block_join
from lotline.operators.partitioning import (
    disable_broadcast,
    skew_join,
    repartition_for_compute,
)
from lotline.sources.scratch import materialize, materialize_if_any

MIN_CELL_SIZE = 4
CELL_GROWTH_FACTOR = 8
MAX_CELL_BOXES = 256
# Maximum width or height of a box, in cells of its assigned grid level.
MAX_CELLS_ACROSS = 64

_CELL_KEY = ["cell_size", "cell_x", "cell_y"]
_GRID_CELL_KEY = ["_grid", "cell_x", "cell_y"]


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, margin: float = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Join points (`x`, `y`) to the boxes (`xmin` to `ymax`) that contain them when expanded by `margin`.

    `by` lists additional join keys. Both inputs are scanned repeatedly, so they should be materialized.
    """
    sized_boxes, sizes_expr = _assign_cell_sizes(boxes, margin)
    probes = points.selectExpr("*", f"explode({sizes_expr}) AS cell_size").selectExpr(
        "*", "floor(x / cell_size) AS cell_x", "floor(y / cell_size) AS cell_y"
    )
    is_inside = " AND ".join(
        f"{axis} BETWEEN {axis}min - {margin}D AND {axis}max + {margin}D"
        for axis in "xy"
    )
    pairs = block_join(
        _with_grid_id(probes),
        _with_grid_id(_explode_to_cells(sized_boxes, margin)),
        [*by, *_GRID_CELL_KEY],
    )
    return pairs.filter(is_inside).drop("cell_size", *_GRID_CELL_KEY)


def overlapping_boxes(boxes: DataFrame, owner_col: str) -> DataFrame:
    """Return each pair of rows with overlapping boxes and different `owner_col` values once, as structs `a` and `b`.

    A pair is matched at the grid level of its larger box, in the cell containing the lower left corner
    of the overlap. For most cells, boxes are shuffled once and paired within a row. Dense cells are split
    into vertical strips of the mean box width, which separates the thousands of narrow boxes of a
    complex polygon, and their pairs are distributed across tasks. `boxes` should be materialized.
    """
    sized_boxes, sizes_expr = _assign_cell_sizes(boxes, 0)
    boxes_by_level = (
        sized_boxes.selectExpr(
            *BOUNDS,
            f"struct({', '.join(boxes.columns)}) AS box",
            "cell_size AS own_size",
        )
        .selectExpr("*", f"explode({sizes_expr}) AS cell_size")
        .filter("cell_size >= own_size")
    )
    box_cells = _explode_to_cells(boxes_by_level, 0)
    dense_cells = materialize_if_any(
        box_cells.groupBy(*_CELL_KEY)
        .agg(
            F.count("*").alias("n_boxes"),
            F.expr("least(ceil(cell_size / avg(xmax - xmin)), count(*)) AS n_strips"),
        )
        .filter(f"n_boxes > {MAX_CELL_BOXES}")
        .drop("n_boxes")
    )
    if dense_cells is None:
        pairs = _pairs_by_cell(box_cells)
    else:
        pairs = _pairs_by_cell(
            skew_join(box_cells, dense_cells, _CELL_KEY, "left_anti")
        )
        pairs = pairs.unionByName(
            _pairs_by_strip(skew_join(box_cells, dense_cells, _CELL_KEY))
        )
    boxes_overlap = (
        "a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax"
    )
    is_canonical_pair = f"IF(own_size = cell_size, a.{owner_col} < b.{owner_col}, a.{owner_col} != b.{owner_col})"
    x = "greatest(a.xmin, b.xmin)"
    y = "greatest(a.ymin, b.ymin)"
    is_reference_cell = f"floor({x} / cell_size) = cell_x AND floor({y} / cell_size) = cell_y AND {_strip_index(x)} = strip"
    return pairs.filter(
        f"{boxes_overlap} AND {is_canonical_pair} AND {is_reference_cell}"
    ).select("a", "b")


def _pairs_by_cell(box_cells: DataFrame) -> DataFrame:
    cells = repartition_for_compute(box_cells, *_CELL_KEY).groupBy(*_CELL_KEY)
    cells = cells.agg(
        F.expr("collect_list(struct(own_size, box AS a)) AS smaller"),
        F.expr("collect_list(IF(own_size = cell_size, box, NULL)) AS larger"),
    )
    pairs = cells.selectExpr(*_CELL_KEY, "larger", "inline(smaller)").selectExpr(
        "*", "explode(larger) AS b"
    )
    return pairs.selectExpr(
        *_CELL_KEY, "0L AS strip", "1L AS n_strips", "own_size", "a", "b"
    )


def _pairs_by_strip(box_cells: DataFrame) -> DataFrame:
    strips = f"sequence({_strip_index('xmin')}, {_strip_index('xmax')})"
    box_strips = disable_broadcast(
        materialize(
            _with_grid_id(box_cells)
            .selectExpr("*", f"explode({strips}) AS strip")
            .drop(*BOUNDS)
        )
    )
    return block_join(
        box_strips.withColumnRenamed("box", "a"),
        box_strips.filter("own_size = cell_size").selectExpr(
            *_GRID_CELL_KEY, "strip", "box AS b"
        ),
        [*_GRID_CELL_KEY, "strip"],
    ).drop("_grid")


def _strip_index(x: str) -> str:
    return f"least(greatest(floor(({x} / cell_size - cell_x) * n_strips), 0), n_strips - 1)"


def _assign_cell_sizes(boxes: DataFrame, margin: float) -> tuple[DataFrame, str]:
    """Return the boxes with a `cell_size` column, and a SQL array literal of the sizes in use.

    The range of a double limits the array to a few hundred sizes. A level is skipped if its boxes would
    occupy no more cells on the next finer level in use than there are smaller boxes.
    """
    width, height = (f"({axis}max - {axis}min + {2 * margin}D)" for axis in "xy")
    level = f"ceil(log({CELL_GROWTH_FACTOR}, greatest(greatest({width}, {height}) / {MIN_CELL_SIZE}, 1D)))"
    # Use a generator so the optimizer does not recompute the logarithm at every reference to `cell_size`.
    sized_boxes = boxes.selectExpr(
        "*",
        f"explode(array({MIN_CELL_SIZE} * pow({CELL_GROWTH_FACTOR}, {level}))) AS cell_size",
    )
    agg_exprs = (
        "count(*)",
        f"coalesce(sum({width} + {height}), 0D)",
        f"coalesce(sum({width} * {height}), 0D)",
    )
    active_sizes = []
    n_smaller = 0
    assigned_size = F.col("cell_size")
    for size, n_boxes, side_sum, area in sorted(
        sized_boxes.groupBy("cell_size").agg(*map(F.expr, agg_exprs)).collect()
    ):
        finer_size = active_sizes[-1] if active_sizes else 0
        if (
            size <= finer_size * MAX_CELLS_ACROSS
            and n_boxes + (side_sum + area / finer_size) / finer_size <= n_smaller
        ):
            assigned_size = F.when(F.col("cell_size") == size, finer_size).otherwise(
                assigned_size
            )
        else:
            active_sizes.append(size)
        n_smaller += n_boxes
    return (
        sized_boxes.withColumn("cell_size", assigned_size),
        f"array({', '.join(f'{size}D' for size in active_sizes or [MIN_CELL_SIZE])})",
    )


def _with_grid_id(df: DataFrame) -> DataFrame:
    """Add an integer ID for each cell size. Spark would shuffle twice for a `block_join` on a double key."""
    return df.withColumn("_grid", F.ceil(F.log2("cell_size")))


def _explode_to_cells(boxes: DataFrame, margin: float) -> DataFrame:
    for axis in "xy":
        first_cell = f"floor(({axis}min - {margin}D) / cell_size)"
        last_cell = f"floor(({axis}max + {margin}D) / cell_size)"
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return boxes
