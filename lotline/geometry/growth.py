"""Update parcel measures incrementally as polygons are added, without recomputing the full union."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.geometry.centroids import parcel_measures
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.shapes import BOUNDS, POLYGON_KEY
from lotline.operators.partitioning import rows_matching, skew_join
from lotline.sources.scratch import materialize, materialize_if_any

# Polygons smaller than this cell size can overlap only if their (xmin, ymin) fall in the same or adjacent cells.
CELL_SIZE = 2048


def with_measure_deltas(added: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `added` polygons with `gain`, the parcel's total area and moment delta, set on one row per parcel.

    The delta is the measure of their union with nearby `existing` polygons, minus that of the nearby polygons
    alone. A road segment is therefore unioned with its neighbours rather than with the whole network.
    """
    nearby = added.limit(0)
    if (
        matched_bounds := materialize_if_any(
            rows_matching(added.select("pin", *BOUNDS), existing, "pin")
        )
    ) is not None:
        nearby = materialize(
            _find_overlap_candidates(existing.select(*added.columns), matched_bounds)
        )

    def with_sign(polygons: DataFrame, sign: int) -> DataFrame:
        return polygons.withColumn("pin", F.expr(f"struct(pin, {sign} AS sign)"))

    versions = with_sign(nearby.unionByName(added), 1).unionByName(
        with_sign(nearby, -1)
    )
    signed_measures = parcel_measures(build_parcel_footprints(versions)).selectExpr(
        "pin.pin", "x", "y", "pin.sign * union_area AS area"
    )
    delta_expr = (
        "struct(sum(area) AS area, sum(area * x) AS x, sum(area * y) AS y) AS gain"
    )
    first_polygon_keys = (
        added.groupBy("pin")
        .agg(F.min(F.struct(*POLYGON_KEY)).alias("holder"))
        .select("pin", "holder.*")
    )
    return added.join(
        signed_measures.groupBy("pin")
        .agg(F.expr(delta_expr))
        .join(first_polygon_keys, "pin"),
        ["pin", *POLYGON_KEY],
        "left",
    )


def aggregate_measure_deltas(polygons: DataFrame) -> DataFrame:
    """Return `pin, x, y, union_area, n_shapes` for each parcel with a positive area.

    `polygons` must contain all of the parcel's rows from `with_measure_deltas`.
    """
    totals = polygons.groupBy("pin").agg(
        *(
            F.expr(f"round(try_divide(sum(gain.{axis}), sum(gain.area)), 6) AS {axis}")
            for axis in "xy"
        ),
        F.expr("sum(gain.area) AS union_area"),
        F.expr("count_if(polygon_no = 0) AS n_shapes"),
    )
    return totals.filter("union_area > 0")


def _find_overlap_candidates(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Return a superset of the existing polygons that overlap an added polygon of the same parcel.

    Small polygons are matched by grid cell, and large ones by bounding box.
    """
    is_large = f"greatest(xmax - xmin, ymax - ymin) >= {CELL_SIZE}"
    cell_cols = {
        f"cell_{axis}": F.expr(f"rint({axis}min / {CELL_SIZE})") for axis in "xy"
    }
    expanded = added.withColumns(cell_cols)
    for name in cell_cols:
        expanded = expanded.withColumn(
            name, F.expr(f"explode(array({name} - 1, {name}, {name} + 1))")
        )
    nearby_cells = expanded.selectExpr("pin", *cell_cols, "true AS is_close").distinct()

    def bbox_expr(condition: str) -> str:
        return (
            "struct("
            + ", ".join(
                f"{bound[1:]}(IF({condition}, {bound}, NULL)) AS {bound}"
                for bound in BOUNDS
            )
            + ")"
        )

    def intersects(box: str) -> str:
        return f"xmin <= {box}.xmax AND xmax >= {box}.xmin AND ymin <= {box}.ymax AND ymax >= {box}.ymin"

    boxes = added.groupBy("pin").agg(
        F.expr(f"{bbox_expr(is_large)} AS of_large"),
        F.expr(f"{bbox_expr('true')} AS of_all"),
    )
    joined = (
        skew_join(existing, boxes, "pin")
        .withColumns(cell_cols)
        .join(nearby_cells, ["pin", *cell_cols], "left")
    )
    return joined.filter(
        f"is_close OR {intersects('of_large')} OR {is_large} AND {intersects('of_all')}"
    ).select(*existing.columns)
