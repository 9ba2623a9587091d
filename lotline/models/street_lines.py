"""Fit coordinates as a function of house number along each side of a street."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import distance
from lotline.models.theil_sen import fit_lines
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize


def fit_street_sides(
    anchors: DataFrame, min_numbers: int = 5, max_offset: float = 200
) -> DataFrame:
    """Return `object_id, n_anchors, fitted_x, fitted_y, stray` for `street_anchors` on sides with enough numbers.

    On each side, x and y are fitted by robust linear regression on the house number. `stray` flags
    outliers: anchors more than `max_offset` from their fitted location.
    """
    anchors = materialize(anchors)
    sides = anchors.groupBy("side").agg(
        F.min("object_id").alias("side_id"),
        F.count("*").alias("n_anchors"),
        F.count_distinct("number").alias("n_numbers"),
    )
    eligible = materialize(
        skew_join(
            anchors, sides.filter(F.col("n_numbers") >= min_numbers), "side"
        ).drop("side")
    )
    points = eligible.selectExpr(
        "*", "stack(2, 'x', x, 'y', y) AS (axis, value)"
    ).selectExpr(
        "struct(side_id, axis) AS series",
        "n_anchors AS n_points",
        "object_id AS point_id",
        "number AS position",
        "value",
    )
    line_aggs = [
        F.expr(
            f"max(IF(series.axis = '{axis}', struct(slope, intercept), NULL)) AS line_{axis}"
        )
        for axis in "xy"
    ]
    lines = fit_lines(points).groupBy("series.side_id").agg(*line_aggs)
    return (
        skew_join(eligible, lines, "side_id")
        .selectExpr(
            "*",
            *(
                f"line_{axis}.intercept + line_{axis}.slope * number AS fitted_{axis}"
                for axis in "xy"
            ),
        )
        .withColumn("stray", distance("x", "y", "fitted_x", "fitted_y") > max_offset)
        .select("object_id", "n_anchors", "fitted_x", "fitted_y", "stray")
    )
