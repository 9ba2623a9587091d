"""Predict zip codes from site coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import is_valid_point
from lotline.models.logistic import is_held_out
from lotline.operators.partitioning import skew_join, union_all
from lotline.sources.scratch import materialize

# Grid cell sizes in map units, in tiers. Each tier is a fallback for points with no prediction from finer tiers.
GRID_SIZE_TIERS = ((250, 500, 1000, 2000), (8000, 32_000, 256_000, 1e10))
# Offsets every grid so that a single cell of the coarsest one covers all valid points.
_GRID_ORIGIN = -5e9


def predict_zips(sites: DataFrame) -> DataFrame:
    """Return `object_id, held_out, known_zip, predicted_zip` for every site with valid coordinates.

    The model is a multi-resolution grid. Each cell votes for its most frequent training zip, weighted
    by the cell's purity and site count. Fine cells therefore dominate near a boundary, while coarse
    cells outvote an isolated wrong label. Unlike a classifier with one output per zip, the model
    scales with the map and is applied with joins.
    """
    examples = materialize(
        sites.filter(is_valid_point()).select(
            "object_id",
            "x",
            "y",
            is_held_out("object_id").alias("held_out"),
            F.expr(r"IF(zip RLIKE r'\A[0-9]{5}\z', zip, NULL) AS known_zip"),
        )
    )
    training = examples.filter("known_zip IS NOT NULL AND NOT held_out")
    remaining = examples.select("x", "y").distinct()
    predictions = []
    for cell_sizes in GRID_SIZE_TIERS:
        predictions.append(
            materialize(_predict_by_grid_vote(remaining, training, cell_sizes))
        )
        remaining = remaining.join(predictions[-1], ["x", "y"], "left_anti")
    return skew_join(examples, union_all(predictions), ["x", "y"], "left").drop(
        "x", "y"
    )


def _predict_by_grid_vote(
    locations: DataFrame, training: DataFrame, cell_sizes: tuple[float, ...]
) -> DataFrame:
    """Return `x, y, predicted_zip` for the locations that share a cell with a training site.

    A cell's vote is its smoothed log-odds of being correct. Votes are summed as decimals so that
    summation order cannot affect tie-breaking.
    """
    cell_exprs = ", ".join(
        f"{level}, floor((x - ({_GRID_ORIGIN}D)) / {size}D), floor((y - ({_GRID_ORIGIN}D)) / {size}D)"
        for level, size in enumerate(cell_sizes)
    )
    cell_keys = ["level", "cell_x", "cell_y"]
    stack_expr = f"stack({len(cell_sizes)}, {cell_exprs}) AS ({', '.join(cell_keys)})"
    votes = (
        training.selectExpr("known_zip", stack_expr)
        .groupBy(*cell_keys, "known_zip")
        .count()
        .groupBy(*cell_keys)
        .agg(
            F.expr("max(struct(count, known_zip)).known_zip AS zip"),
            F.expr("ln((max(count) + 1) / (sum(count) - max(count) + 1)) AS vote"),
        )
    )
    return (
        skew_join(locations.selectExpr("x", "y", stack_expr), votes, cell_keys)
        .groupBy("x", "y", "zip")
        .agg(F.expr("sum(CAST(vote AS DECIMAL(9, 6))) AS vote"))
        .groupBy("x", "y")
        .agg(F.expr("max(struct(vote, zip)).zip AS predicted_zip"))
    )
