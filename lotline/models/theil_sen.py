"""Distributed Theil-Sen regression for many series of any length.

The slope is the median of the slopes between all pairs of points with different positions, and the
intercept is the median residual for that slope. This makes the fit robust to outliers.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.partitioning import skew_join, repartition_for_compute
from lotline.session import register_module_by_value
from lotline.sources.scratch import materialize

register_module_by_value(__name__)

# Up to this many points, one task enumerates a series' slopes. For longer series, slopes are only counted.
MAX_LISTED_POINTS = 2000
# A counting task holds two blocks of about this many points.
BLOCK_POINTS = 100_000
# Each search iteration splits the range of possible slopes into this many intervals, until the
# remaining uncertainty changes no fitted value by more than FIT_PRECISION.
FAN_OUT = 16
FIT_PRECISION = 1e-7


def fit_lines(
    points: DataFrame,
    max_listed: int = MAX_LISTED_POINTS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Fit a line to each series and return `series, slope, intercept`.

    `points` must be a materialized table of `series`, `n_points`, `point_id`, `position` and `value`.
    Positions must be integers, with at least two distinct positions per series.
    """
    short_series = _pack_points(points.where(f"n_points <= {max_listed:d}"), "series")
    lines = short_series.select("series", F.inline(_fit_line_by_enumeration("points")))
    long_series = points.where(f"n_points > {max_listed:d}")
    if long_series.isEmpty():
        return lines
    return lines.unionByName(
        _with_intercept(long_series, _search_median_slopes(long_series, block_points))
    )


def _pack_points(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Collect each group into one row, whose `points` array holds all positions followed by all values."""
    blocks = points.groupBy(*keys).agg(
        F.expr("collect_list(struct(double(position) AS position, value)) AS points")
    )
    return blocks.withColumn("points", F.concat("points.position", "points.value"))


def _fit_line_by_enumeration(points_column: str) -> Column:
    def fit_line(packed: np.ndarray) -> list[dict[str, float]]:
        positions, values = packed.reshape(2, -1)
        i, j = np.nonzero(positions[:, None] < positions)
        slope = np.median((values[j] - values[i]) / (positions[j] - positions[i]))
        return [{"slope": slope, "intercept": np.median(values - slope * positions)}]

    @F.pandas_udf("array<struct<slope double, intercept double>>")
    def fit_line_udf(blocks: pd.Series) -> pd.Series:
        return blocks.map(fit_line)

    return fit_line_udf(points_column)


def _search_median_slopes(points: DataFrame, block_points: int) -> DataFrame:
    """Find each series' median slope, bracketing the one or two middle slopes by counting those below trial values."""
    block = F.expr(
        f"pmod(xxhash64(point_id), ceil(n_points / {block_points:d})) AS block"
    )
    blocks = materialize(_pack_points(points, "series", block))
    other_blocks = blocks.toDF("series", "other_block", "other_points")
    block_pairs = skew_join(blocks, other_blocks, "series").where(
        "block <= other_block"
    )

    brackets = materialize(_initial_brackets(points))
    (uncertainty,) = brackets.selectExpr("max((high - low) * reach)").first()
    for _ in range(math.ceil(math.log(uncertainty / FIT_PRECISION, FAN_OUT))):
        trials = brackets.selectExpr(
            "*", f"explode(sequence(1, {FAN_OUT - 1})) AS part"
        )
        trials = trials.selectExpr(
            "*", f"low + (high - low) * part / {FAN_OUT} AS trial"
        )
        brackets = materialize(
            trials.join(_count_slopes_below(block_pairs, trials), ["series", "trial"])
            .groupBy("series", "rank")
            .agg(
                F.expr("max(IF(n_below <= rank, trial, low)) AS low"),
                F.expr("min(IF(n_below > rank, trial, high)) AS high"),
            )
        )
    return brackets.groupBy("series").agg(F.expr("avg((low + high) / 2) AS slope"))


def _initial_brackets(points: DataFrame) -> DataFrame:
    """Return bounds on all slopes for each zero-based median `rank`. Relies on positions differing by at least 1."""
    return (
        points.groupBy("series", "position")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS most"),
        )
        .groupBy("series")
        .agg(
            F.expr("(sum(n) * sum(n) - sum(n * n)) DIV 2 AS n_slopes"),
            F.expr("max(most) - min(least) + 1 AS high"),
            F.expr("max(position) - min(position) AS reach"),
        )
        .selectExpr(
            "*",
            "-high AS low",
            "explode(array((n_slopes - 1) DIV 2, n_slopes DIV 2)) AS rank",
        )
    )


def _count_slopes_below(block_pairs: DataFrame, trials: DataFrame) -> DataFrame:
    def count_block_pair(
        left: np.ndarray, right: np.ndarray | None, slopes: np.ndarray
    ) -> list[int]:
        a = left.reshape(2, -1)
        if right is None:
            return [slopes_below(a, slope) for slope in slopes]
        b = right.reshape(2, -1)
        return [
            slopes_below(np.hstack([a, b]), s) - slopes_below(a, s) - slopes_below(b, s)
            for s in slopes
        ]

    @F.pandas_udf("array<bigint>")
    def count_below_udf(
        left_blocks: pd.Series, right_blocks: pd.Series, slopes: pd.Series
    ) -> pd.Series:
        return pd.Series(map(count_block_pair, left_blocks, right_blocks, slopes))

    pair_trials = block_pairs.join(
        trials.groupBy("series").agg(F.collect_set("trial").alias("trial")), "series"
    )
    counts = count_below_udf(
        "points", F.expr("IF(block < other_block, other_points, NULL)"), "trial"
    )
    return (
        repartition_for_compute(pair_trials, "series", "block", "other_block")
        .withColumn("n_below", counts)
        .selectExpr("series", "inline(arrays_zip(trial, n_below))")
        .groupBy("series", "trial")
        .agg(F.sum("n_below").alias("n_below"))
    )


def slopes_below(points: np.ndarray, slope: float) -> int:
    """Count the pairs of points whose slope is less than `slope`, in O(n log n) time.

    These are the pairs whose residual decreases as position increases, so they are the inversions
    of a ranking. Inversions are counted one bit of the rank at a time, most significant bit first.
    """
    positions, values = points - points.min(axis=1, keepdims=True)
    residuals = values - slope * positions
    n_bits = max(len(positions) - 1, 1).bit_length()
    ranks = np.arange(1 << n_bits)
    ranks[: len(positions)] = np.argsort(
        residuals[np.lexsort((residuals, positions))], kind="stable"
    )
    inversions = 0
    for bit in reversed(range(n_bits)):
        groups = ranks.reshape(-1, 2 << bit)
        is_set = (groups >> bit) & 1 == 1
        inversions += int(is_set.cumsum(axis=1)[~is_set].sum())
        ranks = np.concatenate([groups[~is_set], groups[is_set]])
    return inversions


def _with_intercept(points: DataFrame, slopes: DataFrame) -> DataFrame:
    """Add each series' `intercept`, the exact median of its residuals.

    An exact median keeps every distinct value in memory, so residuals outside a narrow band around
    the approximate median are collapsed into one bucket on each side.
    """
    residuals = skew_join(points, slopes, "series").selectExpr(
        "*", "value - slope * position AS residual"
    )
    band = F.percentile_approx("residual", [0.4999, 0.5001], 100_000)
    return (
        skew_join(
            residuals, residuals.groupBy("series").agg(band.alias("band")), "series"
        )
        .selectExpr("*", "residual > band[1] AS above")
        .selectExpr(
            "*", "IF(residual BETWEEN band[0] AND band[1], residual, NULL) AS inside"
        )
        .groupBy("series", "slope", "above", "inside")
        .agg(F.expr("min(residual) AS residual"), F.expr("count(*) AS n"))
        .groupBy("series", "slope")
        .agg(F.expr("percentile(residual, 0.5, n) AS intercept"))
    )
