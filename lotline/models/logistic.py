"""Logistic regression on boolean features."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.sources.scratch import materialize

# One row in this many is held out of training for model evaluation.
HOLD_OUT_EVERY = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the holdout set. Held-out rows are excluded from training but still scored."""
    return F.expr(f"pmod({id_column}, {HOLD_OUT_EVERY}) = 0")


def fit_log_odds(
    training: DataFrame, label: str, features: Sequence[str], reg_param: float = 1e-3
) -> Column:
    """Fit boolean `features` to a boolean `label`, and return the log-odds as a column expression.

    The table is scanned once, to count each combination of values. The solver then iterates over
    those weighted combinations, whose number does not grow with the data. Coefficients are rounded
    to six decimals so that floating-point summation order does not affect the scores.
    """
    pattern_counts = materialize(
        training.groupBy(F.col(label).cast("double").alias("label"), *features).count()
    )
    class_counts = dict(pattern_counts.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit(
            math.log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1))
        )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        pattern_counts
    )
    model = LogisticRegression(weightCol="count", regParam=reg_param, maxIter=25).fit(
        vectors
    )
    terms = [
        f"IF({name}, {weight:.6f}D, 0D)"
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    return F.expr(" + ".join([f"{model.intercept:.6f}D", *terms]))
