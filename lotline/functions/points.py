"""Column expressions for planar points, in map units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_COORDINATE = 2e9


def is_valid_point(x: str = "x", y: str = "y") -> Column:
    """Check that a point is finite, within range and not the "no match" sentinel x = 0.

    Never NULL. Spark orders NaN above every number, so the range check also rejects NaN.
    """
    return F.expr(
        f"coalesce({x} != 0 AND abs({x}) < {MAX_COORDINATE}D AND abs({y}) < {MAX_COORDINATE}D, false)"
    )


def distance(x0: str, y0: str, x1: str, y1: str) -> Column:
    """Return the Euclidean distance between two points."""
    return F.expr(
        f"sqrt(({x1} - {x0}) * ({x1} - {x0}) + ({y1} - {y0}) * ({y1} - {y0}))"
    )


def round_to_int(coordinate: Column | str) -> Column:
    """Round half to even and cast to a 32-bit integer. Return NULL if the value is not representable."""
    return F.rint(coordinate).try_cast("int")


def round_to_six_decimals(value: Column) -> Column:
    """Round to six decimal places so that floating-point error does not affect tie-breaking."""
    return F.rint(value * 1e6) / 1e6
