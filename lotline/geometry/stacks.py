"""Deduplicate parcels with identical outlines, such as the units of an apartment building.

Each group of identical parcels is a *stack*, identified by its minimum pin. Pairwise measures are
computed at the stack level and then expanded to all the corresponding pin pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.pairing import block_join
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize


def find_stacks(polygons: DataFrame) -> DataFrame:
    """Return a materialized mapping from each `pin` to its `stack`. Most stacks contain a single parcel."""
    outlines = (
        polygons.filter("pin IS NOT NULL")
        .select("pin", "outline_hash", "xmin", "ymin")
        .distinct()
    )
    parcels = outlines.groupBy("pin").agg(
        F.expr("struct(bit_xor(outline_hash), min(xmin), min(ymin)) AS outlines")
    )
    stack_ids = parcels.groupBy("outlines").agg(F.min("pin").alias("stack"))
    return materialize(skew_join(parcels, stack_ids, "outlines").select("pin", "stack"))


def select_stack_representatives(polygons: DataFrame, stacks: DataFrame) -> DataFrame:
    """Return the polygons of the minimum pin in each stack."""
    return skew_join(
        polygons, stacks.filter("pin = stack").select("pin"), "pin", "left_semi"
    )


def expand_to_pin_pairs(pairs: DataFrame, stacks: DataFrame) -> DataFrame:
    """Expand each stack pair (`pin_a`, `pin_b`), including self-pairs, to one row per pair of member pins."""
    measure_columns = pairs.drop("pin_a", "pin_b").columns
    for side in "ab":
        pairs = block_join(
            materialize(pairs), stacks.toDF(side, f"pin_{side}"), [f"pin_{side}"]
        )
    unique_pairs = pairs.filter("pin_a != pin_b OR a < b")
    return unique_pairs.selectExpr(
        "least(a, b) AS pin_a", "greatest(a, b) AS pin_b", *measure_columns
    )
