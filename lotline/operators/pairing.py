"""Many-to-many joins whose output can be far larger than their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.partitioning import (
    MAX_TASKS,
    disable_broadcast,
    get_shuffle_partitions,
    skew_join,
)
from lotline.sources.scratch import materialize_if_any

BLOCK_ROWS = 128
PAIRS_PER_TASK = 20_000_000


def block_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run an inner equi-join that distributes each hot key's row pairs across tasks. Scans both inputs twice.

    Adaptive execution splits by input size, so it misses a key with a thousand rows on each side.
    Both sides of such a key are salted into blocks, and each pair of blocks is joined independently.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )
    n_blocks = [
        f"ceil(n_{side} / {block_rows:d}) AS _{side}_block"
        for side in ("left", "right")
    ]
    hot_keys = materialize_if_any(
        key_counts.filter(f"double(n_left) * n_right > {block_rows**2}").selectExpr(
            *on, *n_blocks
        )
    )
    if hot_keys is None:
        return skew_join(left, right, on)

    block_cols = ["_left_block", "_right_block"]
    (n_block_pairs,) = hot_keys.selectExpr("sum(_left_block * _right_block)").first()
    n_tasks = max(
        get_shuffle_partitions(left),
        min(n_block_pairs * block_rows**2 // PAIRS_PER_TASK, MAX_TASKS),
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts = skew_join(df, hot_keys, on, "left").fillna(1, block_cols)
        salted = with_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        return salted.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))")
        ).repartition(n_tasks, *on, *block_cols)

    return (
        add_salt(left, *block_cols)
        .join(
            disable_broadcast(add_salt(right, *reversed(block_cols))),
            [*on, *block_cols],
        )
        .drop(*block_cols)
    )
