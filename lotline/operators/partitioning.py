"""Join, top-N and repartitioning helpers that keep tasks balanced under data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Compressed input bytes per task: the target range for CPU-bound stages, and the size of a scan partition.
MIN_CPU_BOUND_TASK_BYTES = 128 * 1024
MAX_CPU_BOUND_TASK_BYTES = 16 * 1024 * 1024
SCAN_TASK_BYTES = 128 * 1024 * 1024
MAX_TASKS = 200_000
# Spark's default estimate, in bytes, for a table of unknown size.
UNKNOWN_SIZE = 2**63 - 1


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose hot keys adaptive execution can always split across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup table that was just aggregated by the join key
    breaks the first condition, and a later grouping by that key breaks the second. Also joining on a hash
    of the key gives the join its own partitioning, and lets its sort compare integers instead
    of long strings.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in join_keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"equal values of different types hash differently: {', '.join(mismatched)}"
        )
    key_hash = F.xxhash64(*join_keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark estimates exploded rows at their pre-explode size and might broadcast them."""
    return rows.hint("merge")


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the source tables of `rows` fit within the session's broadcast threshold."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def rows_matching(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `keys_df` on `key`. If `keys_df` is a small stored table, `rows` is not shuffled."""
    return skew_join(rows, keys_df.select(key).distinct(), key, "left_semi").select(
        *rows.columns
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle too, so a hot key sends only `n` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` into many small partitions.

    Intended for CPU-bound stages that cost far more than their input size suggests: adaptive execution
    would coalesce those into a few tasks, but respects an explicit partition count. The count exceeds
    `spark.sql.shuffle.partitions` only when the partitions would otherwise be too large.
    """
    default_partitions = get_shuffle_partitions(rows)
    input_bytes = estimate_input_bytes(rows)
    min_partitions = (
        min(input_bytes // MAX_CPU_BOUND_TASK_BYTES, MAX_TASKS)
        if input_bytes < UNKNOWN_SIZE
        else 0
    )
    return rows.repartition(
        max(
            min(default_partitions, 2 + input_bytes // MIN_CPU_BOUND_TASK_BYTES),
            min_partitions,
        ),
        *keys,
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Apply `repartition_for_compute` unless the input is large enough for its scan to provide enough parallelism.

    Partitions by a hash of the keys, because Spark would skip a shuffle on keys that the rows were just grouped by.
    """
    return (
        repartition_for_compute(rows, F.xxhash64(*keys))
        if estimate_input_bytes(rows) < SCAN_TASK_BYTES
        else rows
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`. A table of unknown size counts as `UNKNOWN_SIZE`."""
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
