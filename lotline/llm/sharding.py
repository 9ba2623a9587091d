"""Assign records to shards using weighted rendezvous hashing.

Each key goes to the shard with the highest score. A score depends only on the key and the shard's id
and weight. Adding a shard therefore moves records only into that shard, removing one moves only its
own records, and each shard's expected share of the keys is proportional to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import with_group_row_number

Weights = Mapping[int, float]

# Maximum number of scores compiled as separate expressions; more would exceed the JVM's method size limit.
_MAX_UNROLLED = 48


def equal_weights(n_shards: int) -> Weights:
    """Return equal weights for shards 0 to `n_shards - 1`."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_of(key: Column | str, weights: Weights) -> Column:
    """Return the shard for `key`, given a mapping of shard id to weight. A weight of 0 drains a shard.

    Keys are hashed as strings, so widening a key's type moves no records. NULL is treated as a regular key.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )
    shards = sorted(shard for shard, weight in weights.items() if weight)
    shard_cols = [F.lit(shard) for shard in shards]
    weight_cols = [F.lit(float(weights[shard])) for shard in shards]
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_str, shard), 12) + 0.5) / float(
            1 << 52
        )
        return F.log(uniform) / weight

    if len(shards) <= _MAX_UNROLLED:
        scores = F.array(*map(score_shard, shard_cols, weight_cols))
    else:
        scores = F.zip_with(F.array(*shard_cols), F.array(*weight_cols), score_shard)
    return F.array_max(
        F.arrays_zip(scores.alias("bid"), F.array(*shard_cols).alias("shard"))
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Weights, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add each record's `shard` and `slot`, its dense 0-based index in the shard in a fixed pseudorandom order.

    Records with equal keys, including NULL, share a shard. Slots are ordered by a hash of `id_col`, so no task
    holds an entire shard or all records of a hot key. Duplicate ids get consecutive slots.
    """
    return with_group_row_number(
        records.withColumn("shard", shard_of(key, weights)), "shard", [id_col], "slot"
    )


def find_shard_moves(
    records: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the records that move between two shard layouts, with `from_shard` and `to_shard`. Needs no shuffle."""
    assigned = records.withColumns(
        {
            "from_shard": shard_of(key, old_weights),
            "to_shard": shard_of(key, new_weights),
        }
    )
    return assigned.filter("from_shard != to_shard")


def write_shards(
    records: DataFrame,
    weights: Weights,
    path: str,
    key: str = "doc_id",
    id_col: str = "doc_id",
) -> None:
    """Write a new Parquet table partitioned by shard, with records sorted by slot within each file."""
    assigned = assign_shards(records, weights, key, id_col)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
