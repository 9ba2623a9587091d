"""Filter out most non-matching rows before a shuffle, when there are too many join keys to broadcast.

The keys are stored in a split-block Bloom filter (Putze, Sanders and Singler, 2007). It is an ordinary table
with one row per block, so an aggregation builds it and a broadcast join probes it. Each key hashes to one block
and sets one bit in each of its words.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.partitioning import can_broadcast, rows_matching

# The false positive rate is about 1 in 700 at BITS_PER_KEY, and about 1 in 3 at MIN_BITS_PER_KEY.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4
MAX_FILTER_BYTES = 64 * 1024 * 1024

_WORDS = [f"_word_{word_no}" for word_no in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


def possibly_matching(
    rows: DataFrame, build_df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return all rows whose `key` occurs in the materialized `build_df`, plus some false positives.

    `rows` is not shuffled. The broadcast filter is capped at `max_bytes`; if there are too many keys
    to fit, `rows` is returned unfiltered.
    """
    return build_bloom_filter(
        build_df.select(F.col(key).cast(rows.schema[key].dataType)), key, max_bytes
    )(rows)


def build_bloom_filter(
    build_df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `possibly_matching` filter for tables whose `key` has the same type as in `build_df`."""
    keys = build_df.select(key).dropna()
    (n_keys,) = keys.agg(F.approx_count_distinct(key)).first()
    if n_keys * MIN_BITS_PER_KEY > 8 * max_bytes:
        return lambda rows: rows
    block = F.pmod(
        "_hash", F.lit(max(min(n_keys * BITS_PER_KEY, 8 * max_bytes) // _BLOCK_BITS, 1))
    )
    masks = {word: _bit_mask(word_no) for word_no, word in enumerate(_WORDS)}
    blocks = (
        _with_key_hash(keys, key)
        .groupBy(block.alias("_block"))
        .agg(*(F.bit_or(masks[word]).alias(word) for word in masks))
    )
    is_set = [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    join_conditions = [block == F.col("_block"), *is_set]
    return (
        lambda rows: _with_key_hash(rows, key)
        .join(F.broadcast(blocks), join_conditions, "left_semi")
        .drop("_hash")
    )


def bloom_semi_join(rows: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to the materialized `build_df`, shuffling very few non-matching rows.

    Use this instead of `rows_matching` for selective joins on wide rows.
    """
    return rows_matching(
        rows if can_broadcast(build_df) else possibly_matching(rows, build_df, key),
        build_df,
        key,
    )


def _with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    # A generator keeps the optimizer from hashing the key again for every word.
    return rows.select("*", F.explode(F.array(F.xxhash64(key))).alias("_hash"))


def _bit_mask(word_no: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * word_no}) & 63))"
    )
