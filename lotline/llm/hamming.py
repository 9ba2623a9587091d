"""Connect 64-bit fingerprints within a small Hamming distance, without emitting all matching pairs.

Each bit partition in the search plan has a few *probe plans*. A probe plan uses some of the partition's bits to
bucket fingerprints into *cells*, and oversized cells are split into *blocks*. Each task gets one cell or a pair of
its blocks. It probes the partition's remaining bits in memory, verifies the candidates and emits only enough edges
to connect them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.pigeonhole import Partition, gather_bits, plan_search
from lotline.operators.components import find_component_roots
from lotline.operators.partitioning import skew_join, repartition_for_compute
from lotline.sources.scratch import materialize

BLOCK_ROWS = 1 << 15
MIN_CELL_BITS = 5
# Approximate number of candidates that a task verifies per batch.
_CANDIDATE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class ProbePlan:
    """Plan for finding fingerprints that match on all `cell_bits` and differ in at most `threshold` of `probe_bits`."""

    cell_bits: tuple[int, ...]
    probe_bits: tuple[int, ...]
    threshold: int

    def cell(self) -> Column:
        """Return the cell key: `fingerprint` masked to `cell_bits`."""
        mask = np.uint64(sum(1 << bit for bit in self.cell_bits)).view(np.int64)
        return F.col("fingerprint").bitwiseAND(int(mask))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table with a single long column, `fingerprint`, with no NULLs or duplicates.
    Each task holds at most two blocks of about `block_rows` fingerprints and emits fewer edges than it has rows.
    """
    n_rows = fingerprints.count()
    n_cell_bits = max(MIN_CELL_BITS, (n_rows // block_rows).bit_length())
    partitions = plan_search(fingerprints, n_rows, max_distance)
    plans = [
        plan
        for partition in partitions
        for plan in build_probe_plans(partition, n_cell_bits)
    ]

    def find_edges(table: pa.Table) -> pa.Table:
        return _find_tile_edges(plans, max_distance, table)

    tile_keys = ("route", "cell", "low_block", "high_block")
    tiles = repartition_for_compute(
        _assign_tiles(fingerprints, plans, block_rows), *tile_keys
    )
    return tiles.groupBy(*tile_keys).applyInArrow(find_edges, "a long, b long")


def build_probe_plans(partition: Partition, n_cell_bits: int) -> list[ProbePlan]:
    """Build probe plans so that any two fingerprints within the partition's threshold share a cell in at least one.

    Bits are assigned to groups round-robin. Two such fingerprints differ in at most `threshold` groups, so each
    plan excludes a different combination of that many. The group count is the smallest that leaves `n_cell_bits`.
    Replicating each fingerprint to every cell within the threshold instead would require far more copies.
    """
    bits = partition.bits
    threshold = partition.threshold
    width = max(0, min(n_cell_bits, len(bits) - threshold))
    for n_groups in count(threshold + 1):
        cell_bit_sets = [
            tuple(
                bit
                for index, bit in enumerate(bits)
                if index % n_groups not in excluded_groups
            )[:width]
            for excluded_groups in combinations(range(n_groups), threshold)
        ]
        if all(len(cell_bits) == width for cell_bits in cell_bit_sets):
            break
    return [
        ProbePlan(cell_bits, tuple(sorted(set(bits) - set(cell_bits))), threshold)
        for cell_bits in dict.fromkeys(cell_bit_sets)
    ]


def _assign_tiles(
    fingerprints: DataFrame, plans: Sequence[ProbePlan], block_rows: int
) -> DataFrame:
    """Emit each fingerprint once per probe plan or, in an oversized cell, once per block it is compared against."""
    cells = F.array(*(plan.cell() for plan in plans))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(cells).alias("route", "cell")
    )
    block_counts = entries.groupBy("route", "cell").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    oversized_cells = materialize(block_counts.filter("n_blocks > 2"))
    joined_df = skew_join(entries, oversized_cells, ["route", "cell"], "left").fillna(
        {"n_blocks": 1}
    )

    own_block = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks"))
    other_block = F.col("other")
    return joined_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    ).select(
        "fingerprint",
        "route",
        "cell",
        F.least(own_block, other_block).alias("low_block"),
        F.greatest(own_block, other_block).alias("high_block"),
        (own_block > other_block).alias("is_high"),
    )


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    bit_combinations = (
        bits
        for n_set in range(max_flips + 1)
        for bits in combinations(range(width), n_set)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _find_tile_edges(
    plans: Sequence[ProbePlan], max_distance: int, tile: pa.Table
) -> pa.Table:
    first_row = tile.slice(0, 1).to_pylist()[0]
    plan = plans[first_row["route"]]
    fingerprints = tile["fingerprint"].to_numpy()
    is_high = tile["is_high"].to_numpy()
    build_indices = np.flatnonzero(~is_high)
    probe_indices = np.flatnonzero(
        is_high | (first_row["low_block"] == first_row["high_block"])
    )

    keys = gather_bits(fingerprints, plan.probe_bits)
    roots = np.arange(len(fingerprints))
    for i, j in _find_candidate_pairs(
        keys[build_indices],
        keys[probe_indices],
        _bit_flip_masks(len(plan.probe_bits), plan.threshold),
    ):
        a, b = build_indices[i], probe_indices[j]
        should_merge = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        ) & (roots[a] != roots[b])
        if should_merge.any():
            roots = find_component_roots(
                roots[a[should_merge]], roots[b[should_merge]], len(fingerprints)
            )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})


def _find_candidate_pairs(
    build_keys: np.ndarray, probe_keys: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all key pairs whose XOR is in `flip_masks`, in bounded batches."""
    order = np.argsort(build_keys)
    sorted_keys = build_keys[order]
    for mask_batch in np.array_split(
        flip_masks, 1 + len(flip_masks) * len(probe_keys) // _CANDIDATE_BATCH_SIZE
    ):
        probes = (mask_batch[:, None] ^ probe_keys).ravel()
        starts = np.searchsorted(sorted_keys, probes)
        counts = np.searchsorted(sorted_keys, probes, side="right") - starts
        hits = np.flatnonzero(counts)
        for hit_batch in np.split(
            hits,
            np.flatnonzero(np.diff(np.cumsum(counts[hits]) // _CANDIDATE_BATCH_SIZE))
            + 1,
        ):
            batch_counts = counts[hit_batch]
            match_positions = np.repeat(
                starts[hit_batch] - (np.cumsum(batch_counts) - batch_counts),
                batch_counts,
            ) + np.arange(batch_counts.sum())
            yield order[match_positions], np.repeat(
                hit_batch % max(len(probe_keys), 1), batch_counts
            )
