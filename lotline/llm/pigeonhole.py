"""Plan a Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more, such that the thresholds sum
to `max_distance - m + 1`. Two fingerprints within `max_distance` are then within the threshold on at
least one partition, so probing the partitions has no false negatives. Any such plan is exact; statistics
are used only to reduce its cost. See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
# Candidate counts are estimated from histograms over chunks of a partition with at most this many bits.
HISTOGRAM_BITS = 11
# One probe lookup costs about as much as verifying this many candidates.
PROBE_COST = 4


@dataclass(frozen=True)
class Partition:
    """Bit positions, most informative first, and the maximum Hamming distance of a candidate on those bits."""

    bits: tuple[int, ...]
    threshold: int


def plan_search(
    fingerprints: DataFrame, n_rows: int, max_distance: int
) -> list[Partition]:
    """Return the bit partitions to probe, choosing the partition count with the lowest estimated cost.

    Makes two passes over the data and collects only fixed-size aggregates to the driver, never fingerprints.
    """
    cooccurrence = _aggregate_counts(
        fingerprints, _count_bit_pairs, BITS * BITS
    ).reshape(BITS, BITS)
    groupings = [
        group_bits(cooccurrence, n_rows, m)
        for m in range(min(2, max_distance + 1), min(max_distance, 7) + 2)
    ]
    chunks = list(
        dict.fromkeys(
            chunk
            for groups in groupings
            for bits in groups
            for chunk in _chunk_bits(bits)
        )
    )
    histograms = _aggregate_counts(
        fingerprints, partial(_count_values, chunks), len(chunks) << HISTOGRAM_BITS
    )
    distance_pmfs = dict(
        zip(chunks, map(distance_shares, histograms.reshape(len(chunks), -1)))
    )

    plans = []
    for groups in groupings:
        pmfs = [
            reduce(np.convolve, (distance_pmfs[chunk] for chunk in _chunk_bits(bits)))
            for bits in groups
        ]
        costs = [
            _estimate_costs(len(bits), pmf, n_rows, max_distance)
            for bits, pmf in zip(groups, pmfs)
        ]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append(
            (
                cost,
                [Partition(*part) for part in zip(groups, thresholds) if part[1] >= 0],
            )
        )
    return min(plans, key=lambda plan: plan[0])[1]


def group_bits(
    cooccurrence: np.ndarray, n_rows: int, n_groups: int
) -> list[tuple[int, ...]]:
    """Split the bits into groups of nearly equal size, keeping correlated bits together.

    `cooccurrence[i, j]` counts the fingerprints with both bits set. Clustering redundant bits keeps
    the other groups selective, so threshold allocation can favour those groups.
    """
    set_counts = np.diag(cooccurrence)
    correlation = np.abs(
        1
        - 2
        * (set_counts[:, None] + set_counts[None, :] - 2 * cooccurrence)
        / max(n_rows, 1)
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), n_groups)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(reversed(group)))
    return groups


def distance_shares(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of value pairs at each Hamming distance (0, 1, 2...), given a histogram of the values."""
    xor_pmf = _walsh_hadamard(
        _walsh_hadamard(histogram / max(histogram.sum(), 1)) ** 2
    ) / len(histogram)
    return np.bincount(np.bitwise_count(np.arange(len(histogram))), xor_pmf.clip(0))


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, list[int]]:
    """Return the minimum total cost of an exact search and its thresholds, using dynamic programming.

    `costs[i][t + 1]` is the cost of threshold t for partition i. Threshold t uses t + 1 units of budget,
    and the pigeonhole principle requires `max_distance + 1` units in total.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for partition_costs in costs:
        best = {
            budget: min(
                (
                    prev_cost + partition_costs[budget - allocated],
                    [*thresholds, budget - allocated - 1],
                )
                for allocated, (prev_cost, thresholds) in best.items()
                if allocated <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best[max_distance + 1]


def gather_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each value and pack them, in order, into the least significant bits."""
    packed = np.zeros_like(values)
    for position, bit in enumerate(bits):
        packed |= (values >> bit & 1) << position
    return packed


def _estimate_costs(
    width: int, distance_pmf: np.ndarray, n_rows: int, max_distance: int
) -> list[float]:
    """Estimate the per-fingerprint cost of probing and verifying candidates at each threshold, starting at -1."""
    return [
        PROBE_COST * sum(comb(width, flips) for flips in range(units))
        + n_rows * distance_pmf[:units].sum()
        for units in range(max_distance + 2)
    ]


def _chunk_bits(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _aggregate_counts(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum the fixed-size arrays from `count_fn` over all fingerprints, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        fingerprints.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size)


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(BITS) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _count_values(pieces: Sequence[tuple[int, ...]], values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(gather_bits(values, bits), minlength=1 << HISTOGRAM_BITS)
            for bits in pieces
        ]
    )


def _walsh_hadamard(values: np.ndarray) -> np.ndarray:
    for _ in range(len(values).bit_length() - 1):
        values = np.concatenate(
            (values[::2] + values[1::2], values[::2] - values[1::2])
        )
    return values
