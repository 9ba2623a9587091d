import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from lotline.llm.hamming import build_probe_plans, find_hamming_edges
from lotline.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    distance_shares,
    group_bits,
)
from lotline.llm.queries import near_duplicate_classes
from lotline.llm.simhash import drop_near_duplicates, fingerprint
from lotline.operators.components import find_component_roots
from lotline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_components(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    adjacency = (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )
    return find_component_roots(*np.nonzero(adjacency), len(fingerprints))


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "One  Two\x0bthree",
                "É a b c",
                "a b c d e",
                "a b",
                make_random_text(1, 140_000),
            ]
        )
    )
    actual = collect_by_key(
        make_documents_df(spark, texts).withColumn("print", fingerprint()),
        "doc_id",
        "print",
    )
    assert {i: value % 2**64 for i, value in actual.items()} == {
        i: reference_fingerprint(text) for i, text in texts.items()
    }


@pytest.mark.parametrize(
    "max_distance, block_rows", [(0, 1000), (4, 40), (7, 1000), (10, 40)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, block_rows
):
    rng = np.random.default_rng(max_distance)

    def flip_random_bits(
        values: np.ndarray, n_flips: int, n_bits: int = 64
    ) -> np.ndarray:
        return values ^ np.array(
            [
                (np.int64(1) << rng.choice(n_bits, n_flips, replace=False)).sum()
                for _ in values
            ]
        )

    uniform_values = rng.integers(-(2**63), 2**63, 300)
    at_max_distance = flip_random_bits(uniform_values, max_distance)
    dense_cluster = flip_random_bits(np.full(900, -7), 6, n_bits=22)
    values = np.unique(
        [
            *uniform_values,
            *at_max_distance,
            *flip_random_bits(at_max_distance, max_distance + 1),
            *dense_cluster,
            0,
            -1,
        ]
    )
    fingerprints_df = materialize(
        spark.createDataFrame(
            [(value,) for value in values.tolist()], "fingerprint long"
        )
    )

    edges = np.searchsorted(
        values,
        np.array(
            collect_sorted_tuples(
                find_hamming_edges(fingerprints_df, max_distance, block_rows)
            ),
            np.int64,
        ),
    )
    roots = find_component_roots(*edges.reshape(-1, 2).T, len(values))
    assert roots.tolist() == brute_force_components(values, max_distance).tolist()


@pytest.mark.parametrize(
    "threshold, n_cell_bits", [(0, 5), (1, 5), (2, 9), (3, 20), (14, 5)]
)
def test_pairs_within_threshold_share_cell_in_at_least_one_probe_plan(
    threshold, n_cell_bits
):
    bits = tuple(range(63, 0, -5))
    plans = build_probe_plans(Partition(bits, threshold), n_cell_bits)
    assert all(
        sorted(plan.cell_bits + plan.probe_bits) == sorted(bits) for plan in plans
    )
    for differing_bits in combinations(bits, min(threshold, len(bits))):
        assert any(set(plan.cell_bits).isdisjoint(differing_bits) for plan in plans)


def test_fingerprint_replication_stays_low_with_one_million_cells():
    replication_factors = [
        len(build_probe_plans(Partition(tuple(range(32)), threshold), 20))
        for threshold in range(3)
    ]
    assert replication_factors == [1, 3, 15]


def test_allocated_thresholds_minimize_cost_with_full_recall():
    costs = np.cumsum(np.random.default_rng(3).random((3, 6)) ** 4, axis=1).tolist()
    valid_allocations = (
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    )
    expected = min(
        valid_allocations,
        key=lambda allocation: sum(cost[t + 1] for cost, t in zip(costs, allocation)),
    )
    assert allocate_thresholds(costs, 4)[1] == list(expected)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(4).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    groups = group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(groups[0]) == list(range(0, 64, 4))
    assert sorted(bit for group in groups for bit in group) == list(range(64))


def test_estimated_distance_distribution_matches_brute_force():
    values = np.random.default_rng(5).integers(0, 20, 300)
    distance_counts = np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(), minlength=6
    )
    assert distance_shares(np.bincount(values, minlength=32)) == pytest.approx(
        distance_counts / 300**2
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = make_random_text(2, 3000)
    rows = [
        (5, text),
        *[(3, text + " more")] * 2,
        (9, text.upper()),
        (7, make_random_text(3, 50)),
        (8, None),
        (6, ""),
    ]
    deduplicated_rows = collect_dicts(
        drop_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, [*rows, (None, text)]))
        )
    )
    assert sorted(row["doc_id"] for row in deduplicated_rows) == [3, 6, 7]
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_deduplication_keeps_distinct_texts_with_null_or_duplicate_ids(spark):
    rows = [
        (1, make_random_text(1, 50)),
        (1, make_random_text(2, 50)),
        (None, make_random_text(3, 50)),
        (None, make_random_text(4, 50)),
    ]
    deduplicated_rows = collect_dicts(
        drop_near_duplicates(make_documents_df(spark, [*rows, rows[0], rows[-1]]))
    )
    assert Counter(
        (row["doc_id"], row["text"]) for row in deduplicated_rows
    ) == Counter(rows)


def test_near_duplicate_classes_match_brute_force(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_parquet_rows(sample_dir, "documents")
    )
    roots = brute_force_components(np.array([value for _, value in rows], np.uint64), 4)
    expected = {
        doc_id: (f"{value:016x}", rows[root][0])
        for (doc_id, value), root in zip(rows, roots)
    }
    assert (
        collect_by_key(
            near_duplicate_classes(spark, sample_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
