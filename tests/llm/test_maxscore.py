import math
import tracemalloc
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.maxscore import (
    MAX_SCORE,
    MIN_SCORE,
    InvertedIndex,
    quantize_embeddings,
    top_k,
)
from lotline.llm.queries import nearest_embeddings
from lotline.llm.sql import NEAREST_EMBEDDINGS_SQL
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_tuples


@pytest.mark.parametrize("density", [0.05, 1.0])
def test_pruning_keeps_all_rows_at_or_above_threshold(density):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (500, 30)) * (rng.random((500, 30)) < density)
    index = InvertedIndex(pa.array([[], *vectors.tolist()]).slice(1))
    for query in vectors[:40]:
        scores = vectors @ query
        for threshold in (-1000, 0, 1, *np.sort(scores)[[-20, -1]].tolist()):
            rows, actual_scores = index.reaching(query, threshold)
            assert rows.tolist() == np.flatnonzero(scores >= threshold).tolist()
            assert actual_scores.tolist() == scores[rows].tolist()


def test_top_k_is_exact_across_shards_and_blocks_with_ties(spark):
    vectors = np.random.default_rng(2).integers(-2, 3, (1500, 6))
    vectors[::3] = vectors[0]
    corpus_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    corpus_df = with_conflicting_columns(corpus_df)
    expected = []
    for query_id in range(0, 1500, 50):
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:4], start=1)
        ]
    assert (
        collect_sorted_tuples(
            top_k(
                corpus_df.filter("vec_id % 50 = 0"), corpus_df, 4, shard_components=3500
            )
        )
        == expected
    )


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [-1.0]),
        (2, []),
        (3, [0.0, 1.0, 5.0]),
        (None, [1.0]),
    ]
    invalid_embeddings = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(
            [*rows, *enumerate(invalid_embeddings, 4)],
            "vec_id long, embedding array<float>",
        )
    )
    assert collect_sorted_tuples(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    ) == [(0, 1, 2, 0), (0, 2, 3, -256), (0, 3, 1, -65536)]


@pytest.mark.parametrize("k, shard_components", [(3, 4000), (400, 100)])
def test_large_magnitude_vectors_are_ranked_by_exact_score(spark, k, shard_components):
    def clamp_score(value: int) -> int:
        return max(MIN_SCORE, min(value, MAX_SCORE))

    large_vectors = [
        [1e7, 0.0],
        [2.0**40, -(2.0**40), 1.0],
        [2.0**40, 2.0**40, 3.0],
        [3e38],
        [-3e38],
        [-1e300, 1.0],
    ]
    large_vectors += [[1 / 256, 1 / 256], [2.0**56, 2.0**40 - 2.0**56]]
    rows = dict(
        enumerate(
            [*large_vectors, *np.random.default_rng(3).normal(size=(300, 3)).tolist()]
        )
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in row] for vec_id, row in rows.items()
    }
    expected = []
    for query_id in range(10):
        scores = {
            vec_id: sum(map(mul, quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, clamp_score(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(rows.items(), "vec_id long, embedding array<double>")
    )
    assert (
        collect_sorted_tuples(
            top_k(vectors_df.filter("vec_id < 10"), vectors_df, k, shard_components)
        )
        == expected
    )


def test_high_dimensional_vectors_are_sharded_and_indexed_in_two_bytes_per_component(
    spark,
):
    vectors = np.random.default_rng(4).integers(-256, 256, (1200, 768)).astype(float)
    table = pa.table({"vec_id": range(1200), "vector": pa.array(list(vectors))})
    column = table["vector"].combine_chunks()
    tracemalloc.start()
    InvertedIndex(column)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * vectors.size

    corpus_df = spark.createDataFrame(table)
    actual = collect_sorted_tuples(
        top_k(corpus_df.filter("vec_id = 0"), corpus_df, 3, shard_components=100_000),
        "rank",
        "vec_id",
    )
    assert actual == list(enumerate(np.argsort(-(vectors @ vectors[0]))[1:4], start=1))


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, NEAREST_EMBEDDINGS_SQL)
    assert_same_table(nearest_embeddings(spark, sample_dir).toArrow(), expected)
