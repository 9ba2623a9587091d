"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose postings are the vectors that are nonzero in that dimension. Pruning is most
effective on sparse or skewed vectors; on dense, uniform vectors most terms remain essential.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import set_default_arrow_batch_size
from lotline.operators.partitioning import get_shuffle_partitions, top_n_per_key

# Target number of vector components per shard. A task needs about 30 bytes per component.
SHARD_COMPONENTS = 1 << 22
MIN_SCORE, MAX_SCORE = -(1 << 63), (1 << 63) - 1
# The first rows of a shard are searched separately to seed the pruning threshold for the rest.
_WARMUP_ROWS = 256
# Sums that might reach this value use arbitrary-precision integers, which are exact but slow.
_SUM_OVERFLOW_THRESHOLD = 1 << 62
# Rows with a component above this magnitude are also searched separately, so they do not slow down the rest.
_LARGE_COMPONENT_THRESHOLD = 1 << 24
# Any sum of products of doubles fits in a signed integer of this many bytes and exceeds its minimum value.
_EXACT_BYTES = 264
_MIN_SCORE = -(1 << (8 * _EXACT_BYTES - 1))


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Quantize each component x to floor(scale * x), returning `vec_id` and a `vector` of integer-valued doubles.

    Rows are dropped if the id or vector is NULL, or if a scaled component is NULL or not finite.
    """

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)

    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall(scaled, lambda x: F.abs(x) < inf)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"), F.transform(scaled, safe_floor).alias("vector")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize_embeddings`; other columns are dropped. Ties go to
    the smaller `vec_id`, and a query never matches its own id. If there are fewer than `k` candidates, all are
    returned. Missing components count as 0, so vectors may be empty or differ in length. Duplicate corpus rows
    are separate candidates, while queries that share an id are deduplicated to the smallest vector. Ranking always
    uses the exact products; scores that overflow a long are clamped to `MIN_SCORE` or `MAX_SCORE`.

    The corpus is hash-partitioned into shards of about `shard_components` components, so wider vectors produce
    more shards rather than larger ones. Each task indexes its shard once and streams the queries against the
    index. The per-shard results are then merged.
    """
    set_default_arrow_batch_size(corpus.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    (n_components,) = corpus.agg(F.sum(F.size("vector") + 1)).first()
    n_shards = ceil((n_components or 1) / shard_components)
    # Large shards prune best, so use idle cores by replicating the shards and splitting the queries into blocks.
    n_blocks = ceil(2 * corpus.sparkSession.sparkContext.defaultParallelism / n_shards)

    def assign_tiles(
        rows: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        rows = rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets))
        )
        rows = rows.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return rows.selectExpr(
            "vec_id", "vector", f"shard * {n_blocks} + block AS tile"
        )

    corpus_tiles = assign_tiles(
        corpus, "shard", n_shards, "block", n_blocks
    ).selectExpr("*", "2 * tile AS step")
    query_tiles = assign_tiles(
        queries, "block", n_blocks, "shard", n_shards
    ).selectExpr("*", "2 * tile + 1 AS step")
    partitioned = corpus_tiles.union(query_tiles).repartition(
        max(get_shuffle_partitions(corpus), n_shards), "tile"
    )
    candidates = partitioned.sortWithinPartitions("step", "vec_id").mapInArrow(
        partial(_search_tiles, k),
        "query_id long, vec_id long, score long, exact binary",
    )
    top_matches = top_n_per_key(
        candidates,
        ["query_id"],
        [F.desc("score"), F.desc("exact"), "vec_id"],
        k,
        "rank",
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class PostingList:
    """The sorted row indices and values for one term.

    A term present in most rows is stored as a dense array instead, which needs no row indices.
    """

    def __init__(self, rows: np.ndarray, values: np.ndarray, n_rows: int):
        self.lowest = int(values.min(initial=0))
        self.highest = int(values.max(initial=0))
        self._rows, self._values = rows, values
        if 2 * len(rows) > n_rows:
            self._rows = None
            self._values = np.zeros(n_rows, values.dtype)
            self._values[rows] = values

    def add_to(self, totals: np.ndarray, weight: int) -> None:
        """Traverse the list, adding each weighted value to its row's total."""
        weighted = weight * self._values.astype(totals.dtype, copy=False)
        if self._rows is None:
            totals += weighted
        else:
            np.add.at(totals, self._rows, weighted)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the values for `rows`, returning 0 for rows without the term."""
        if self._rows is None:
            return self._values[rows]
        if not len(self._rows):
            return np.zeros_like(rows)
        indices = self._rows.searchsorted(rows)
        return self._values.take(indices, mode="clip") * (
            self._rows.take(indices, mode="clip") == rows
        )


class InvertedIndex:
    """An inverted index over a set of vectors, with one `PostingList` per term."""

    def __init__(self, vectors: pa.ListArray):
        offsets = vectors.offsets.to_numpy()
        components = vectors.values.to_numpy()
        rows = np.arange(len(vectors))
        lengths = np.diff(offsets)
        self._n_rows, self._lists = len(vectors), []
        for term in range(lengths.max()):
            rows = rows[lengths[rows] > term]
            values = components[offsets[rows] + term]
            self._lists.append(
                PostingList(
                    rows[values != 0],
                    _downcast_integers(values[values != 0]),
                    len(vectors),
                )
            )
        value_ranges = [(postings.lowest, postings.highest) for postings in self._lists]
        self._extremes = _downcast_integers(
            np.array(value_ranges, object).reshape(-1, 2)
        )
        self._magnitudes = np.abs(self._extremes.astype(float)).max(axis=1)

    def reaching(
        self, query: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that score at least `threshold`, and their scores.

        The terms with the lowest upper bounds are non-essential as long as their bounds sum to less than the
        threshold. Essential posting lists are traversed in full. Non-essential lists are then probed, highest
        bound first, only for rows that can still reach the threshold.
        """
        terms = np.flatnonzero(query[: len(self._lists)])
        max_abs_sum = abs(query[terms]).clip(
            max=_SUM_OVERFLOW_THRESHOLD
        ) @ self._magnitudes[terms].clip(1, _SUM_OVERFLOW_THRESHOLD)
        weights = _downcast_integers(query[terms]).astype(
            object if max_abs_sum >= _SUM_OVERFLOW_THRESHOLD else np.int64
        )
        upper_bounds = (weights[:, None] * self._extremes[terms]).max(axis=1)
        order = np.argsort(upper_bounds)
        terms = terms[order].tolist()
        weights = weights[order]
        cumulative_bounds = [0, *np.cumsum(upper_bounds[order]).tolist()]
        n_non_essential = sum(total < threshold for total in cumulative_bounds[1:])

        totals = np.zeros(self._n_rows, weights.dtype)
        for term, weight in zip(terms[n_non_essential:], weights[n_non_essential:]):
            self._lists[term].add_to(totals, weight)
        rows = np.flatnonzero(totals >= threshold - cumulative_bounds[n_non_essential])
        scores = totals[rows]
        for position in reversed(range(n_non_essential)):
            if not len(rows):
                break
            scores += weights[position] * self._lists[terms[position]].probe(
                rows
            ).astype(weights.dtype)
            is_candidate = scores >= threshold - cumulative_bounds[position]
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        return rows, scores


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the narrowest dtype that fits, falling back to Python integers."""
    max_abs = max(-int(values.min(initial=0)), int(values.max(initial=0)))
    return (
        values.astype(np.min_scalar_type(-max_abs - 1))
        if max_abs < _SUM_OVERFLOW_THRESHOLD
        else np.frompyfunc(int, 1, 1)(values)
    )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search each tile in a partition.

    An even step contains a shard's rows sorted by id, and the following odd step contains its queries.
    """
    segments_by_step = {}
    for step, step_batches in groupby(
        _split_batches_by_step(batches), lambda batch: batch["step"][0].as_py()
    ):
        if step % 2 == 0:
            segments_by_step = {
                step + 1: _build_segments(pa.Table.from_batches(step_batches))
            }
        elif step in segments_by_step:
            yield from (
                _search(k, queries, segments_by_step[step]) for queries in step_batches
            )


def _split_batches_by_step(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["step"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def _build_segments(shard: pa.Table) -> list[tuple[np.ndarray, InvertedIndex]]:
    """Build (ids, index) segments for the warm-up rows, the other regular rows, and rows with a large component."""
    ids = shard["vec_id"].to_numpy()
    vectors = shard["vector"].combine_chunks()
    offsets = vectors.offsets.to_numpy()
    values = vectors.flatten().to_numpy()
    outlier_positions = offsets[0] + np.flatnonzero(
        (values > _LARGE_COMPONENT_THRESHOLD) | (values < -_LARGE_COMPONENT_THRESHOLD)
    )
    outlier_rows = np.unique(offsets.searchsorted(outlier_positions, "right") - 1)
    regular_rows = np.delete(np.arange(len(ids)), outlier_rows)
    segment_rows = filter(
        len, (regular_rows[:_WARMUP_ROWS], regular_rows[_WARMUP_ROWS:], outlier_rows)
    )
    return [(ids[rows], InvertedIndex(vectors.take(rows))) for rows in segment_rows]


def _search(
    k: int, queries: pa.RecordBatch, segments: list[tuple[np.ndarray, InvertedIndex]]
) -> pa.RecordBatch:
    """Return each query's top `k` matches in one shard.

    For scores clamped to the range of a long, `exact` holds an order-preserving byte encoding of the true value.
    """
    results = []
    for query_id, vector in zip(queries["vec_id"].to_pylist(), queries["vector"]):
        top_matches = []
        for ids, index in segments:
            rows, scores = index.reaching(
                vector.values.to_numpy(),
                -top_matches[-1][0] if len(top_matches) == k else _MIN_SCORE,
            )
            non_self_indices = np.flatnonzero(ids[rows] != query_id)
            top_indices = non_self_indices[
                np.argsort(-scores[non_self_indices], kind="stable")[:k]
            ]
            top_matches = sorted(
                [
                    *top_matches,
                    *zip(
                        (-scores[top_indices]).tolist(), ids[rows[top_indices]].tolist()
                    ),
                ]
            )[:k]
        for neg_score, vec_id in top_matches:
            score = max(MIN_SCORE, min(-neg_score, MAX_SCORE))
            exact = (
                (-neg_score - _MIN_SCORE).to_bytes(_EXACT_BYTES)
                if score in (MIN_SCORE, MAX_SCORE)
                else None
            )
            results.append((query_id, vec_id, score, exact))
    fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "exact": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(fields)))
