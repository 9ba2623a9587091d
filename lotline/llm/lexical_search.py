"""BM25 document ranking for text queries, using integer scores so that ranks do not depend on summation order."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.lexical_index import (
    ALL_DOCUMENTS_TERM,
    SHARD_BYTES,
    build_index,
    extract_terms,
)
from lotline.llm.nra import ImpactLists
from lotline.operators.partitioning import (
    rows_matching,
    skew_join,
    repartition_for_compute,
    top_n_per_key,
)
from lotline.sources.scratch import materialize

# Approximate total number of query terms per block. A task searches one shard for one block.
BLOCK_TERMS = 1 << 17
# BM25 parameters: k1 scaled by 10 and b scaled by 100.
TF_SATURATION = 8
LENGTH_NORMALIZATION = 75

_TILE_KEY = ("segment", "shard", "block")


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 scorer for a corpus of `n_docs` documents with at least one term and `n_terms` total term occurrences."""

    n_docs: int
    n_terms: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency, scaled by 1,000, of a term that occurs in `doc_freq` documents."""
        return F.floor(1000 * F.log(F.lit(2.0 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def impacts(
        self, rows: np.ndarray, counts: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's saturated, length-normalized term frequency, scaled by 1,000,000."""
        relative_lengths = [
            LENGTH_NORMALIZATION * length * self.n_docs // self.n_terms
            for length in doc_lengths.tolist()
        ]
        norms = 100 - LENGTH_NORMALIZATION + np.array(relative_lengths, np.int64)
        return 1_000_000_000 * counts // (1000 * counts + TF_SATURATION * norms[rows])


def rank_documents(
    documents: DataFrame, queries: DataFrame, k: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Index only the query terms in a single pass over the documents, then run `search`."""
    return search(materialize(build_index(documents, queries, shard_bytes)), queries, k)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return the top `k` documents per query from a materialized index: `item_id`, 1-based `rank`, `doc_id` and `score`.

    Queries need an `item_id` and a `text`; other columns are dropped. The score sums weight times impact over the
    query's terms, including duplicates; see `BM25Scorer`. Only positive scores are returned, so empty and NULL
    queries have no results. Ties are broken by ascending `doc_id`, NULLs last. Queries are deduplicated by id and
    terms; those with the same id but different terms are ranked separately. All terms of a query must fit in one task.

    Each posting list is replicated to the query blocks that contain its term. A task searches one shard for one block,
    and the per-shard results are merged. For small query sets, posting lists of other terms are not shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus_stats = (
        index.filter(F.col("term") == ALL_DOCUMENTS_TERM)
        .agg(F.sum("n_docs"), F.sum("n_times"))
        .first()
    )
    scorer = BM25Scorer(corpus_stats[0] or 0, corpus_stats[1] or 1)
    distinct_queries = queries.select(
        "item_id", extract_terms().alias("terms")
    ).distinct()
    keyed_queries = materialize(
        distinct_queries.withColumn("query", F.monotonically_increasing_id())
    )

    def search_shard(posting_lists: pa.Table) -> pa.Table:
        return _search_shard(scorer, k, posting_lists)

    tiles = skew_join(
        index,
        materialize(
            _build_query_term_weights(index, keyed_queries, scorer, block_terms)
        ),
        "term",
    )
    tiles = repartition_for_compute(
        tiles.drop("n_docs", "n_times"), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    shard_results = tiles.applyInArrow(
        search_shard, "query long, doc_id long, score long"
    )
    top_k = top_n_per_key(
        shard_results,
        ["query"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        k,
        "rank",
    )
    return top_k.join(keyed_queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _build_query_term_weights(
    index: DataFrame, queries: DataFrame, scorer: BM25Scorer, block_terms: int
) -> DataFrame:
    """Collect (query, weight) pairs into `uses` per `block` and `term`. Every block includes `ALL_DOCUMENTS_TERM`."""
    (n_terms,) = queries.agg(F.sum(F.size("terms") + 1)).first()
    block = F.pmod(
        F.xxhash64("query"), F.lit(ceil((n_terms or 1) / block_terms))
    ).alias("block")
    terms = queries.select(
        "query", F.explode(F.array_append("terms", ALL_DOCUMENTS_TERM)).alias("term")
    )
    terms = materialize(terms.groupBy("query", "term").count())
    doc_freqs = (
        rows_matching(index, terms, "term")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_holders"))
    )
    term_stats = skew_join(terms, doc_freqs, "term")
    query_weight = F.struct(
        "query", (F.col("count") * scorer.weight(F.col("n_holders"))).alias("weight")
    )
    query_weights = F.collect_list(
        F.when(F.col("term") != ALL_DOCUMENTS_TERM, query_weight)
    )
    return term_stats.groupBy(block, "term").agg(query_weights.alias("uses"))


def _search_shard(scorer: BM25Scorer, k: int, posting_lists: pa.Table) -> pa.Table:
    sentinel_row = pc.index(posting_lists["term"], ALL_DOCUMENTS_TERM).as_py()
    doc_ids = posting_lists["doc_ids"][sentinel_row].values
    doc_lengths = posting_lists["counts"][sentinel_row].values.to_numpy()
    rows, counts = (
        pc.list_flatten(posting_lists[name]).to_numpy() for name in ("rows", "counts")
    )
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(posting_lists["rows"]).to_numpy())
    )
    impact_lists = ImpactLists(
        offsets,
        rows,
        scorer.impacts(rows, counts.astype(np.int64), doc_lengths),
        len(doc_ids),
    )

    query_weights = posting_lists["uses"].combine_chunks()
    list_indices = pc.list_parent_indices(query_weights).to_numpy()
    query_ids, weights = (
        query_weights.flatten().field(name).to_numpy() for name in ("query", "weight")
    )
    query_order = np.argsort(query_ids)
    queries, group_starts = np.unique(query_ids[query_order], return_index=True)
    results = [np.empty((3, 0), np.int64)]
    for query, term_indices in zip(queries, np.split(query_order, group_starts[1:])):
        top_rows, scores = impact_lists.top(
            list_indices[term_indices], weights[term_indices], k
        )
        results.append(np.stack((np.full_like(scores, query), top_rows, scores)))
    query, top_rows, scores = np.hstack(results)
    return pa.table({"query": query, "doc_id": doc_ids.take(top_rows), "score": scores})
