import math
import re
from collections import Counter

import numpy as np
import pytest

from lotline.llm.lexical_index import build_index, remove_documents
from lotline.llm.lexical_search import rank_documents, search
from lotline.llm.nra import ImpactLists
from lotline.llm.queries import benchmark_search
from lotline.llm.sql import RANKED_DOCUMENTS_SQL
from lotline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    measuring,
    collect_sorted_tuples,
)


def make_impact_lists(impacts: np.ndarray) -> ImpactLists:
    list_ids, rows = np.nonzero(impacts)
    return ImpactLists(
        list_ids.searchsorted(np.arange(len(impacts) + 1)),
        rows,
        impacts[list_ids, rows],
        impacts.shape[1],
    )


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        )

    def score_bm25(query: Counter, term_freqs: Counter) -> int:
        length_norm = 25 + 75 * term_freqs.total() * len(corpus) // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query
        }
        return sum(
            n
            * idf[t]
            * (10**9 * term_freqs[t] // (1000 * term_freqs[t] + 8 * length_norm))
            for t, n in query.items()
        )

    corpus = [
        (doc_id, term_freqs)
        for doc_id, text in rows
        if (term_freqs := count_terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in corpus for term in term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in corpus)
    ranked = []
    for item_id, query in (
        (item_id, count_terms(text)) for item_id, text in set(queries)
    ):
        top_k = sorted(
            (-score_bm25(query, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in corpus
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranked


@pytest.mark.parametrize("seed", range(40))
def test_top_k_matches_exact_ranking_including_ties_and_scores(seed):
    rng = np.random.default_rng(seed)
    shape = (rng.integers(1, 12), rng.choice([3, 100, 3000]))
    impacts = rng.integers(1, rng.choice([2, 4, 1000]), shape) * (
        rng.random(shape) < rng.random((shape[0], 1))
    )
    weights = rng.integers(0, 4, shape[0])
    scores = weights @ impacts
    for k in (1, 10, 5000):
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
        ]
        top_rows, top_scores = make_impact_lists(impacts).top(
            np.arange(shape[0]), weights, k
        )
        assert (top_rows.tolist(), top_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_top_k_terminates_early_when_top_scores_dominate():
    impacts = np.random.default_rng(1).integers(1, 100, (4, 10_000))
    impacts[:, 500:505] += 1000
    impact_lists = make_impact_lists(impacts)
    assert sorted(impact_lists.top(np.arange(4), np.ones(4, int), 5)[0]) == list(
        range(500, 505)
    )
    assert impact_lists.n_read < impacts.size / 100


def test_search_across_shards_and_blocks_matches_brute_force_with_edge_cases(spark):
    rows = [
        (
            i,
            (
                "the same copy"
                if i % 3 == 0
                else f"The {make_random_text(i, 5 + i % 40, 60)}"
            ),
        )
        for i in range(300, 0, -1)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (1, "Émile"),
        (1, "Émile"),
        (None, "Émile"),
        (500, make_random_text(0, 200_000, 90)),
    ]
    queries = [(i, make_random_text(i, 6, 70)) for i in range(20)] + list(
        enumerate(EDGE_CASE_TEXTS, 20)
    )
    queries += [
        (30, "THE same,same"),
        (30, "THE same,same"),
        (30, "w1"),
        (None, "émile Émile"),
        (31, make_random_text(2, 5000)),
    ]
    corpus_df = with_conflicting_columns(make_documents_df(spark, rows))
    queries_df = with_conflicting_columns(
        spark.createDataFrame(queries, "item_id long, text string")
    )

    index_df = materialize(build_index(corpus_df, shard_bytes=500))
    assert index_df.select("shard").distinct().count() > 10
    assert_same_rows(
        collect_sorted_tuples(search(index_df, queries_df, 4, block_terms=2000)),
        brute_force_top_k(rows, queries, 4),
    )
    assert_same_rows(
        collect_sorted_tuples(rank_documents(corpus_df, queries_df, 400)),
        brute_force_top_k(rows, queries, 400),
    )


def test_appended_indexes_rank_globally_and_search_shuffles_only_query_terms(
    spark, tmp_path
):
    rows = [
        (i, f"the {make_random_text(i, 20 + i, 50)} {make_random_text(-i, 200, 10**6)}")
        for i in range(90)
    ]
    queries = [(i, f"the {make_random_text(i, 4, 50)}") for i in range(3)]
    for batch in (rows[::3], rows[1::3], rows[2::3]):
        build_index(make_documents_df(spark, batch).coalesce(2)).write.parquet(
            str(tmp_path), mode="append"
        )
    index_df = spark.read.parquet(str(tmp_path))
    queries_df = spark.createDataFrame(queries, "item_id long, text string")
    with measuring(spark) as metrics:
        actual = collect_sorted_tuples(search(index_df, queries_df, 5))
    assert_same_rows(actual, brute_force_top_k(rows, queries, 5))
    assert metrics["rows_shuffled"] < index_df.count() / 20


def test_ranking_after_deletes_and_updates_matches_full_recomputation(spark):
    rows = [
        (i, f"the {make_random_text(i, 5 + i % 30, 60)} only{i}") for i in range(400)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 400), (7, "the twin"), (None, "the nameless")]
    queries = [
        *((i, make_random_text(i, 5, 60)) for i in range(8)),
        (8, "only7 only8 only99 twin nameless"),
        (9, "the"),
    ]
    queries_df = spark.createDataFrame(queries, "item_id long, text string")
    index_df = materialize(build_index(make_documents_df(spark, rows), shard_bytes=500))
    deleted_ids = [7, 7, *range(90, 120), 400, 404, 999, None]
    updated_rows = [(7, "w1 w2 only8")]

    with measuring(spark) as metrics:
        pruned_index_df = remove_documents(
            index_df,
            with_conflicting_columns(
                make_documents_df(spark, [(i, None) for i in deleted_ids])
            ),
        )
    assert metrics["rows_shuffled"] < index_df.count() / 4
    results_df = search(
        pruned_index_df.unionByName(
            materialize(build_index(make_documents_df(spark, updated_rows)))
        ),
        queries_df,
        6,
    )
    remaining_rows = [
        row for row in rows if row[0] is None or row[0] not in deleted_ids
    ]
    assert_same_rows(
        collect_sorted_tuples(results_df),
        brute_force_top_k(remaining_rows + updated_rows, queries, 6),
    )
    assert (
        remove_documents(index_df, make_documents_df(spark, [])).count()
        == index_df.count()
    )
    assert collect_sorted_tuples(
        remove_documents(index_df, make_documents_df(spark, rows)), "term"
    ) == [("",), ("nameless",), ("the",)]


def test_returns_no_results_without_terms_or_queries(spark):
    queries_df = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert (
        collect_sorted_tuples(
            rank_documents(make_documents_df(spark, {1: None, 2: "?!"}), queries_df, 3)
        )
        == []
    )
    assert (
        collect_sorted_tuples(
            rank_documents(
                make_documents_df(spark, {1: "word"}), queries_df.limit(0), 3
            )
        )
        == []
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        benchmark_search(spark, sample_dir).toArrow(),
        run_sql(sample_dir, RANKED_DOCUMENTS_SQL),
    )
