import tracemalloc
from collections.abc import Sequence
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.lyndon import lyndon_array, find_periodic_runs
from lotline.llm.periodic_runs import find_runs, summarize_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts, collect_sorted_tuples

REPEATS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 6)),
    max_size=6,
)
SEQUENCES_STRATEGY = REPEATS_STRATEGY.map(
    lambda segments: [
        symbol for pattern, n_repeats in segments for symbol in pattern * n_repeats
    ]
)


def brute_force_runs(
    words: Sequence, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return (start, period, length) runs by trying every period and keeping the smallest for each span."""
    word_to_code = {word: code for code, word in enumerate(words)}
    codes = np.array([word_to_code[word] for word in words])
    period_by_span = {}
    for period in range(1, len(codes) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_length, min_repeats * period)
        ].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )


def runs_to_tuples(runs: list[dict]) -> list[tuple]:
    return [(run["start"], run["period"], run["length"]) for run in runs]


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES_STRATEGY, st.booleans())
def test_lyndon_array_matches_distance_to_next_smaller_suffix(symbols, reverse):
    sort_keys = [-symbol for symbol in symbols] if reverse else symbols
    size = len(sort_keys)
    next_smaller = [
        next(j for j in range(i + 1, size + 1) if sort_keys[j:] < sort_keys[i:])
        for i in range(size)
    ]
    assert list(lyndon_array(symbols, reverse)) == [
        end - start for start, end in enumerate(next_smaller)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES_STRATEGY, st.integers(1, 4), st.integers(1, 12), st.integers(3, 4))
def test_periodic_runs_match_brute_force(pattern, n_repeats, min_length, min_repeats):
    assert find_periodic_runs(
        pattern * n_repeats, min_length, min_repeats
    ) == brute_force_runs(pattern * n_repeats, min_length, min_repeats)


def test_lyndon_array_matches_brute_force_on_all_short_ternary_sequences():
    for symbols in product(range(3), repeat=9):
        expected = [
            next(n for n in range(1, 10) if symbols[i + n :] < symbols[i:])
            for i in range(9)
        ]
        assert list(lyndon_array(symbols)) == expected


def test_long_run_uses_bounded_memory_per_word():
    symbols = [0, 1, 2] * 20_000
    tracemalloc.start()
    actual, (_, peak_bytes) = (
        find_periodic_runs(symbols, 24, 3),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert actual == [(0, 3, len(symbols))] and peak_bytes < 50 * len(symbols)


def test_finds_runs_of_many_periods_in_fibonacci_word():
    previous, current = [0], [0, 1]
    while len(current) < 2000:
        previous, current = current, current + previous
    expected = brute_force_runs(current, 3, 3)
    assert (
        len({period for _, period, _ in expected}) > 8
        and find_periodic_runs(current, 3, 3) == expected
    )


def test_splitting_on_rare_words_and_document_boundaries_preserves_runs(spark):
    rng = np.random.default_rng(1)
    doc_patterns = [
        [[*rng.integers(0, rng.choice([3, 40]), rng.integers(1, 6))] for _ in range(5)]
        for _ in range(400)
    ]
    texts = [
        [f"w{code}" for pattern in patterns for code in pattern * rng.integers(1, 6)]
        for patterns in doc_patterns
    ]
    actual = collect_by_key(
        find_runs(
            make_documents_df(spark, enumerate(map(" ".join, texts))), min_words=6
        ),
        "doc_id",
        "runs",
    )
    assert [runs_to_tuples(actual[i]) for i in range(len(texts))] == [
        brute_force_runs(words, 6, 3) for words in texts
    ]


def test_find_runs_applies_thresholds_collapses_repeats_and_handles_edge_cases(spark):
    cases = [
        (" x\n" + "ha " * 24 + "\ty\n", [(1, 1, 24)], " x\nha \ty\n"),
        ("ha " * 23 + "HA ha ", [], None),
        (
            f"{make_random_text(1, 9)}\n" * 3,
            [(0, 9, 27)],
            f"{make_random_text(1, 9)}\n",
        ),
        ((f"{make_random_text(1, 9)} " * 3).rsplit(" ", 2)[0], [], None),
        (
            ("a " * 24 + "b ") * 3,
            [(0, 1, 24), (0, 25, 75), (25, 1, 24), (50, 1, 24)],
            "a b ",
        ),
        (
            f"{make_random_text(2, 100_000)} " + "é " * 200_000,
            [(100_000, 1, 200_000)],
            f"{make_random_text(2, 100_000)} é ",
        ),
        *((text, [], None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        *((i, text) for i, (text, _, _) in enumerate(cases)),
        (0, cases[0][0]),
        (None, cases[0][0]),
    ]
    result_df = find_runs(with_conflicting_columns(make_documents_df(spark, rows)))
    actual = collect_dicts(result_df)
    assert len(actual) == len(rows) and "Exchange" not in get_physical_plan(result_df)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        text, expected_runs, collapsed_text = cases[row["doc_id"] or 0]
        assert (runs_to_tuples(row["runs"]), row["collapsed_text"]) == (
            expected_runs,
            collapsed_text or text,
        )


def test_summary_reports_earliest_run_with_most_repeats(spark):
    texts = {1: "p q " * 13 + "a b " * 14 + "c d e " * 14, 2: None}
    summary_df = summarize_runs(find_runs(make_documents_df(spark, texts)))
    assert [row[:6] for row in collect_sorted_tuples(summary_df)] == [
        (1, 3, 26, 28, 2, 14_000),
        (2, 0, None, None, None, None),
    ]
    assert (
        collect_sorted_tuples(summarize_runs(find_runs(make_documents_df(spark, []))))
        == []
    )


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError):
        find_runs(make_documents_df(spark, []), min_repeats=2)
