import hashlib
import pickle
import re
import tracemalloc
from collections import defaultdict
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.automaton import SuffixAutomaton
from lotline.llm.decontamination import benchmark_overlap, decontaminate
from lotline.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts

BENCHMARK_TEXT = " ".join(f"q{i}" for i in range(20))
BENCHMARK_NGRAM = " ".join(BENCHMARK_TEXT.split()[2:15])
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (9, BENCHMARK_NGRAM),
    (9, BENCHMARK_NGRAM),
    (2, "Café Olé"),
    (None, "nameless"),
    (3, None),
    (4, "..."),
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_every_ngram_and_longest_match(items, text, ngram_size):
    expected = []
    for item_id, item in enumerate(items):
        length = min(ngram_size, len(item))
        for end in range(length, len(text) + 1):
            if item and text[end - length : end] in item:
                longest = max(
                    n
                    for n in range(end + 1)
                    if any(text[end - n : end] in other for other in items)
                )
                expected.append((end, length, longest, item_id))
    assert sorted(
        SuffixAutomaton(enumerate(items), ngram_size).windows_in(text)
    ) == sorted(expected)


def test_automaton_uses_under_100_bytes_per_word():
    items = [
        (str(item_id), make_random_text(item_id, 200, vocabulary=500).split())
        for item_id in range(100)
    ]
    serialized = pickle.dumps(SuffixAutomaton(items, 13))
    tracemalloc.start()
    automaton = pickle.loads(serialized)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert allocated_bytes < 100 * 100 * 200
    assert list(automaton.windows_in(["new", *items[7][1][50:63], "new"])) == [
        (14, 13, 13, "7")
    ]


def test_repeated_word_item_yields_one_match_per_position():
    words = ["ha"] * 20_000
    matches = SuffixAutomaton([("laugh", words)], 13).windows_in(words)
    assert list(matches) == [(end, 13, end, "laugh") for end in range(13, 20_001)]


@pytest.mark.parametrize("automaton_words", [1000, 15])
def test_overlap_thresholds_and_edge_cases_with_single_or_multiple_automata(
    spark, automaton_words
):
    rows = [
        (1, f"{make_random_text(1, 247)} {BENCHMARK_NGRAM.upper().replace(' ', ', ')}"),
        (2, f"{make_random_text(1, 248)} {BENCHMARK_NGRAM}"),
        (3, BENCHMARK_NGRAM.rpartition(" ")[0]),
        (4, f"CAFé_olé! CAFÉ OLÉ {BENCHMARK_TEXT} nameless"),
        (4, f"CAFé_olé! CAFÉ OLÉ {BENCHMARK_TEXT} nameless"),
        (None, f"{make_random_text(2, 300_000)} {BENCHMARK_TEXT}"),
        *enumerate(EDGE_CASE_TEXTS[:4], 5),
    ]
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    edge_case_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_dicts(
        benchmark_overlap(edge_case_df, benchmark_df, automaton_words=automaton_words)
    )
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    get_overlap = itemgetter(
        "n_words", "n_hit", "item_ids", "longest_match", "contaminated"
    )
    assert {row["doc_id"]: get_overlap(row) for row in actual} == {
        1: (260, 13, ["10", "9"], 13, True),
        2: (261, 13, ["10", "9"], 13, False),
        3: (12, 0, [], 0, False),
        4: (25, 23, ["", "10", "2", "9"], 20, True),
        None: (300_020, 20, ["10", "9"], 20, False),
        **dict.fromkeys(range(5, 9), (0, 0, [], 0, False)),
    }


def test_drops_contaminated_documents_and_removes_matches_below_threshold(spark):
    long_text = make_random_text(3, 400)
    texts = {
        1: BENCHMARK_TEXT,
        2: f"é {long_text} ({BENCHMARK_NGRAM}) end",
        3: long_text,
        4: None,
    }
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    actual = collect_by_key(
        decontaminate(make_documents_df(spark, texts), benchmark_df), "doc_id", "text"
    )
    assert actual == {2: f"é {long_text} (\n) end", 3: long_text, 4: None}
    assert (
        collect_by_key(
            decontaminate(make_documents_df(spark, texts), benchmark_df.limit(0)),
            "doc_id",
            "text",
        )
        == texts
    )


@pytest.mark.parametrize("automaton_words", [1000, 20])
def test_span_removal_leaves_no_new_ngram_matches(spark, automaton_words):
    inner_text = make_random_text(5, 13)
    outer_words = BENCHMARK_TEXT.split()
    nested_text = " ".join(
        [
            make_random_text(3, 2000),
            *outer_words[:10],
            inner_text,
            *outer_words[10:],
            "end",
        ]
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (2, inner_text)], "item_id long, text string"
    )
    clean_df = decontaminate(
        make_documents_df(spark, {1: nested_text, 2: "clean"}),
        benchmark_df,
        automaton_words=automaton_words,
    )
    assert collect_by_key(clean_df, "doc_id", "text") == {
        1: f"{make_random_text(3, 2000)} \n end",
        2: "clean",
    }


def test_report_matches_reference_ngram_lookup(spark, sample_dir):
    def tokenize(text: str) -> tuple[bytes, ...]:
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        )

    ngram_index = defaultdict(set)
    for item in read_parquet_rows(sample_dir, "benchmark"):
        item_words = tokenize(item["text"])
        for start in range(max(1, len(item_words) - 12)):
            ngram_index[item_words[start : start + 13]].add(str(item["item_id"]))
    lengths, expected = set(map(len, ngram_index)), {}
    for row in read_parquet_rows(sample_dir, "documents"):
        words = tokenize(row["text"])
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_hit = len({position for span in spans for position in range(*span)})
        item_ids = ",".join(
            sorted(
                {
                    item_id
                    for start, end in spans
                    for item_id in ngram_index[words[start:end]]
                }
            )
        )
        is_contaminated = n_hit > 0 and 20 * n_hit >= len(words)
        expected[row["doc_id"]] = (
            len(words),
            n_hit,
            hashlib.sha256(item_ids.encode()).hexdigest(),
            is_contaminated,
        )
    assert any(is_contaminated for *_, is_contaminated in expected.values())
    report_df = benchmark_contamination(spark, sample_dir)
    assert (
        collect_by_key(
            report_df, "doc_id", "n_words", "n_hit", "items_sha256", "contaminated"
        )
        == expected
    )
