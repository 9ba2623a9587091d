import json
from itertools import pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotline.llm import token_counts
from lotline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, token_totals
from lotline.llm.token_counts import (
    STRETCH_BYTES,
    TokenCounter,
    WordCounter,
    count_tokens,
    count_bpe_tokens,
)
from lotline.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

# Characters and substrings that get special handling during pre-tokenization.
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 'sStmd1٣½é漢!😀́\0",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(
    scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY], ids=["bytes", "words"]
)
def vocabulary(request) -> Vocabulary:
    return request.param


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter | WordCounter:
    return (WordCounter if vocabulary.by_word else TokenCounter)(
        vocabulary.definition()
    )


@pytest.fixture(scope="module")
def library_count(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("ab", max_size=20),
    st.lists(st.tuples(*[st.text("ab", min_size=1, max_size=2)] * 2), unique=True),
)
def test_heap_based_bpe_matches_naive_lowest_rank_merging(piece, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(piece)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert count_bpe_tokens(piece, ranks) == len(symbols)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count([text.encode() for text in texts]) == list(
        map(library_count, texts)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=3
    ),
    st.integers(1, 12),
)
def test_counts_are_independent_of_chunk_boundaries(
    counter, library_count, texts, chunk_bytes
):
    with patch.object(token_counts, "STRETCH_BYTES", chunk_bytes):
        assert counter.count([text.encode() for text in texts]) == list(
            map(library_count, texts)
        )


def test_counts_text_spanning_multiple_chunks(counter, library_count):
    sentence = " It's 漢字, we'll\n\n say."
    n_repeats = 3 * STRETCH_BYTES // len(sentence)
    expected = [1, n_repeats * library_count(sentence), 0]
    assert counter.count([b"a", sentence.encode() * n_repeats, b""]) == expected


def test_counts_text_from_all_unicode_planes_with_small_cache(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 100)
    characters = [
        chr(code_point)
        for code_point in range(1, 0x110000, 97)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"a{char}'s {char}1" for char in characters[start::20])
        for start in range(20)
    ]
    assert [counter.count([text.encode()])[0] for text in texts] == list(
        map(library_count, texts)
    )


def test_count_tokens_handles_edge_case_rows_without_shuffle(
    spark, vocabulary, library_count
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a" * 200_000,
                " " * 50_000,
                make_random_text(1, 300_000),
            ]
        ),
        (4, "x"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    actual = collect_dicts(counts_df)
    assert len(actual) == len(rows) and "Exchange" not in get_physical_plan(counts_df)
    assert_conflicting_columns_preserved(actual)
    assert [row["n_tokens"] for row in actual] == [
        library_count(row["text"]) for row in actual
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(WORD_VOCABULARY.definition())
    dropout_config = json.loads(WORD_VOCABULARY.definition())
    dropout_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="further options"):
        WordCounter(json.dumps(dropout_config))


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY], ids=["bytes"], indirect=True)
def test_token_totals_match_reference_tokenizer(spark, sample_dir, library_count):
    reference_counts = [
        (row["doc_id"], row["text"], library_count(row["text"]))
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, len(text.encode()), n_tokens, n_tokens > 512)
        for doc_id, text, n_tokens in reference_counts
    )
    assert collect_sorted_tuples(token_totals(spark, sample_dir)) == expected
