import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotline.llm import tokens
from lotline.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    min_slack_patterns,
    pack_documents,
    place_pieces,
)
from lotline.llm.queries import WORD_VOCABULARY, packed_pieces
from lotline.llm.tokens import Vocabulary, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts

COUNTS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4)


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(COUNTS_STRATEGY, st.integers(0, 70))
def test_subset_sum_maximizes_total_within_capacity(counts, capacity):
    totals = (
        np.dot(list(counts), choice)
        for choice in product(*(range(count + 1) for count in counts.values()))
    )
    subset = solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in totals if total <= capacity)


@settings(deadline=None, database=None)
@given(COUNTS_STRATEGY, st.sampled_from([1, 10**12]))
def test_patterns_use_each_piece_exactly_once_at_any_scale(counts, scale_factor):
    counts, packed_counts = (
        Counter({length: count * scale_factor for length, count in counts.items()}),
        Counter(),
    )
    for pattern, n_sequences in min_slack_patterns(counts, 30):
        assert sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == counts


def test_min_slack_uses_fewer_sequences_than_greedy_packing():
    assert (
        sum(n_sequences for _, n_sequences in min_slack_patterns({4: 2, 3: 4}, 10)) == 2
    )


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, Vocabulary("byte_bpe_50k.json", end_id=50256)]
)
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    tokenizer_edge_cases = [
        "It's ~ a~b ~~ 12",
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "e ́ a b\x1cc  \u0085 ΟΔΟΣ İ",
        make_random_text(1, 900),
    ]
    texts = [*EDGE_CASE_TEXTS, *tokenizer_edge_cases]
    actual = collect_by_key(
        make_documents_df(spark, enumerate(texts)).withColumn(
            "ids", tokenize_into_pieces(vocabulary, 7)
        ),
        "doc_id",
        "ids",
    )
    assert [
        unpacked(b"".join(actual[i])) for i in range(len(texts))
    ] == reference_token_ids(vocabulary, texts)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 100)
    texts = [make_random_text(seed, 2000, vocabulary=1500) for seed in range(4)]
    encoder = tokens.Encoder(WORD_VOCABULARY, WORD_VOCABULARY.definition())
    actual = [encoder.encode(pa.array([text.encode()]))[0].as_py() for text in texts]
    assert list(map(unpacked, actual)) == reference_token_ids(WORD_VOCABULARY, texts)


def test_sequences_contain_all_pieces_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, make_random_text(1, 30_000)),
        *[(8, "twice over")] * 2,
        (None, "no id"),
        (9, "a " * 23),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        WORD_VOCABULARY,
        capacity=24,
    )
    actual = Counter()
    for sequence in collect_dicts(
        assemble_sequences(packed_df, pad_id=70_000, capacity=24)
    ):
        ids, n_tokens = unpacked(sequence["ids"]), sequence["n_tokens"]
        assert ids[n_tokens:] == [70_000] * (
            0 if n_tokens.bit_count() == 1 else 24 - n_tokens
        )
        actual.update(
            zip(
                sequence["doc_ids"],
                map(tuple, np.split(ids[:n_tokens], sequence["offsets"][1:])),
            )
        )
    tokenized_docs = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(WORD_VOCABULARY, [text for _, text in rows]),
    )
    assert actual == Counter(
        (doc_id, tuple(ids[i : i + 24]))
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 24)
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError):
        place_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            capacity=8,
        )


def test_packed_pieces_cover_all_tokens_with_bounded_padding(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents")
    token_ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(WORD_VOCABULARY, [row["text"] for row in rows]),
        )
    )
    sequence_lengths = defaultdict(int)
    covered_positions = defaultdict(list)
    for piece in sorted(
        collect_dicts(packed_pieces(spark, sample_dir)),
        key=lambda piece: piece["offset"],
    ):
        token_ids, positions = token_ids_by_doc[piece["doc_id"]], range(
            piece["start"], piece["start"] + piece["length"]
        )
        assert (piece["doc_tokens"], piece["ids_crc32"]) == (
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")[positions]),
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        covered_positions[piece["doc_id"]] += positions
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(token_ids)))
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 2048 + 2
