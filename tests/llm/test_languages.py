import random
import re
import zlib
from functools import reduce
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.llm import ngrams
from lotline.llm.frames import read_corpus_table
from lotline.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from lotline.llm.mixtures import infer_mixtures
from lotline.llm.queries import is_held_out, language_predictions
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts, collect_sorted_tuples


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(
        read_corpus_table(spark, sample_dir, "documents").filter(~is_held_out())
    )


@pytest.fixture(scope="module")
def unseen(sample_dir) -> dict[str, str]:
    """Return the longest line in the held-out documents for each language."""
    rows = (
        row
        for row in read_parquet_rows(sample_dir, "documents")
        if held_out(row["doc_id"])
    )
    lines = ((row["lang"], line) for row in rows for line in row["text"].split("\n"))
    return dict(sorted(lines, key=lambda pair: len(pair[1])))


def test_recovers_mixture_shares_and_ignores_outlier_segment():
    labels = np.array([*[0] * 70, *[2] * 30, *[1] * 99, 2])
    shares = infer_mixtures(
        np.where(np.arange(3)[:, None] == labels, 0.0, -50.0),
        np.array([100, 100]),
        penalty=6,
    )
    assert shares.T == pytest.approx(np.array([[0.7, 0, 0.3], [0, 1, 0]]), abs=0.005)
    assert np.count_nonzero(shares) == 3


def test_strong_evidence_outweighs_more_segments_with_weak_evidence():
    log_likelihoods = np.array([[0.0, -2, -2], [-8, 0, 0]])
    assert infer_mixtures(log_likelihoods, np.array([3]), penalty=6).T.tolist() == [
        [1, 0]
    ]


@pytest.mark.parametrize("seed", range(10))
def test_selected_languages_match_exhaustive_subset_search(seed):
    def fit_penalised_mixture(subset: tuple[int, ...]) -> tuple[float, list[float]]:
        shares = np.isin(range(4), subset) / len(subset)
        for _ in range(500):
            shares = (shares[:, None] * likelihoods / (shares @ likelihoods)).mean(
                axis=1
            )
        return (
            np.log(shares @ likelihoods).sum() - len(subset) * (6 + np.log(60) / 2),
            shares.tolist(),
        )

    rng = np.random.default_rng(seed)
    labels = rng.choice(4, 60, p=rng.dirichlet([0.4] * 4))
    log_likelihoods = np.where(
        np.arange(4)[:, None] == labels, 0, -rng.uniform(3, 8, (4, 60))
    )
    likelihoods = np.exp(log_likelihoods)
    _, expected = max(
        fit_penalised_mixture(subset)
        for size in range(1, 5)
        for subset in combinations(range(4), size)
    )
    assert infer_mixtures(log_likelihoods, np.array([60]), penalty=6)[
        :, 0
    ] == pytest.approx(expected, abs=0.005)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aBé 1", max_size=15), min_size=1, max_size=4),
    st.sampled_from([1, 2, 5, 1000]),
)
def test_ngram_hashes_are_independent_of_chunk_boundaries(texts, chunk_chars):
    def hash_to_bucket(ngram: str, order: int) -> int:
        return (
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 14
            ^ order
        )

    with patch.object(ngrams, "STRETCH_CHARS", chunk_chars):
        batches = list(ngrams.hash_ngrams([text.encode() for text in texts]))
    normalized = [
        "".join(f"{word}\0" for word in re.findall("[abé]+", text.lower()))
        for text in texts
    ]
    for i, order in enumerate(ngrams.ORDERS):
        actual = [
            pair
            for batch in batches
            for pair in zip(
                np.repeat(batch.rows, batch.sizes), batch.buckets[i], strict=True
            )
        ]
        prefixes = (
            (row, text[: end + 1])
            for row, text in enumerate(normalized)
            for end in range(len(text))
        )
        assert actual == [
            (row, hash_to_bucket(prefix[-order:], order)) for row, prefix in prefixes
        ]


def test_model_scales_to_hundreds_of_languages_and_breaks_ties_alphabetically(spark):
    def make_synthetic_text(lang_id: int, seed: int) -> str:
        letters = random.Random(lang_id).sample("abcdefghijklmnopqrstuvwxyzäöüéèçñß", 8)
        return "".join(random.Random(seed).choices([*letters, " "], k=1500))

    rows = [
        (f"l{lang_id:03d}", make_synthetic_text(lang_id, 1)) for lang_id in range(300)
    ] + [("twin", make_synthetic_text(7, 1))]
    model = train_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )
    assert len(model.languages) == 301 and model.log_likelihoods.nbytes < 68e6
    predictions_df = identify_languages(
        make_documents_df(
            spark,
            {lang_id: make_synthetic_text(lang_id, 2) for lang_id in range(0, 300, 7)},
        ),
        model,
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (lang_id, f"l{lang_id:03d}") for lang_id in range(0, 300, 7)
    ]


def test_filter_keeps_even_mixture_of_allowed_languages(spark, model, unseen):
    mixed_df = make_documents_df(
        spark,
        {
            1: " ".join(
                (unseen[language] * 20)[:2000] for language in ("de", "fr", "es")
            )
        },
    )
    assert [
        filter_by_language(mixed_df, model, allowed).count()
        for allowed in (None, ["de", "fr"], ["de"])
    ] == [1, 1, 0]


def test_estimates_shares_for_multilingual_and_very_long_documents(
    spark, model, unseen
):
    def make_text(language: str, n_chars: int) -> str:
        return (f"{unseen[language]} " * (n_chars // 100))[:n_chars] + " "

    texts = {
        1: make_text("fr", 3000) + make_text("de", 7000),
        2: make_text("es", 5000) + make_text("en", 3000) + make_text("fr", 2000),
        3: make_text("en", 4000),
        4: make_text("en", 6000) * 100 + make_text("es", 9000) * 100,
    }
    mixtures = collect_by_key(
        identify_languages(make_documents_df(spark, texts), model), "doc_id", "mixture"
    )
    expected = [
        {"de": 0.7, "fr": 0.3},
        {"es": 0.5, "en": 0.3, "fr": 0.2},
        {"en": 1},
        {"es": 0.6, "en": 0.4},
    ]
    for doc_id, shares in zip(texts, expected):
        assert [component["lang"] for component in mixtures[doc_id]] == list(shares)
        assert [component["share"] for component in mixtures[doc_id]] == pytest.approx(
            list(shares.values()), abs=0.08
        )


def test_handles_edge_case_rows(spark, model, unseen):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "漢字"),
        (5, unseen["de"]),
        (5, unseen["de"]),
        (None, unseen["fr"]),
    ]
    edge_case_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "score", F.lit("replaced")
    )
    actual = collect_dicts(identify_languages(edge_case_df, model))
    assert_conflicting_columns_preserved(actual)
    assert [
        (row["lang_pred"], row["score"]) for row in actual if row["doc_id"] in (1, 2, 3)
    ] == [("und", 0)] * 3
    assert [
        (row["lang_pred"] != "und", row["score"] < 0.3)
        for row in actual
        if row["doc_id"] == 4
    ] == [(True, True)]
    assert collect_sorted_tuples(
        filter_by_language(edge_case_df, model), "doc_id", "score"
    ) == [(None, "replaced"), *[(5, "replaced")] * 2]
    assert collect_sorted_tuples(
        filter_by_language(edge_case_df, model, ["fr"]), "doc_id"
    ) == [(None,)]


def test_training_without_labels_or_letters_yields_empty_model(spark):
    training_df = spark.createDataFrame(
        [(None, "words"), ("xx", "123"), ("yy", None)], "lang string, text string"
    )
    model = train_language_model(training_df)
    assert model.languages == ()
    assert (
        collect_sorted_tuples(identify_languages(training_df, model), "lang_pred")
        == [("und",)] * 3
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_key(
        language_predictions(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: held_out(doc_id) for doc_id in labels
    }
    assert all(0 <= score <= 1 for *_, score in predictions.values())
    assert (
        np.mean(
            [
                predictions[doc_id][1] == label
                for doc_id, label in labels.items()
                if held_out(doc_id)
            ]
        )
        >= 0.97
    )
