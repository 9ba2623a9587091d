"""Language identification, including the proportion of each language in multilingual documents."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.frames import (
    apply_batch_udf,
    set_default_arrow_batch_size,
    split_batch,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from lotline.llm.mixtures import infer_mixtures
from lotline.llm.ngrams import BUCKET_BITS, ORDERS, hash_ngrams
from lotline.llm.workers import cache_per_worker

UNDETERMINED = "und"
# Maximum model size in float32 values. Above 64 languages, the hash bucket count is reduced to fit.
MODEL_CELLS = 1 << 24
# Segment length in letters and word boundaries. The language can change between segments.
SEGMENT_CHARS = 32
LANGUAGE_PENALTY = 6.0
MIN_SCORE = 0.5
# Interpolation weight of the background n-gram distribution across all languages.
SMOOTHING = 0.01

# Maximum scoring batch size, measured as text bytes times the number of languages.
_SCORING_BATCH_SIZE = 1 << 25
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-likelihoods per language, relative to the cross-language average. Languages are sorted."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full `text` of rows with a non-NULL `lang`. Rows are not deduplicated.

    Counts are pre-aggregated in each task before the shuffle. Any number of languages is supported; see `MODEL_CELLS`.
    Languages whose texts contain no letters are excluded from the model.
    """
    set_default_arrow_batch_size(labelled.sparkSession)
    labelled = labelled.filter("lang IS NOT NULL").select("lang", text_bytes())
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    n_buckets = min(1 << BUCKET_BITS, ceil(MODEL_CELLS / max(len(languages), 1)))
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, languages, n_buckets), "cell int, n long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    frequencies = np.zeros((len(languages), n_buckets), np.float32)
    for batch in totals.to_batches():
        frequencies.flat[batch["cell"].to_numpy()] = batch["n"].to_numpy()

    trained_indices = np.flatnonzero(frequencies.any(axis=1))
    frequencies = frequencies[trained_indices]
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    frequencies[:, ~frequencies.any(axis=0)] = 1
    frequencies /= frequencies.sum(axis=0) / max(len(trained_indices), 1)
    return LanguageModel(
        tuple(languages[i] for i in trained_indices),
        np.log((1 - SMOOTHING) * frequencies + SMOOTHING),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `mixture` columns based only on each row's full `text`, without a shuffle.

    `mixture` lists the selected languages with their `share` of the text, sorted by descending share and then
    alphabetically. A higher `penalty` selects fewer languages. `lang_pred` is the top language. `score` is its
    share times the probability that the selected languages fit better than the others, which is low for very
    short texts and unknown scripts. The result is `und`, 0 and an empty mixture if the text is NULL or has no
    letters, or if the model has no languages. Rows are scored independently. Each text must fit in one task's
    memory, plus about one byte per character per language.
    """
    return with_struct_fields(
        documents, _prediction_column(documents.sparkSession, model, penalty)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows written in `languages`, unchanged. Defaults to all languages in the model.

    `min_score` applies to the combined score of those languages, so a document may be any mixture of them.
    """
    temp_col = unique_column_name(documents, "prediction")
    prediction = F.col(temp_col)
    target_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    components = F.filter(
        prediction.mixture, lambda component: component.lang.isin(target_languages)
    )
    share = F.aggregate(
        components, F.lit(0.0), lambda acc, component: acc + component.share
    )
    predicted = documents.withColumn(
        temp_col, _prediction_column(documents.sparkSession, model, LANGUAGE_PENALTY)
    )
    return predicted.filter(
        (share > 0)
        & (prediction.score * share >= min_score * F.get(prediction.mixture, 0).share)
    ).drop(temp_col)


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    get_model = cache_per_worker(spark, model)
    max_bytes = _SCORING_BATCH_SIZE // max(len(model.languages), 1)

    def predict(texts: list[bytes]) -> Iterator[tuple]:
        for batch in split_batch(pa.array(texts, pa.binary()), max_bytes):
            yield from _predict(get_model(), penalty, batch.to_pylist())

    return apply_batch_udf(predict, _PREDICTION_SCHEMA, text_bytes())


def _count_ngrams(
    languages: list[str], n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    for batch in batches:
        labels = batch[0].dictionary_encode()
        for code, language in enumerate(labels.dictionary.to_pylist()):
            for texts in split_batch(
                batch[1].filter(labels.indices.to_numpy() == code)
            ):
                for ngrams in hash_ngrams(texts.to_pylist()):
                    for buckets in ngrams.buckets:
                        np.add.at(counts[language], buckets % n_buckets, 1)
    for language, bucket_counts in counts.items():
        cells = bisect_left(languages, language) * n_buckets + np.flatnonzero(
            bucket_counts
        )
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "n": bucket_counts[bucket_counts > 0]}
        )


def _predict(model: LanguageModel, penalty: float, texts: list[bytes]) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    segments = list(_score_segments(model, texts)) if model.languages else []
    if not segments:
        return predictions
    rows, n_segments = np.unique(
        np.concatenate([rows for rows, _ in segments]), return_counts=True
    )
    scores = np.hstack([scores for _, scores in segments])
    shares = infer_mixtures(scores, n_segments, penalty)

    doc_scores = np.add.reduceat(
        scores, np.cumsum(n_segments) - n_segments, axis=1, dtype=np.float64
    )
    odds = np.exp(doc_scores - doc_scores.max(axis=0))
    confidences = (odds * (shares > 0)).sum(axis=0) / odds.sum(axis=0)
    for row, doc_shares, confidence in zip(
        rows.tolist(), shares.T.tolist(), confidences.tolist()
    ):
        mixture = sorted(
            (pair for pair in zip(model.languages, doc_shares) if pair[1]),
            key=lambda pair: -pair[1],
        )
        predictions[row] = (
            mixture[0][0],
            round(mixture[0][1] * confidence, 6),
            mixture,
        )
    return predictions


def _score_segments(
    model: LanguageModel, texts: list[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each segment's source text index and its log-likelihood under each language.

    A short trailing segment is merged into the previous one. Scores are normalized because overlapping
    n-grams count each character several times.
    """
    for ngrams in hash_ngrams(texts):
        n_segments = np.maximum(
            (ngrams.sizes + SEGMENT_CHARS // 2) // SEGMENT_CHARS, ngrams.sizes > 0
        )
        if not n_segments.any():
            continue
        chunk_starts = np.cumsum(ngrams.sizes) - ngrams.sizes
        segment_indices = np.arange(n_segments.sum()) - np.repeat(
            np.cumsum(n_segments) - n_segments, n_segments
        )
        segment_starts = (
            np.repeat(chunk_starts, n_segments) + segment_indices * SEGMENT_CHARS
        )
        scores = [
            sum(
                np.add.reduceat(
                    log_likelihoods.take(buckets, mode="wrap"), segment_starts
                )
                for buckets in ngrams.buckets
            )
            for log_likelihoods in model.log_likelihoods
        ]
        yield np.repeat(ngrams.rows, n_segments), np.array(scores) / sum(ORDERS)
