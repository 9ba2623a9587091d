"""Detection and collapsing of consecutively repeated passages, as found in looping model output and spam."""

from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import (
    apply_batch_udf,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)
from lotline.llm.lyndon import find_periodic_runs
from lotline.llm.words import Words, split_words

MIN_RUN_WORDS = 24
MIN_REPEATS = 3
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RESULT_SCHEMA = "struct<n_words: long, runs: array<struct<start: long, period: long, length: long>>, collapsed_text: binary>"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def find_runs(
    documents: DataFrame, min_words: int = MIN_RUN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed_text`, computed over the full `text`. Does not require a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a span of words whose smallest `period`
    does not extend to either adjacent word. Its `length` is at least `min_words` and at least `min_repeats`
    periods. Runs may overlap or nest, and are sorted by `start` (0-based) and then by period.

    `collapsed_text` omits every word of a run after its first period, along with the preceding whitespace.
    Texts without runs, including empty and NULL texts, are unchanged. Rows are processed independently, so
    duplicate rows get identical results. Each text is loaded in full by a single task, using up to 500 bytes
    per word.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"a run has to repeat at least {MIN_REPEATS} times")
    with_runs = with_struct_fields(
        documents,
        apply_batch_udf(
            partial(_find_runs_in_batch, min_words, min_repeats),
            _RESULT_SCHEMA,
            text_bytes(),
        ),
    )
    return with_runs.withColumn(
        "collapsed_text", F.coalesce(F.col("collapsed_text").cast("string"), "text")
    )


def summarize_runs(with_runs: DataFrame) -> DataFrame:
    """Summarize each `find_runs` row: `n_runs`, the run with the most periods, and hashes of runs and retained words.

    Ties go to the first run. The four columns describing that run are NULL if the row has no runs.
    """
    best_run_sql = """aggregate(runs, get(runs, 0),
        (best, run) -> IF(run.length * best.period > best.length * run.period, run, best))"""
    serialized_runs = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    retained_words = F.regexp_extract_all(
        text_or_empty("collapsed_text"), F.lit(WORD_PATTERN), 0
    )
    return with_runs.withColumn("best", F.expr(best_run_sql)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(retained_words, " "), 256).alias("collapsed_sha256"),
    )


def _find_runs_in_batch(
    min_words: int, min_repeats: int, texts: list[bytes]
) -> Iterator[tuple]:
    words = split_words(pa.array(texts, pa.binary()))
    row_offsets = (np.cumsum(words.sizes) - words.sizes).tolist()
    runs_by_row = [[] for _ in texts]
    for span_start, span_end in _find_candidate_spans(words, min_words, min_repeats):
        row = words.rows[span_start]
        runs = find_periodic_runs(
            array("q", words.codes[span_start:span_end].tobytes()),
            min_words,
            min_repeats,
        )
        runs_by_row[row] += [
            (span_start - row_offsets[row] + start, period, length)
            for start, period, length in runs
        ]
    for text, n_words, runs in zip(texts, words.sizes.tolist(), runs_by_row):
        yield n_words, runs, _collapse_runs(text, runs) if runs else None


def _find_candidate_spans(
    words: Words, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) word spans that may contain a run, each to be suffix-sorted separately.

    Every word in a run occurs at least `min_repeats` times, so a word that is less frequent in its text
    acts as a run boundary, just like the end of the text.
    """
    row_word_keys = words.rows * len(words.spellings) + words.codes
    _, inverse, counts = np.unique(
        row_word_keys, return_inverse=True, return_counts=True
    )
    labels = np.where(counts[inverse] >= min_repeats, words.rows, -1)
    boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
    starts, ends = boundaries[:-1], boundaries[1:]
    is_candidate = (labels[starts] >= 0) & (ends - starts >= min_words)
    return zip(starts[is_candidate].tolist(), ends[is_candidate].tolist())


def _collapse_runs(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    is_space = _IS_SPACE[np.frombuffer(text + b" ", np.uint8)]
    word_ends = 1 + np.flatnonzero(~is_space[:-1] & is_space[1:])
    drop_spans = sorted(
        (word_ends[start + period - 1], word_ends[start + length - 1])
        for start, period, length in runs
    )
    retained_parts, position = [], 0
    for span_start, span_end in drop_spans:
        retained_parts.append(text[position:span_start])
        position = max(position, span_end)
    return b"".join([*retained_parts, text[position:]])
