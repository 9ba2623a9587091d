"""Detect and remove evaluation benchmark contamination in training data."""

import re
import string
from collections.abc import Iterable, Iterator
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.automaton import SuffixAutomaton
from lotline.llm.frames import (
    join_as_struct,
    apply_batch_udf,
    text_bytes,
    text_hash,
    unique_column_name,
    with_struct_fields,
)
from lotline.llm.workers import cache_per_worker
from lotline.operators.partitioning import union_all
from lotline.sources.scratch import materialize

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
# An automaton of this many words uses about 150 MB per Python worker, and 500 MB while building.
MAX_AUTOMATON_WORDS = 2_000_000

# Bytes treated as word characters: ASCII letters and digits, and all non-ASCII bytes.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_WORD_PATTERN = re.compile(b"[%s]+" % _WORD_BYTES)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_OVERLAP_SCHEMA = """struct<
    n_words: long, n_hit: long, longest_match: long, item_ids: array<string>,
    spans: array<struct<start: long, end: long>>, clean_text: binary
>"""


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the entire item if it is shorter. A document word is
    a *hit* if it falls within an occurrence of a window. The added columns are:

    - `n_words`, `n_hit`, and the `spans` of hit words (zero-based, end-exclusive);
    - `item_ids`: the items with a window in the document, sorted lexicographically;
    - `longest_match`: the length in words of the longest common substring that ends in a window;
    - `clean_text`: the text with a newline replacing each span and any new window match this creates;
    - `contaminated`: true if there are hits and they make up at least `max_hit_percent` of the words.

    NULL text has no words, in both documents and items, and a NULL `item_id` is reported as an empty string.
    Duplicate items count once, and duplicate documents get the same result. Each text must fit in one task.

    Benchmarks of up to `automaton_words` total words need one pass over the documents and no shuffle. Larger
    ones are processed in batches of that size, one pass per batch, and produce the same hits.
    """
    df, overlap_col, _ = _with_overlap(
        documents, benchmark, window_words, automaton_words
    )
    overlap = F.col(overlap_col)
    result = overlap.withField("clean_text", _clean_text(overlap))
    return with_struct_fields(
        df, result.withField("contaminated", _is_contaminated(overlap, max_hit_percent))
    ).drop(overlap_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Drop contaminated documents and remove matching spans from the rest; see `benchmark_overlap`.

    The columns are unchanged, as is any text without hits. If removing a span creates a new window match,
    that match is removed too, so no window of any item remains.
    """
    df, overlap_col, n_batches = _with_overlap(
        documents, benchmark, window_words, automaton_words
    )
    overlap = F.col(overlap_col)
    retained_df = df.filter(~_is_contaminated(overlap, max_hit_percent)).withColumn(
        "text", _clean_text(overlap)
    )
    if n_batches == 1:
        return retained_df.drop(overlap_col)
    # Modified texts have only been rechecked against the last batch, so run them through all batches again.
    retained_df = materialize(retained_df.withColumn(overlap_col, overlap.n_hit > 0))
    unchanged_df = retained_df.filter(~overlap).drop(overlap_col)
    modified_df = retained_df.filter(overlap).drop(overlap_col)
    return (
        unchanged_df
        if modified_df.isEmpty()
        else unchanged_df.union(
            decontaminate(modified_df, benchmark, window_words, inf, automaton_words)
        )
    )


def _is_contaminated(overlap: Column, max_hit_percent: float) -> Column:
    return (overlap.n_hit > 0) & (
        100 * overlap.n_hit >= max_hit_percent * overlap.n_words
    )


def _clean_text(overlap: Column) -> Column:
    return F.coalesce(overlap.clean_text.cast("string"), F.col("text"))


def _with_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int, automaton_words: int
) -> tuple[DataFrame, str, int]:
    """Add an overlap struct; also return its column name and the batch count. The last pass merges earlier results."""

    def compute_overlap(
        items: list[tuple[str, bytes]], prior_overlaps: Column
    ) -> Column:
        automaton = SuffixAutomaton(
            ((item_id, _tokenize(text)) for item_id, text in items), window_words
        )
        get_automaton = cache_per_worker(documents.sparkSession, automaton)
        return apply_batch_udf(
            lambda *columns: _find_overlaps(get_automaton(), *columns),
            _OVERLAP_SCHEMA,
            text_bytes(),
            prior_overlaps,
        )

    overlap_col = unique_column_name(documents, "overlap")
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    prior_overlaps = F.lit(None).cast(f"array<{_OVERLAP_SCHEMA}>")
    batches = _batch_benchmark_items(benchmark, automaton_words)
    items, batch_results = next(batches), []
    for next_batch in batches:
        overlaps = documents.select(
            "doc_id",
            text_hash().alias("text_hash"),
            compute_overlap(items, prior_overlaps).alias("found"),
        )
        hits = overlaps.filter("found.n_hit > 0").withColumn(
            "found", F.col("found").dropFields("clean_text")
        )
        batch_results.append(materialize(hits.distinct()))
        items = next_batch
    if batch_results:
        merged = (
            union_all(batch_results)
            .groupBy(*join_keys)
            .agg(F.collect_list("found").alias("found"))
        )
        documents, prior_overlaps = (
            join_as_struct(documents, materialize(merged), join_keys, overlap_col),
            F.col(overlap_col)["found"],
        )
    return (
        documents.withColumn(overlap_col, compute_overlap(items, prior_overlaps)),
        overlap_col,
        len(batch_results) + 1,
    )


def _batch_benchmark_items(
    benchmark: DataFrame, max_words: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield at least one batch of items. A batch exceeds `max_words` only if it holds a single item."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), text_bytes()
    )
    batch, n_words = [], 0
    for item_id, text in items.toLocalIterator():
        item_size = max(len(_tokenize(text)), 1)
        if batch and n_words + item_size > max_words:
            yield batch
            batch, n_words = [], 0
        batch.append((item_id, bytes(text)))
        n_words += item_size
    yield batch


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_overlaps(
    automaton: SuffixAutomaton,
    texts: list[bytes],
    prior_overlaps: list[list[dict] | None],
) -> Iterator[tuple]:
    for text, doc_overlaps in zip(texts, prior_overlaps):
        words = _tokenize(text)
        spans, item_ids, longest_match = set(), set(), 0
        for end, length, match_length, item_id in automaton.windows_in(words):
            spans.add((end - length, end))
            item_ids.add(item_id)
            longest_match = max(longest_match, match_length)
        for overlap in doc_overlaps or ():
            spans.update((span["start"], span["end"]) for span in overlap["spans"])
            item_ids.update(overlap["item_ids"])
            longest_match = max(longest_match, overlap["longest_match"])
        spans = _merged(spans)
        n_hit = sum(end - start for start, end in spans)
        yield len(words), n_hit, longest_match, sorted(item_ids), spans, (
            _decontaminate_text(automaton, text, spans) if spans else None
        )


def _decontaminate_text(
    automaton: SuffixAutomaton, text: bytes, spans: list[tuple[int, int]]
) -> bytes:
    while spans:
        text = _remove_spans(text, spans)
        spans = _merged(
            (end - length, end)
            for end, length, _, _ in automaton.windows_in(_tokenize(text))
        )
    return text


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    boundaries = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (word_offsets[start][0], word_offsets[end - 1][1])
        ),
        len(text),
    ]
    return b"\n".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
