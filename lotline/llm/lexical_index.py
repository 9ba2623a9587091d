"""An inverted index over documents, stored as a table with one posting list per shard and term.

Each scan task splits its documents into shards and indexes them locally, so no text is shuffled and
posting lists stay short even for terms that occur in every document. Within a shard, documents are
numbered from 0 in id order, with NULL ids last.

Posting lists store only counts, and weights are computed at query time. Indexes of disjoint document sets can
therefore be unioned, giving exactly the same rankings as a single index of all those documents.
Documents can also be removed from an index without reading their texts.
"""

import secrets
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import (
    set_default_arrow_batch_size,
    split_batch,
    text_bytes,
    text_or_empty,
)
from lotline.llm.words import split_words
from lotline.operators.partitioning import rows_matching, skew_join
from lotline.sources.scratch import materialize

# Target text size per shard. Indexing a shard takes about ten times as much memory.
SHARD_BYTES = 16 << 20
# Sentinel term that cannot occur in a text. Its posting list stores the length, in terms, of every document in the shard.
ALL_DOCUMENTS_TERM = ""

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else ord(" ") for byte in range(256)
).lower()
_SHARD_KEY = ["segment", "shard"]
_INDEX_SCHEMA = "shard long, term string, n_docs long, n_times long, rows array<int>, counts array<int>, doc_ids array<long>"


def extract_terms(text_col: str = "text") -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z and keeping duplicates."""
    lowercased = F.translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)


def build_index(
    documents: DataFrame,
    queries: DataFrame | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build posting lists from the full texts; see `extract_terms`. Materialize the result before searching it.

    Each posting list has a `shard`, a `term`, the `rows` of the `n_docs` documents containing the term, and their
    `counts`, which sum to `n_times`. The `ALL_DOCUMENTS_TERM` list also has the shard's `doc_ids`. Each call
    generates a random `segment` id to distinguish its shards from those of other calls.

    If `queries` is given, only the terms in their `text` are indexed and searchable. Each row is a separate
    document, even with a NULL or duplicate `doc_id`. Empty and NULL texts have no terms. A text longer than
    `shard_bytes` closes its shard and must fit in one task's memory. Other columns are dropped.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    posting_lists = texts.mapInArrow(
        partial(_index_partition, shard_bytes), _INDEX_SCHEMA
    )
    posting_lists = posting_lists.withColumn(
        "segment", F.lit(secrets.randbits(63)).cast("long")
    )
    if queries is None:
        return posting_lists
    query_terms = queries.select(
        F.explode(F.array_append(extract_terms(), ALL_DOCUMENTS_TERM)).alias("term")
    ).distinct()
    return skew_join(
        posting_lists, materialize(query_terms), "term", "left_semi"
    ).select(*posting_lists.columns)


def remove_documents(index: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return a materialized index minus the documents whose `doc_id` is in `deletions`, ready to search or store.

    The counts used for weighting are updated too. To replace documents, remove them and append an index of their
    new texts. Only affected shards are rewritten, each by one task. An id removes every document with that id;
    unknown, duplicate and NULL ids are ignored.
    """
    shards = index.filter(F.col("term") == ALL_DOCUMENTS_TERM)
    indexed_docs = shards.select(
        *_SHARD_KEY, F.posexplode("doc_ids").alias("row", "doc_id")
    )
    deleted_docs = materialize(
        rows_matching(
            indexed_docs, deletions.select(F.col("doc_id").cast("long")), "doc_id"
        )
    )
    affected_shards = materialize(deleted_docs.select(*_SHARD_KEY).distinct())
    posting_lists = index.join(affected_shards, _SHARD_KEY, "left_semi")
    rewritten = (
        posting_lists.groupBy(*_SHARD_KEY)
        .cogroup(deleted_docs.groupBy(*_SHARD_KEY))
        .applyInArrow(_remove_shard_rows, posting_lists.schema)
    )
    return (
        index.join(affected_shards, _SHARD_KEY, "left_anti")
        .unionByName(materialize(rewritten))
        .select(*index.columns)
    )


def _remove_shard_rows(posting_lists: pa.Table, gone: pa.Table) -> pa.Table:
    """Remove the documents in `gone` from one shard, renumber the remaining rows and drop empty posting lists."""
    is_term = pc.not_equal(posting_lists["term"], ALL_DOCUMENTS_TERM).to_numpy()
    doc_ids = pc.list_flatten(posting_lists["doc_ids"]).combine_chunks()
    keep_mask = np.isin(np.arange(len(doc_ids)), gone["row"].to_numpy(), invert=True)
    rows, counts = (
        pc.list_flatten(posting_lists[name]).to_numpy() for name in ("rows", "counts")
    )
    list_indices = pc.list_parent_indices(
        posting_lists["rows"].combine_chunks()
    ).to_numpy()
    list_indices = list_indices[keep_mask[rows]]
    counts = counts[keep_mask[rows]]
    rows = rows[keep_mask[rows]]
    offsets = list_indices.searchsorted(np.arange(len(posting_lists) + 1))
    remaining_ids = pa.ListArray.from_arrays(
        [0, keep_mask.sum()], doc_ids.filter(keep_mask)
    )
    updated_columns = {
        "n_docs": np.bincount(list_indices[counts > 0], minlength=len(posting_lists)),
        "n_times": np.bincount(list_indices, counts, len(posting_lists)).astype(
            np.int64
        ),
        "rows": pa.ListArray.from_arrays(
            offsets, np.cumsum(keep_mask, dtype=np.int32)[rows] - 1
        ),
        "counts": pa.ListArray.from_arrays(offsets, counts),
        "doc_ids": remaining_ids.take(
            pa.array(np.zeros(len(posting_lists), int), mask=is_term)
        ),
    }
    return pa.table(
        {
            name: updated_columns.get(name, posting_lists[name])
            for name in posting_lists.column_names
        }
    ).filter(np.diff(offsets) > 0)


def _index_partition(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, documents in enumerate(
        _split_into_shards(batches, shard_bytes),
        start=TaskContext.get().partitionId() << 32,
    ):
        yield from _build_posting_lists(shard, documents.sort_by("doc_id"))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    chunks, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in split_batch(batch, shard_bytes)
    ):
        chunks.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield pa.Table.from_batches(chunks)


def _build_posting_lists(shard: int, documents: pa.Table) -> Iterator[pa.RecordBatch]:
    def build_batch(
        terms: pa.Array,
        offsets: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ):
        def sum_per_term(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[offsets])

        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (rows, counts)
        )
        columns = [
            np.full(len(terms), shard),
            terms,
            sum_per_term(counts > 0),
            sum_per_term(counts),
            *list_arrays,
            ids,
        ]
        return pa.record_batch(
            columns, ["shard", "term", "n_docs", "n_times", "rows", "counts", "doc_ids"]
        )

    words = split_words(
        pa.array(
            (
                text.as_py().translate(_NORMALIZATION_TABLE)
                for text in documents["text"]
            ),
            pa.binary(),
        )
    )
    n_rows = len(documents)
    doc_ids = pa.ListArray.from_arrays(
        [0, n_rows], documents["doc_id"].combine_chunks()
    )
    yield build_batch(
        pa.array([ALL_DOCUMENTS_TERM]),
        np.array([0, n_rows]),
        np.arange(n_rows),
        words.sizes,
        doc_ids,
    )

    postings, counts = np.unique(words.codes * n_rows + words.rows, return_counts=True)
    offsets = postings.searchsorted(np.arange(len(words.spellings) + 1) * n_rows)
    terms = pc.cast(words.spellings, pa.string(), safe=False)
    yield from split_batch(
        build_batch(
            terms,
            offsets,
            postings % n_rows,
            counts,
            pa.nulls(len(terms), doc_ids.type),
        )
    )
