"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotline.llm.frames import (
    join_as_struct,
    apply_batch_udf,
    text_bytes,
    text_hash,
    unique_column_name,
)
from lotline.llm.hamming import find_hamming_edges
from lotline.operators.components import with_components
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Maximum batch size that cannot overflow the 16-bit counters used to sum the hash bits.
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(shingle_words: int = SHINGLE_WORDS, text_col: str = "text") -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    The text is split on ASCII whitespace and A-Z are lowercased. Each window of `shingle_words` words,
    including duplicates, is joined with spaces and hashed with XXH64; a shorter text is a single shingle.
    A bit is set if it is set in more than half of the hashes. Returns 0 for NULL or a text without words.
    """
    return apply_batch_udf(
        partial(_compute_fingerprints, shingle_words), "long", text_bytes(text_col)
    )


def simhash_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `text_hash`, `fingerprint` and `component_id`.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest `doc_id` in the connected component. The edge search is exact. Texts
    without words are matched like any other. Duplicate rows are preserved. A row with a NULL `doc_id`
    still connects other rows, and its `component_id` is NULL if the component has no ids. Each text is
    loaded in full by a single task, regardless of its size.
    """
    return _assign_classes(documents, shingle_words, max_distance).drop("component")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `simhash_classes` cluster: the one with the smallest `doc_id`.

    A single row is kept even if several rows in a cluster have that id, or if all its ids are NULL.
    Unrelated texts that share a `doc_id` are all kept.
    """
    candidates = _assign_classes(documents, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    canonical = candidates.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash"), F.count("*").alias("n")
    )
    canonical = materialize(canonical.drop("component"))
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    match_col = unique_column_name(documents, "kept")
    result = join_as_struct(documents, canonical, join_keys, match_col, "inner")
    if not canonical.filter("n > 1").isEmpty():
        # Deduplicating takes another shuffle, so apply it only to the duplicated rows.
        is_duplicate = F.col(match_col).n > 1
        result = result.filter(~is_duplicate).union(
            result.filter(is_duplicate).dropDuplicates([match_col])
        )
    return result.drop(match_col)


def _assign_classes(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute `simhash_classes` plus `component`, which distinguishes clusters even if their ids are NULL or equal."""
    fingerprints = materialize(
        documents.select(
            "doc_id",
            text_hash().alias("text_hash"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    # Partial aggregation collapses duplicates before the shuffle, so each fingerprint is searched once.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = materialize(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    members = with_components(distinct, "fingerprint", edges)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    clusters = skew_join(members, component_ids, "component").drop("doc_id")
    return skew_join(fingerprints, clusters, "fingerprint").select(
        *fingerprints.columns, "component_id", "component"
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Iterator[int]:
    for text in texts:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        n_shingles = len(words) - width + 1
        bit_counts = np.zeros(64, np.int64)
        for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
            batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        yield int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
