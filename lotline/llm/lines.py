"""Line-level deduplication across documents, to remove boilerplate such as menus and footers.

Only line hashes are sorted. The result is a compressed bitmap per document that marks the lines to
keep. Bitmaps can be stored separately from the text and applied later.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lotline.llm.frames import (
    join_as_struct,
    apply_batch_udf,
    text_bytes,
    text_hash,
    unique_column_name,
    text_or_empty,
)
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

MIN_KEY_CHARS = 10
MIN_RETAINED_FRACTION = 0.2
MIN_RETAINED_WORDS = 5


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_KEY_CHARS, with_counts: bool = False
) -> DataFrame:
    """Drop lines of `text` that also occur in a document with a smaller `doc_id`; see `build_keep_bitmaps`.

    Rows are never removed, even if all their lines are dropped. `with_counts` adds `n_lines` (the
    original line count) and `n_dropped`.
    """
    return apply_bitmaps(
        documents, materialize(build_keep_bitmaps(documents, min_chars)), with_counts
    )


def dedup_lines_and_filter_documents(
    documents: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_fraction: float = MIN_RETAINED_FRACTION,
    min_words: int = MIN_RETAINED_WORDS,
) -> DataFrame:
    """Apply `dedup_lines`, then filter out modified documents with too little text remaining.

    A row that loses lines is removed if it retains less than `min_fraction` of its bytes or fewer than
    `min_words` words. Such a document is a duplicate or near-duplicate of earlier ones, which downstream
    deduplication could not detect from the remaining text.
    """
    size_col = unique_column_name(documents, "size")
    deduped = dedup_lines(
        documents.withColumn(size_col, F.octet_length(text_or_empty())), min_chars
    )
    retained_bytes = F.octet_length(text_or_empty())
    has_min_words = F.col("text").rlike(rf"^(?:\s*+\S++){{{min_words:d}}}")
    return deduped.filter(
        (retained_bytes == F.col(size_col))
        | ((retained_bytes >= min_fraction * F.col(size_col)) & has_min_words)
    ).drop(size_col)


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines` and the `keep` bitmap for each document with lines to drop.

    Texts are split on line feeds, and an empty or NULL text counts as one empty line. A line's key is the
    line with ASCII whitespace trimmed and A-Z lowercased. Lines with a key of at least `min_chars` code
    points are dropped, except in the smallest `doc_id` containing that key, which keeps every occurrence.

    `keep` is run-length encoded as alternating counts of kept and dropped lines, starting with kept.

    Rows that share a `doc_id` count as one document, with their texts distinguished by `text_hash`. Rows
    with a NULL `doc_id` are ignored: they neither lose lines nor affect other rows. Each text is loaded
    in full by a single task, regardless of its length.
    """
    result_schema = (
        "struct<n_lines: int, lines: array<struct<key: binary, position: int>>>"
    )
    line_hashes = apply_batch_udf(
        partial(_hash_lines, min_chars), result_schema, text_bytes()
    )
    hashed = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        line_hashes.alias("found"),
    )
    # Materialize so that sampling for range partitioning does not read and hash every text a second time.
    lines = materialize(
        hashed.select("doc_id", "text_hash", "found.n_lines", F.inline("found.lines"))
    )

    duplicates_by_doc = _find_duplicate_lines(lines).groupBy(
        "doc_id", "text_hash", "n_lines"
    )
    positions = duplicates_by_doc.agg(F.collect_set("position").alias("dropped"))
    return positions.withColumn(
        "keep", _run_lengths(F.col("dropped"), F.col("n_lines"))
    ).drop("dropped")


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Filter the lines of `text` using stored bitmaps. See `dedup_lines` for `with_counts`.

    A text with no matching bitmap, such as one modified after the bitmaps were built, is left unchanged,
    even if it is NULL.
    """
    bitmap_col = unique_column_name(documents, "bitmap")
    joined = join_as_struct(
        documents,
        bitmaps,
        {"doc_id": F.col("doc_id"), "text_hash": text_hash()},
        bitmap_col,
    )
    runs = F.col(bitmap_col)["keep"]
    lines = F.split(text_or_empty(), "\n")
    keep_mask = F.flatten(
        F.transform(runs, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    filtered_text = F.array_join(
        F.zip_with(lines, keep_mask, lambda line, is_kept: F.when(is_kept, line)), "\n"
    )
    output_columns = {
        "text": F.when(runs.isNull(), F.col("text")).otherwise(filtered_text)
    }
    if with_counts:
        n_dropped = F.aggregate(
            F.filter(runs, lambda _, i: i % 2 == 1), F.lit(0), lambda acc, n: acc + n
        )
        output_columns["n_lines"] = F.coalesce(
            F.col(bitmap_col)["n_lines"], F.size(lines)
        ).cast("long")
        output_columns["n_dropped"] = F.coalesce(n_dropped, F.lit(0)).cast("long")
    return joined.withColumns(output_columns).drop(bitmap_col)


def _hash_lines(min_chars: int, texts: list[bytes]) -> Iterator[tuple]:
    """Yield each text's line count and the (hash, position) of each key with at least `min_chars` code points.

    On bytes, `strip` and `lower` only affect ASCII. A code point takes at most four bytes, so long keys
    pass the length check without decoding.
    """
    for text in texts:
        keys = [line.strip() for line in text.lower().split(b"\n")]
        yield len(keys), [
            (xxh3_128_digest(key), position)
            for position, key in enumerate(keys)
            if len(key) >= 4 * min_chars
            or len(key.decode(errors="replace")) >= min_chars
        ]


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose key also occurs in a document with a smaller `doc_id`.

    Range partitioning on document and position as well as key spreads a hot key across many tasks. As a
    result, a task cannot tell whether its first key started in an earlier partition. Each task emits the
    rows of the smallest `doc_id` for its first and last key, and these few rows are resolved in a second pass.
    """
    sort_cols = ("key", "doc_id", "position")
    partitioned = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    scanned = materialize(partitioned.mapInArrow(_scan_range_partition, lines.schema))
    boundary_lines = scanned.filter("key IS NOT NULL")
    min_doc_ids = boundary_lines.groupBy("key").agg(F.min("doc_id").alias("owner"))
    boundary_duplicates = (
        skew_join(boundary_lines, min_doc_ids, "key")
        .filter("doc_id > owner")
        .drop("owner")
    )
    return scanned.filter("key IS NULL").unionByName(boundary_duplicates)


def _scan_range_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicates with a NULL key, and unresolved boundary rows with their key intact.

    Boundary rows are those of the smallest `doc_id` for the partition's first and last key.
    """
    first_key = last_key = last_min_doc_id = None
    last_key_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch["key"]
        doc_ids = batch["doc_id"].to_numpy()
        key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        group_ids = np.concatenate(([0], np.cumsum(key_changed)))
        min_doc_ids = doc_ids[np.concatenate(([True], key_changed))]
        if keys[0].as_py() == last_key:
            min_doc_ids[0] = last_min_doc_id
        if keys[-1].as_py() != last_key:
            last_key_batches = []
        first_key = first_key or keys[0].as_py()
        last_key = keys[-1].as_py()
        last_min_doc_id = min_doc_ids[-1]

        is_first_doc = doc_ids == min_doc_ids[group_ids]
        duplicates = batch.filter(~is_first_doc)
        yield duplicates.set_column(
            batch.schema.get_field_index("key"),
            "key",
            pa.nulls(len(duplicates), keys.type),
        )
        if keys[0].as_py() == first_key:
            yield batch.filter(is_first_doc & (group_ids == 0))
        if last_key != first_key:
            last_key_batches.append(
                batch.filter(is_first_doc & (group_ids == group_ids[-1]))
            )
    yield from last_key_batches


def _run_lengths(dropped_positions: Column, n_lines: Column) -> Column:
    """Encode dropped line positions as alternating keep and drop run lengths.

    A run ends wherever a dropped line follows a kept line, or vice versa.
    """
    next_positions = F.transform(dropped_positions, lambda position: position + 1)
    ends = F.sort_array(
        F.concat(
            F.array_except(dropped_positions, next_positions),
            F.array_except(next_positions, dropped_positions),
        )
    )
    return F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(ends, n_lines),
        lambda start, end: end - start,
    )
