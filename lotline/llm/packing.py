"""Packing of tokenized documents into fixed-length training sequences with the minimum bin slack heuristic.

Only documents longer than a sequence are split. The packing plan needs only a histogram of piece lengths,
so its size depends on the sequence length rather than the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import with_group_row_number, unique_column_name
from lotline.llm.tokens import ID_BYTES, Vocabulary, tokenize_into_pieces
from lotline.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize, split and pack documents, returning the `cut_pieces` columns plus `sequence_id` and `offset`."""
    return place_pieces(cut_pieces(documents, vocabulary, capacity), capacity)


def cut_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens plus a remainder.

    Returns `doc_id`, `start`, `length`, `ids` and `doc_tokens`; other columns are dropped. `ids` comes from
    `tokenize_into_pieces`, so an empty or NULL text yields one piece containing the end token. Every row is
    treated as a separate document, even if its `doc_id` is NULL or duplicated. Each text and its ids are
    loaded in full by a single task, regardless of length.
    """
    tokenized = documents.select(
        "doc_id", tokenize_into_pieces(vocabulary, capacity).alias("pieces")
    )
    with_totals = tokenized.selectExpr(
        "*",
        f"aggregate(pieces, 0L, (n, ids) -> n + length(ids)) DIV {ID_BYTES} AS total",
    )
    return with_totals.selectExpr(
        "doc_id", "total", "posexplode(pieces) AS (piece_no, ids)"
    ).selectExpr(
        "doc_id",
        f"piece_no * {capacity:d}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
        "total AS doc_tokens",
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `doc_id`, a `start` and a `length` of 1 to `capacity`.

    Sequence ids start at 0, and each sequence is filled contiguously from offset 0. Pieces of equal length
    are assigned to that length's slots in hash order, so the result does not depend on partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    slot_col = unique_column_name(pieces, "slot")
    rank_col = unique_column_name(pieces, "rank")
    plan = pa.Table.from_pylist(
        list(_allocate_slots(length_counts, capacity)),
        pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64())),
    )
    slots = pieces.sparkSession.createDataFrame(plan).select(
        F.struct(*_SLOT_FIELDS).alias(slot_col)
    )

    slot = F.col(slot_col)
    position = F.col(rank_col) - F.col(slot_col).first_rank
    join_condition = (
        (F.col("length") == slot["length"])
        & (position >= 0)
        & (F.col(rank_col) < slot.end_rank)
    )
    joined = with_group_row_number(
        pieces, "length", ["doc_id", "start"], rank_col
    ).join(F.broadcast(slots), join_condition)
    placement_columns = {
        "sequence_id": slot.first_sequence
        + F.call_function("div", position, slot.per_sequence),
        "offset": slot.first_offset + position % slot.per_sequence * F.col("length"),
    }
    return joined.withColumns(placement_columns).drop(slot_col, rank_col)


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens` before padding, and the pieces' `doc_ids` and `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    tokens = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            tokens, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def min_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and their sequence counts until all pieces are assigned.

    Each pattern takes the longest remaining piece, plus the multiset of other pieces that minimizes slack.
    A pattern stays optimal until too few pieces of one of its lengths remain, so it is reused until then.
    """
    remaining = Counter(
        {
            length: length_counts[length]
            for length in sorted(length_counts, reverse=True)
            if length_counts[length]
        }
    )
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        yield pattern, n_sequences
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * n_sequences
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to `max_sum`, using later lengths as little as possible.

    Uses bitset dynamic programming: bit s is set if the lengths seen so far can sum to s. Copies of a length
    are added in batches that double in size.
    """
    sum_mask = (2 << max_sum) - 1
    reachable, history = 1, []
    for length, count in length_counts.items():
        if reachable >> max_sum:
            break
        if length <= max_sum:
            history.append((length, reachable))
            remaining = min(count, max_sum // length)
            batch_size = 1
            while remaining:
                batch_size = min(batch_size, remaining)
                reachable |= reachable << batch_size * length & sum_mask
                remaining = remaining - batch_size
                batch_size = 2 * batch_size

    total = reachable.bit_length() - 1
    subset = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            subset[length] += 1
            total -= length
    return subset


def _allocate_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield a slot for each length in each pattern, mapping a range of piece ranks to sequences and offsets.

    Slots are broadcast, and their number does not grow with the corpus. A pattern ends when too few pieces of one
    length remain, which leaves fewer than capacity / length of them the first time and at least halves the count
    each later time. This gives fewer than 3.5 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct
    lengths: at most 460,000 slots for a capacity of 2,048.
    """
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_sequences in min_slack_patterns(length_counts, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * n_sequences
            yield dict(
                zip(
                    _SLOT_FIELDS,
                    (
                        length,
                        first_rank,
                        assigned_counts[length],
                        per_sequence,
                        first_sequence,
                        offset,
                    ),
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
