"""Vectorized character n-gram hashing over batches of full texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

ORDERS = (2, 4)
BUCKET_BITS = 18
# Longer texts are processed in chunks of this many characters to bound memory usage.
STRETCH_CHARS = 1 << 19

_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_CONTEXT = np.zeros(max(ORDERS) - 1, np.uint32)


@dataclass(frozen=True)
class NgramBatch:
    """The n-grams of a batch of text chunks, stored contiguously.

    Attributes:
        rows: index of each chunk's source text.
        sizes: number of positions in each chunk: one per letter and one after each word.
        buckets: for each order, the hash of the n-gram that ends at each position.
    """

    rows: np.ndarray
    sizes: np.ndarray
    buckets: list[np.ndarray]


def hash_ngrams(texts: Sequence[bytes]) -> Iterator[NgramBatch]:
    """Yield hashed n-grams of the lowercased texts, collapsing non-letters between words into one separator.

    A text's n-grams are independent of adjacent texts and of chunk boundaries. A text without letters has none.
    """
    rows = []
    chunks = []
    n_chars = 0
    context = _NO_CONTEXT
    for row, text in enumerate(text.decode(errors="replace") + " " for text in texts):
        for start in range(0, len(text), STRETCH_CHARS):
            rows.append(row)
            chunks.append(text[start : start + STRETCH_CHARS])
            n_chars += len(chunks[-1])
            if n_chars >= STRETCH_CHARS:
                batch, next_context = _extract_ngrams(rows, chunks, context)
                yield batch
                rows, chunks, n_chars = [], [], 0
                context = (
                    next_context if start + STRETCH_CHARS < len(text) else _NO_CONTEXT
                )
    if rows:
        yield _extract_ngrams(rows, chunks, context)[0]


def _extract_ngrams(
    rows: list[int], chunks: list[str], context: np.ndarray
) -> tuple[NgramBatch, np.ndarray]:
    """Return the chunks' n-grams and the trailing context, given the `context` that precedes the first chunk."""
    codes = _lowercase_letters(
        np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
    )
    is_letter = codes != 0
    keep_mask = is_letter | np.append(context[-1] != 0, is_letter[:-1])
    lengths = np.array([len(chunk) for chunk in chunks])
    sizes = np.add.reduceat(keep_mask, np.cumsum(lengths) - lengths, dtype=np.int32)
    text_starts = len(context) + np.cumsum(sizes[:-1])

    codes = np.append(context, codes[keep_mask])
    hashes, buckets = np.zeros_like(codes), []
    for order in range(1, max(ORDERS) + 1):
        hashes = np.roll(hashes, 1)
        hashes[text_starts[sizes[1:] > 0]] = 0
        hashes += codes
        hashes *= _MULTIPLIER
        if order in ORDERS:
            buckets.append(
                (hashes[len(context) :] >> (32 - BUCKET_BITS) ^ order).astype(np.intp)
            )
    last_text = codes[text_starts[-1] :] if len(text_starts) else codes
    return (
        NgramBatch(np.array(rows), sizes, buckets),
        np.append(_NO_CONTEXT, last_text[-len(context) :])[-len(context) :],
    )


def _lowercase_letters(codes: np.ndarray) -> np.ndarray:
    """Map letters to their lowercase code points and all other characters to 0."""
    lookup_table = np.zeros(max(128, codes.max() + 1), np.uint32)
    for code in (*range(128), *np.unique(codes[codes >= 128]).tolist()):
        if chr(code).isalpha():
            lookup_table[code] = ord(chr(code).lower()[0])
    return lookup_table.take(codes)
