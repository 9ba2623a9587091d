"""Split batches of texts into dictionary-encoded words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, flattened in input order.

    Attributes:
        rows: the index of each word's source text.
        codes: each word's index into `spellings`.
        spellings: the distinct words, as bytes.
        sizes: the word count of each text.
    """

    rows: np.ndarray
    codes: np.ndarray
    spellings: pa.Array
    sizes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split UTF-8 texts on ASCII whitespace. Texts must not be NULL."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    rows = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    words = parts.flatten().view(pa.binary()).filter(is_word).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    return Words(rows, codes, words.dictionary, np.bincount(rows, minlength=len(texts)))
