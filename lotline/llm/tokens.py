"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from lotline.llm.frames import BATCH_BYTES, apply_arrow_udf, text_bytes

# Ids are stored as little-endian unsigned 32-bit integers, which data loaders can memory-map directly.
ID_TYPE = "<u4"
ID_BYTES = 4
# Number of distinct words whose token ids a Python worker caches, at about 100 bytes per entry.
CACHED_WORDS = 1_000_000
# Bytes of text split into distinct words at a time, large enough that a typical batch is not subdivided.
TEXT_BYTES_PER_BATCH = 2 * BATCH_BYTES

_WORDS_PER_CALL = 512
_SEPARATOR = b"~"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which only needs to be readable from the submitting machine.

    Attributes:
        end_id: the EOS token id appended to every document.
        folder: the directory containing the file; defaults to the TOKENIZER_DIR environment variable.
        by_word: whether the tokenizer drops whitespace and encodes words independently, so each
            distinct word needs to be tokenized only once. False for byte-level vocabularies.
    """

    file: str
    end_id: int
    folder: str | None = None
    by_word: bool = False

    def definition(self) -> str:
        """Read the contents of the tokenizer file."""
        return Path(self.folder or os.environ["TOKENIZER_DIR"], self.file).read_text(
            encoding="utf-8"
        )


def tokenize_into_pieces(
    vocabulary: Vocabulary, chunk_tokens: int, text: str = "text"
) -> Column:
    """Tokenize the full text, append the EOS id and split the ids into an array of chunks of `chunk_tokens`.

    Each chunk holds its ids as `ID_TYPE` bytes; the last may be shorter. Empty or NULL text yields only the EOS id.
    """
    # Python workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    worker_state = SparkSession.active().sparkContext.broadcast(
        {"definition": vocabulary.definition()}
    )
    size = chunk_tokens * ID_BYTES

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoder = worker_state.value.setdefault(
            "encoder", Encoder(vocabulary, worker_state.value["definition"])
        )
        chunks = [
            [ids[i : i + size] for i in range(0, len(ids), size)]
            for ids in encoder.encode(texts).to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    return apply_arrow_udf(
        tokenize_batch, "array<binary>", text_bytes(text), TEXT_BYTES_PER_BATCH
    )


class Encoder:
    """Tokenizes batches of texts. The tokenizer is loaded lazily, and caching does not affect results."""

    def __init__(self, vocabulary: Vocabulary, definition: str):
        self._definition = definition
        self._end = np.array(vocabulary.end_id, ID_TYPE).tobytes()
        self._by_word = vocabulary.by_word
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each UTF-8 text's token ids, followed by the EOS id, as bytes."""
        if not self._by_word:
            return pa.array(
                [self._ids(text).tobytes() + self._end for text in texts.to_pylist()],
                pa.binary(),
            )
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = pa.ListArray.from_arrays(
            word_lists.offsets, self._look_up(words.dictionary).take(words.indices)
        )
        return pc.binary_join_element_wise(pc.binary_join(ids, b""), self._end, b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up ids, encoding cache misses. Eviction keeps the oldest words, which include the most frequent ones."""
        if len(self._known_words) > CACHED_WORDS:
            self._known_words = self._known_words[: CACHED_WORDS // 2]
            self._known_ids = self._known_ids[: CACHED_WORDS // 2]
        matches = pc.index_in(self._known_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, batches)]
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return self._known_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode separator-joined words in one call, falling back to per-word calls if the separator is ambiguous."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), b" %s " % _SEPARATOR
        )
        ids = self._ids(joined[0].as_py())
        separator_idx = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else np.empty(0, int)
        )
        if len(separator_idx) != len(words) - 1:
            return pa.array(
                [self._ids(word).tobytes() for word in words.to_pylist()], pa.binary()
            )
        ends = np.append(separator_idx, len(ids)) - np.arange(len(words))
        offsets = (ID_BYTES * np.append(0, ends)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, separator_idx)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _separator(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
