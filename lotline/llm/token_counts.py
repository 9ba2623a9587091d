"""Count byte-level BPE tokens in full texts without generating token ids."""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lotline.llm.frames import SLICE_BYTES, apply_batch_udf, text_bytes
from lotline.llm.tokens import Vocabulary
from lotline.llm.words import split_words
from lotline.llm.workers import cache_per_worker

# Limits on the number and size of pre-tokens whose counts a Python worker caches, at about 100 bytes per entry.
CACHED_PIECES = 1_000_000
CACHED_PIECE_BYTES = 64
# Chunk size for pre-tokenization, large enough that a typical slice fits in one chunk.
STRETCH_BYTES = 2 * SLICE_BYTES

# Sentinel for a special token or the end of a text. It never occurs in UTF-8 and forms its own pre-token.
_BOUNDARY_BYTE = b"\xff"
_LETTER, _DIGIT, _OTHER, _SPACE, _BORDER, _UNKNOWN = range(6)
# Contraction suffixes that byte-level tokenizers split into separate pre-tokens.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_CONTINUATION = re.compile(rb"[\x80-\xbf]*")
_REST_OF_WORD = re.compile(rb"\S*")


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of ids the `tokenizers` library produces for each full `text`. Needs no shuffle.

    No BOS or EOS token is added, and a special token inside a text counts as one token. Empty and NULL texts
    have 0. Rows are counted independently, so duplicates get equal counts. A task holds a few copies of a text
    and pre-tokenizes it in chunks. Only an unsplittable pre-token, such as a million consecutive letters, needs
    about 200 bytes of memory per input byte. Raises `ValueError` for a vocabulary with additional merge rules.
    """
    counter_cls = WordCounter if vocabulary.by_word else TokenCounter
    counter = cache_per_worker(
        documents.sparkSession, counter_cls(vocabulary.definition())
    )
    return documents.withColumn(
        "n_tokens",
        apply_batch_udf(lambda texts: counter().count(texts), "long", text_bytes()),
    )


def count_bpe_tokens(
    pretoken: Sequence[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count the tokens in a pre-token by merging the lowest-ranked adjacent pair until no merge applies.

    Symbols are stored in a linked list, and a heap orders pairs by rank and then position. Merges leave
    stale entries in the heap, which are skipped when popped.
    """
    # The trailing empty symbol is a sentinel for both ends. Merged-away symbols are also emptied; these never merge.
    symbols = [*pretoken, ""]
    prev_idx = list(range(-1, len(pretoken)))
    next_idx = list(range(1, len(pretoken) + 1))
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(pretoken)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = ""
        next_idx[left] = successor = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return len(pretoken) - n_merges


class TokenCounter:
    """Counts tokens in batches of texts. Caching across batches does not affect results."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_plain_byte_level(config)
        self._merges = _merges(config)
        self._special = _compile_special_token_pattern(config)
        self._memory = _TokenCountCache()

    def count(self, texts: list[bytes]) -> list[int]:
        """Return the token count of each UTF-8 text."""
        marked = [
            self._special.sub(_BOUNDARY_BYTE, text.decode(errors="replace").encode())
            for text in texts
        ]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in marked)])
        cumulative_counts = np.zeros_like(text_starts)
        for start, chunk, offsets in self._stretches(
            _BOUNDARY_BYTE.join([*marked, b""])
        ):
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chunk)]
            pretokens = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).dictionary_encode()
            counts = self._memory.counts(pretokens.dictionary, self._count_anew)[
                pretokens.indices.to_numpy()
            ]
            cumulative_counts += np.append(0, np.cumsum(counts))[
                offsets[:-1].searchsorted(text_starts - start)
            ]
        return (np.diff(cumulative_counts) - 1).tolist()

    def _count_anew(self, pretoken: bytes) -> int:
        return count_bpe_tokens(pretoken.decode("latin-1"), self._ranks)

    def _stretches(self, joined: bytes) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Yield each chunk's start offset, bytes and `_piece_offsets`.

        A chunk's last two pre-tokens can depend on the text that follows, so they are deferred to the next chunk.
        """
        start, size = 0, STRETCH_BYTES
        while start < len(joined):
            end = _CONTINUATION.match(joined, min(start + size, len(joined))).end()
            offsets = self._piece_offsets(chunk := joined[start:end])
            stable_offsets = offsets if end == len(joined) else offsets[:-2]
            if len(stable_offsets) < 2:
                size *= 2
            else:
                yield start, chunk, stable_offsets
                start = start + int(stable_offsets[-1])
                size = STRETCH_BYTES

    def _piece_offsets(self, joined: bytes) -> np.ndarray:
        """Return each pre-token's start offset, plus the final end offset. Merges never cross these boundaries.

        A pre-token is a run of characters of one class. The last whitespace character before a word is split off,
        and attached to the word if it is a space. An apostrophe that starts a pre-token keeps its contraction suffix.
        """
        data = np.frombuffer(joined, np.uint8)
        char_classes = self._kinds_of(data)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = (char_classes[:-1] != char_classes[1:]) | (
            char_classes[1:] == _BORDER
        )
        space_offsets = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        )
        while (is_continuation := data[space_offsets] >> 6 == 0b10).any():
            space_offsets -= is_continuation
        is_start[space_offsets] = True
        is_start[space_offsets[data[space_offsets] == ord(" ")] + 1] = False
        for match in _CONTRACTION.finditer(joined):
            if is_start[match.start()]:
                is_start[match.start() + 1], is_start[match.end()] = False, True
        return np.flatnonzero(is_start)

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return each byte's character class, as determined by `tokenizers` because Unicode versions differ."""
        is_multibyte = (data >= 0x80) & (data != ord(_BOUNDARY_BYTE))
        codes = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code in np.unique(codes[self._kinds[codes] == _UNKNOWN]).tolist():
            self._kinds[code] = _classify_character(chr(code))
        char_classes = np.append(self._kinds[:0x80], np.full(0x80, _BORDER, np.uint8))[
            data
        ]
        char_classes[is_multibyte] = np.repeat(
            self._kinds[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes

    @cached_property
    def _kinds(self) -> np.ndarray:
        char_classes = np.full(0x110000, _UNKNOWN, np.uint8)
        char_classes[:0x80] = [_classify_character(chr(code)) for code in range(0x80)]
        return char_classes

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], int]:
        """Merge ranks, with one character per byte. The tokenizer file maps unprintable bytes to 256 and above."""
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        byte_decoder = dict(enumerate(unprintable, start=256))
        pairs = (
            (left.translate(byte_decoder), right.translate(byte_decoder))
            for left, right in self._merges
        )
        return {pair: rank for rank, pair in enumerate(pairs)}


class WordCounter:
    """A `TokenCounter` for vocabularies that drop whitespace and may use an end-of-word suffix.

    `tokenizers` only normalises and pre-tokenizes each distinct word. All merging is done by `count_bpe_tokens`.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._suffix = config["model"].get("end_of_word_suffix") or ""
        _require_plain_merges(config, self._suffix)
        self._definition = definition
        self._special = _compile_special_token_pattern(config)
        self._memory = _TokenCountCache()
        self._ranks = {pair: rank for rank, pair in enumerate(_merges(config))}

    def count(self, texts: list[bytes]) -> list[int]:
        """Return the token count of each UTF-8 text."""
        totals = self._count_words(
            [text if len(text) <= STRETCH_BYTES else b"" for text in texts]
        )
        for row, text in enumerate(texts):
            start = 0 if len(text) > STRETCH_BYTES else len(text)
            while start < len(text):
                end = _REST_OF_WORD.match(
                    text, min(start + STRETCH_BYTES, len(text))
                ).end()
                totals[row] += self._count_words([text[start:end]])[0]
                start = end
        return totals.tolist()

    def _count_words(self, texts: list[bytes]) -> np.ndarray:
        words = split_words(pa.array(texts, pa.binary()))
        counts = self._memory.counts(words.spellings, self._count_anew)
        return np.bincount(words.rows, counts[words.codes], len(texts)).astype(np.int64)

    def _count_anew(self, word: bytes) -> int:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = [part.decode(errors="replace") for part in self._special.split(word)]
        normalized = map(normalizer.normalize_str, parts) if normalizer else parts
        pretokens = (
            text
            for part in normalized
            for text, _ in pre_tokenizer.pre_tokenize_str(part)
        )
        n_tokens = sum(
            count_bpe_tokens([*text[:-1], text[-1] + self._suffix], self._ranks)
            for text in pretokens
        )
        return n_tokens + len(parts) - 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


class _TokenCountCache:
    """Caches counts for short pre-tokens. Eviction keeps the oldest entries, which include the most frequent ones."""

    def __init__(self):
        self._known: dict[bytes, int] = {}

    def counts(
        self, pretokens: pa.Array, count_fn: Callable[[bytes], int]
    ) -> np.ndarray:
        def count_and_cache(pretoken: bytes) -> int:
            count = count_fn(pretoken)
            if len(pretoken) <= CACHED_PIECE_BYTES:
                self._known[pretoken] = count
            return count

        if len(self._known) > CACHED_PIECES:
            self._known = dict(islice(self._known.items(), CACHED_PIECES // 2))
        get_cached = self._known.get
        return np.array(
            [
                get_cached(key) or count_and_cache(key)
                for key in pretokens.to_numpy(False)
            ],
            np.int64,
        )


def _merges(config: dict) -> list[tuple[str, str]]:
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in config["model"]["merges"]
    ]


def _compile_special_token_pattern(config: dict) -> re.Pattern[bytes]:
    special_tokens = sorted(
        (token["content"].encode() for token in config["added_tokens"]),
        key=len,
        reverse=True,
    )
    return re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")


def _classify_character(char: str) -> int:
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
    matches = (
        kind
        for kind, example in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1
    )
    return next(matches, _SPACE)


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        config["model"].get("end_of_word_suffix"),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or any(unsupported)
    ):
        raise ValueError(
            "a vocabulary that keeps white space has to split texts in the plain byte-level way"
        )
    _require_plain_merges(config)


def _require_plain_merges(config: dict, suffix: str = "") -> None:
    model = config["model"]
    unsupported = [
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            token["normalized"]
            for token in config["added_tokens"]
            if config["normalizer"]
        ),
    ]
    symbols = {
        symbol + ending for symbol in ByteLevel.alphabet() for ending in ("", suffix)
    }
    if (
        model.get("type") != "BPE"
        or any(unsupported)
        or not model["vocab"].keys() >= symbols
    ):
        raise ValueError(
            "tokens can be counted only for a byte-level BPE vocabulary without further options"
        )
