"""A generalised suffix automaton over tokens that matches substrings of many items in one pass over a text."""

from array import array
from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np

Token = Hashable

# Token IDs start at 1; 0 is reserved for out-of-vocabulary tokens.
_UNKNOWN_TOKEN_ID = 0
_INT32_MAX = np.iinfo(np.int32).max


class SuffixAutomaton:
    """Automaton that accepts every substring of every item, stored in flat arrays of about 70 bytes per item token.

    A state represents the substrings with the same end positions, all of which are suffixes of its longest one.
    Its suffix link points to the state of the next shorter suffix. A *window* is a substring of `window_words`
    tokens, or an entire item if the item is shorter than that.
    """

    def __init__(self, items: Iterable[tuple[str, Sequence[Token]]], window_words: int):
        self._codes: dict[Token, int] = {}
        self._names: list[str] = []
        graph, encoded_items = _Graph(), []
        for name, tokens in items:
            if tokens:
                self._names.append(name)
                encoded_items.append(
                    array(
                        "i",
                        (
                            self._codes.setdefault(token, len(self._codes) + 1)
                            for token in tokens
                        ),
                    )
                )
                graph.add(encoded_items[-1])

        self._link = graph.link
        self._longest = graph.longest
        self._moves, self._targets = graph.sorted_moves()
        self._first_move = _state_offsets(self._moves, len(self._link))
        # State reached from the root by each token. Unknown tokens map to a state with no transitions.
        self._opening = np.array([-1, *self._targets[: len(self._codes)]], np.int64)
        self._window_length = array(
            "i", (min(window_words, len(token_ids)) for token_ids in encoded_items)
        )
        self._index_windows(graph, encoded_items)

    def windows_in(
        self, tokens: Sequence[Token]
    ) -> Iterator[tuple[int, int, int, str]]:
        """Scan a text and yield (end, window length, match length, item name) for each window occurrence.

        The match length is the length of the longest substring of any item that ends at the same token.
        """
        token_ids = np.fromiter(
            map(self._codes.get, tokens, repeat(_UNKNOWN_TOKEN_ID)),
            np.int64,
            len(tokens),
        )
        for start, stop in self._stretches(token_ids):
            for end, (state, match_length) in enumerate(
                self._stream(token_ids[start:stop].tolist()), start + 1
            ):
                if match_length >= self._needed[state]:
                    yield from (
                        (end, length, match_length, name)
                        for length, name in self._ending(state, match_length)
                    )

    def _stretches(self, token_ids: np.ndarray) -> Iterable[tuple[int, int]]:
        """Split the text where matching resets and return the bounds of segments long enough to hold a window.

        Matching resets at any bigram that appears in no item, regardless of the preceding tokens.
        """
        if not token_ids.any():
            return ()
        bigram_keys = _encode_pair(self._opening[token_ids[:-1]], token_ids[1:])
        is_segment_start = np.concatenate(
            (
                [True],
                self._moves.take(self._moves.searchsorted(bigram_keys), mode="clip")
                != bigram_keys,
            )
        )
        boundaries = np.append(np.flatnonzero(is_segment_start), len(token_ids))
        segment_ids = is_segment_start.cumsum() - 1
        prefix_lengths = np.arange(1, len(token_ids) + 1) - boundaries[segment_ids]
        candidates = np.unique(
            segment_ids[prefix_lengths >= self._shortest_ending[token_ids]]
        )
        return zip(boundaries[candidates].tolist(), boundaries[candidates + 1].tolist())

    def _stream(self, token_ids: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and match length after each token. All tokens must be in the vocabulary."""
        transitions = memoryview(self._moves)
        offsets = self._first_move
        state = match_length = 0
        for token_id in token_ids:
            while True:
                key = _encode_pair(state, token_id)
                stop = offsets[state + 1]
                index = bisect_left(transitions, key, offsets[state], stop)
                if index < stop and transitions[index] == key:
                    break
                state = self._link[state]
                match_length = self._longest[state]
            state = self._targets[index]
            match_length = match_length + 1
            yield state, match_length

    def _ending(self, state: int, match_length: int) -> Iterator[tuple[int, str]]:
        """Yield (window length, item name) for each window that is a suffix of the given match."""
        while state := self._marked[state]:
            for item_index in self._window_items[
                self._first_window[state] : self._first_window[state + 1]
            ]:
                if self._window_length[item_index] <= match_length:
                    yield self._window_length[item_index], self._names[item_index]
            state = self._link[state]

    def _index_windows(self, graph: "_Graph", encoded_items: Sequence[array]) -> None:
        lengths = np.asarray(self._window_length)
        n_states = len(self._link)
        window_keys = (
            _encode_pair(state, item_index)
            for item_index, token_ids in enumerate(encoded_items)
            for state in graph.passage_states(
                token_ids, self._window_length[item_index]
            )
        )
        windows = np.unique(np.fromiter(window_keys, np.int64))
        states, item_indices = np.divmod(windows, 1 << 32)
        self._first_window, self._window_items = _state_offsets(
            windows, n_states
        ), _to_compact_array(item_indices)

        # For each token, the length of the shortest window that ends with it.
        self._shortest_ending = np.full(len(self._opening), _INT32_MAX, np.int32)
        for token_ids, length in zip(encoded_items, self._window_length):
            np.minimum.at(
                self._shortest_ending, np.asarray(token_ids[length - 1 :]), length
            )

        # For each state, the minimum match length that completes a window, and the nearest state with windows
        # along its suffix links. Both are propagated by pointer doubling.
        min_lengths = np.full(n_states, _INT32_MAX, np.int32)
        nearest_states = np.zeros(n_states, np.int32)
        np.minimum.at(min_lengths, states, lengths[item_indices])
        nearest_states[states] = states
        ancestors = np.asarray(self._link).clip(0)
        while ancestors.any():
            min_lengths = np.minimum(min_lengths, min_lengths[ancestors])
            nearest_states = np.where(
                nearest_states, nearest_states, nearest_states[ancestors]
            )
            ancestors = ancestors[ancestors]
        self._needed, self._marked = _to_compact_array(min_lengths), _to_compact_array(
            nearest_states
        )


class _Graph:
    """Mutable automaton builder. Most states have one transition, so only additional ones are stored in a dict."""

    def __init__(self) -> None:
        self.link = array("i", [-1])
        self.longest = array("i", [0])
        self._word = array("i", [_UNKNOWN_TOKEN_ID])
        self._target = array("i", [0])
        self._further: dict[int, dict[int, int]] = {}

    def add(self, token_ids: Iterable[int]) -> None:
        """Extend the automaton to accept all substrings of an item."""
        state = 0
        for token_id in token_ids:
            state = self._extend(state, token_id)

    def passage_states(self, token_ids: Iterable[int], length: int) -> Iterator[int]:
        """Yield the state of each substring of `length` tokens in a previously added item."""
        state = 0
        for end, token_id in enumerate(token_ids, start=1):
            state = self._move(state, token_id)
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if end >= length:
                yield state

    def sorted_moves(self) -> tuple[np.ndarray, array]:
        """Return the sorted (state, token ID) keys of all transitions, along with their target states."""
        primary = (
            (_encode_pair(state, token_id), self._target[state])
            for state, token_id in enumerate(self._word)
            if token_id
        )
        overflow = (
            (_encode_pair(state, token_id), target)
            for state, transitions in self._further.items()
            for token_id, target in transitions.items()
        )
        transitions, targets = (
            np.fromiter(chain.from_iterable(chain(primary, overflow)), np.int64)
            .reshape(-1, 2)
            .T
        )
        order = np.argsort(transitions)
        return transitions[order], _to_compact_array(targets[order])

    def _extend(self, last: int, token_id: int) -> int:
        """Return the state for the longest substring of `last` followed by the token, creating it if needed."""
        if self._move(last, token_id):
            return self._exact_successor(last, token_id)
        new_state = self._add_state(0, self.longest[last] + 1)
        while last >= 0 and not self._move(last, token_id):
            self._set_move(last, token_id, new_state)
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token_id)
        return new_state

    def _exact_successor(self, state: int, token_id: int) -> int:
        """Return the successor whose longest substring is exactly one token longer, cloning the target if needed."""
        target = self._move(state, token_id)
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.link[target],
            self.longest[state] + 1,
            self._word[target],
            self._target[target],
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        self.link[target] = clone
        while state >= 0 and self._move(state, token_id) == target:
            self._set_move(state, token_id, clone)
            state = self.link[state]
        return clone

    def _move(self, state: int, token_id: int) -> int:
        """Return the transition's target, or 0 if there is none (no transition leads back to the root)."""
        if self._word[state] == token_id:
            return self._target[state]
        return self._further[state].get(token_id, 0) if state in self._further else 0

    def _set_move(self, state: int, token_id: int, target: int) -> None:
        if self._word[state] in (_UNKNOWN_TOKEN_ID, token_id):
            self._word[state], self._target[state] = token_id, target
        else:
            self._further.setdefault(state, {})[token_id] = target

    def _add_state(
        self,
        suffix_link: int,
        max_length: int,
        token_id: int = _UNKNOWN_TOKEN_ID,
        target: int = 0,
    ) -> int:
        self.link.append(suffix_link)
        self.longest.append(max_length)
        self._word.append(token_id)
        self._target.append(target)
        return len(self.link) - 1


def _encode_pair(state, value):
    """Pack a state and a token ID or item index into one integer that sorts by state. Also works on arrays."""
    return state << 32 | value


def _state_offsets(pairs: np.ndarray, n_states: int) -> array:
    """Return each state's start offset in the sorted pairs, followed by the end offset of the last state."""
    return _to_compact_array(
        pairs.searchsorted(_encode_pair(np.arange(n_states + 1), 0))
    )


def _to_compact_array(values: np.ndarray) -> array:
    """Convert to an `array`, which is as compact as a NumPy array but much faster for scalar access."""
    return array("i", values.astype(np.intc).tobytes())
