"""Find the periodic runs in a sequence using its Lyndon words.

A Lyndon word is lexicographically smaller than all its other rotations. Every run has one rotation of its
period that is a Lyndon word, called its *root*. Under either ascending or descending symbol order, that root
is the longest Lyndon word wherever it starts within the run (Bannai et al., "The Runs Theorem", 2017).
"""

from array import array
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import groupby

# Lists of Python integers would use ten times the memory, which matters when a text repeats for millions of words.
_int_array = partial(array, "i")


def lyndon_array(symbols: Sequence[int], reverse: bool = False) -> Sequence[int]:
    """Return the length of the longest Lyndon word at each position, under natural or reversed symbol order.

    This is the first phase of Baier's suffix sorting algorithm (CPM 2016). Positions are grouped by *context*,
    initially a single symbol, and the groups are visited in descending order. A visited context is
    complete and is appended to the context that ends just before it. Positions whose context was extended
    move to a new group directly above their old one, so no two contexts are ever compared.
    """
    ranks = {
        symbol: rank
        for rank, symbol in enumerate(sorted(set(symbols), reverse=reverse))
    }
    group_of = _int_array(map(ranks.get, symbols))
    # The groups form a doubly linked list ordered by context, with an empty sentinel group at the top.
    members = [_int_array() for _ in range(len(ranks) + 1)]
    below = _int_array(range(-1, len(ranks)))
    above = _int_array(range(1, len(ranks) + 2))
    for position, group in enumerate(group_of):
        members[group].append(position)
    lengths = _int_array([1]) * len(symbols)
    context_before = _int_array(range(-1, len(symbols)))

    group = len(ranks) - 1
    while group >= 0:
        extended = _int_array()
        for position in members[group]:
            if group_of[position] == group:
                context_before[position + lengths[position]] = previous = (
                    context_before[position]
                )
                if previous >= 0:
                    lengths[previous] += lengths[position]
                    extended.append(previous)
        members[group], new_groups = None, defaultdict(_int_array)
        # Positions within a group are in ascending order, so those that extend the same context are consecutive.
        for previous, appended in groupby(extended):
            new_groups[sum(1 for _ in appended), group_of[previous]].append(previous)
        for (_, old_group), positions in sorted(new_groups.items(), reverse=True):
            new_group = len(members)
            higher_group = above[old_group]
            members.append(positions)
            below.append(old_group)
            above.append(higher_group)
            below[higher_group] = above[old_group] = new_group
            for position in positions:
                group_of[position] = new_group
        group = below[group]
    return lengths


def find_periodic_runs(
    symbols: Sequence[int], min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return sorted `(start, period, length)` tuples for runs of at least `min_length` and `min_repeats` periods.

    `min_repeats` must be at least 3. Only the first root of a run is extended. Three periods guarantee that a
    second root follows it, and requiring one bounds the work on words that yield no run to O(n log n).
    """
    size = len(symbols)
    reversed_symbols = symbols[::-1]
    runs = set()
    for reverse in (False, True):
        lengths = lyndon_array(symbols, reverse)
        for root, period in enumerate(lengths):
            next_root = root + period
            if (
                next_root == size
                or lengths[next_root] != period
                or symbols[next_root] != symbols[root]
            ):
                continue
            left_extension = longest_common_extension(
                reversed_symbols, size - next_root, size - root, min(period, root)
            )
            if left_extension < period:
                length = (
                    left_extension
                    + period
                    + longest_common_extension(
                        symbols, root, next_root, size - next_root
                    )
                )
                if length >= max(min_length, min_repeats * period):
                    runs.add((root - left_extension, period, length))
    return sorted(runs)


def longest_common_extension(
    symbols: Sequence[int], first: int, second: int, limit: int
) -> int:
    """Return the length of the common prefix of the suffixes at `first` and `second`, capped at `limit`."""
    length, step = 0, 1
    while step and length < limit:
        end = min(length + step, limit)
        if (
            symbols[first + length : first + end]
            == symbols[second + length : second + end]
        ):
            length, step = end, 2 * step
        else:
            step //= 2
    return length
