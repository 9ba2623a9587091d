"""Top-k retrieval over sorted lists with the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003)."""

import numpy as np

# The first iteration reads INITIAL_DEPTH entries per list, and each later one reads DEPTH_GROWTH times as many.
INITIAL_DEPTH = 32
DEPTH_GROWTH = 4


class ImpactLists:
    """Posting lists of rows and their non-negative impacts, each sorted by descending impact.

    List i spans the entries from `offsets[i]` to `offsets[i + 1]` and must not contain duplicate rows.

    Attributes:
        n_read: total number of entries read across all searches.
    """

    def __init__(
        self, offsets: np.ndarray, rows: np.ndarray, impacts: np.ndarray, n_rows: int
    ):
        order = np.lexsort(
            (-impacts, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)))
        )
        self._offsets = offsets.astype(np.int64)
        self._rows = rows[order].astype(np.intp)
        self._impacts = impacts[order]
        self._n_rows = n_rows
        self.n_read = 0

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive sum of weighted impacts in the given lists, and their exact scores.

        A row's *lower* bound is its score from the entries read so far. Its *upper* bound adds the next unread
        impact of each list in which it has not been seen. A row is pruned once it cannot beat the k-th best lower
        bound, with ties going to the smaller row. A list is read only while it may contain a remaining candidate,
        so the search stops as soon as the top rows, their order and their scores are all final.
        """
        cursors = self._offsets[list_ids]
        ends = self._offsets[list_ids + 1]
        lower_bounds = np.zeros(self._n_rows, np.int64)
        is_candidate = np.ones(self._n_rows, bool)
        top_rows = seen_rows = seen_lists = np.empty(0, np.intp)
        is_active, depth = cursors < ends, INITIAL_DEPTH
        while is_active.any():
            read_sizes = np.minimum(depth, ends - cursors) * is_active
            entry_lists = np.repeat(np.arange(len(list_ids)), read_sizes)
            entries = (
                np.arange(len(entry_lists))
                + (cursors + read_sizes - np.cumsum(read_sizes))[entry_lists]
            )
            np.add.at(
                lower_bounds,
                self._rows[entries],
                weights[entry_lists] * self._impacts[entries],
            )
            seen_rows = np.append(seen_rows, self._rows[entries])
            seen_lists = np.append(seen_lists, entry_lists)
            cursors, depth, self.n_read = (
                cursors + read_sizes,
                depth * DEPTH_GROWTH,
                self.n_read + len(entries),
            )

            next_impacts = (
                weights * self._impacts.take(cursors, mode="clip") * (cursors < ends)
            )
            upper_bounds = lower_bounds + next_impacts.sum()
            np.subtract.at(upper_bounds, seen_rows, next_impacts[seen_lists])
            top_rows = _top_k_indices(lower_bounds, k)
            kth_row = top_rows[-1]
            is_candidate[: kth_row + 1] &= (
                upper_bounds[: kth_row + 1] >= lower_bounds[kth_row]
            )
            is_candidate[kth_row + 1 :] &= (
                upper_bounds[kth_row + 1 :] > lower_bounds[kth_row]
            )

            keep_mask = is_candidate[seen_rows]
            seen_rows = seen_rows[keep_mask]
            seen_lists = seen_lists[keep_mask]
            is_active = (next_impacts > 0) & (
                np.bincount(seen_lists, minlength=len(list_ids))
                < np.count_nonzero(is_candidate)
            )
        result_rows = top_rows[lower_bounds[top_rows] > 0]
        return result_rows, lower_bounds[result_rows]


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values, ordered by descending value and then by ascending index."""
    cutoff_index = max(len(values) - k, 0)
    candidates = np.flatnonzero(
        values >= np.partition(values, cutoff_index)[cutoff_index]
    )
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]
