"""Per-task candidate generation and scoring for the nearest-neighbour search.

Each task processes one chunk of the lines, where a line is a sorted sequence of item entries.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

CANDIDATES_SCHEMA = (
    "number bigint, nearest array<struct<partner bigint, distance double>>, "
    "served boolean, partners array<bigint>"
)

# Approximate batch sizes: terms per lookup, and entries per window search in `_Chunk.scout`.
_LOOKUP_BATCH_SIZE = 50_000
_SAMPLE_SIZE = 256
# Words found in more than this fraction of a block's items use dense matrix multiplication.
_DENSITY_THRESHOLD = 0.05

_Pairs = tuple[np.ndarray, np.ndarray]


def search_chunk(
    batches: Iterator[pa.RecordBatch], reach: int, span: int, k: int, enough: int
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour candidates (`CANDIDATES_SCHEMA`) for the chunk's items that have a group."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    (items,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    chunk = _Chunk(items)
    shorter, longer = chunk.distinct(
        chain(chunk.walk(reach), chunk.scout(reach, span, k))
    )
    queries = np.r_[shorter, longer]
    candidates = np.r_[longer, shorter]
    has_group = np.asarray(items["has_group"])[queries]
    queries = queries[has_group]
    candidate_ids = chunk.number[candidates[has_group]]
    distances = np.tile(chunk.distances(shorter, longer), 2)[has_group]

    order = np.lexsort((candidate_ids, np.rint(distances * 1e9), queries))
    n_candidates = np.bincount(queries, minlength=items.num_rows)
    has_enough = n_candidates >= enough

    def take_nearest(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
        _, indices = _expand_ranges(np.cumsum(n_candidates) - n_candidates, counts)
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(counts)], values.take(order[indices])
        )

    pairs = pa.StructArray.from_arrays(
        [candidate_ids, distances], ["partner", "distance"]
    )
    columns = {
        "number": chunk.number,
        "nearest": take_nearest(pairs, np.minimum(n_candidates, k)),
        "served": has_enough,
        "partners": take_nearest(
            pa.array(candidate_ids), np.where(has_enough, 0, n_candidates)
        ),
    }
    yield pa.record_batch(columns).filter(n_candidates > 0)


class _Chunk:
    """A chunk's items and their entries, sorted by line and position. Pairs hold item indices."""

    def __init__(self, items: pa.RecordBatch):
        self.number = np.asarray(items["number"])
        self.square = np.asarray(items["square"])
        self.point = np.asarray(items["point"].flatten()).reshape(items.num_rows, -1)
        self.length = np.asarray(items["terms"].value_lengths())
        self.start = np.r_[0, np.cumsum(self.length)]
        self.weights = np.asarray(items["weights"].flatten())
        _, self.words = np.unique(
            np.asarray(items["terms"].flatten()), return_inverse=True
        )

        line, position, tiebreaker, is_query = map(
            np.asarray, items["stops"].flatten().flatten()
        )
        order = np.lexsort((tiebreaker, position, line))
        item_idx = np.asarray(items["stops"].value_parent_indices())[order]
        self.entries = (
            line[order],
            item_idx,
            np.asarray(items["side"])[item_idx],
            is_query[order],
        )

    def walk(self, reach: int) -> Iterator[_Pairs]:
        """Pair each query entry with the next `reach` out-of-group entries in each direction."""
        for direction in (1, -1):
            line, item_idx, group, is_query = (
                column[::direction] for column in self.entries
            )
            last = len(line) - 1
            is_run_start = np.r_[True, group[1:] != group[:-1]]
            run_end = np.r_[np.flatnonzero(is_run_start), last + 1][
                np.cumsum(is_run_start)
            ]
            queries = candidates = np.flatnonzero(is_query)
            for _ in range(reach):
                # Skip a run of entries from the query's group in one step, regardless of length.
                next_idx = np.minimum(candidates + 1, last)
                candidates = np.where(
                    group[next_idx] == group[queries], run_end[next_idx], candidates + 1
                )
                same_line = (candidates <= last) & (
                    line[np.minimum(candidates, last)] == line[queries]
                )
                queries = queries[same_line]
                candidates = candidates[same_line]
                if not len(queries):
                    break
                yield item_idx[queries], item_idx[candidates]

    def scout(self, reach: int, span: int, k: int) -> Iterator[_Pairs]:
        """Pair each query entry with its `k` nearest out-of-group entries in a sliding window.

        The window covers `span` entries on either side of the query.
        """
        line = self.entries[0]
        line_length = np.searchsorted(line, line, "right") - np.searchsorted(line, line)
        exceeds_reach = np.minimum(line_length - 1, span) > reach
        line, item_idx, group, is_query = (
            column[exceeds_reach] for column in self.entries
        )
        position = np.arange(len(line))
        query_idx = np.flatnonzero(is_query)
        low = np.maximum(np.searchsorted(line, line), position - span)
        high = np.minimum(np.searchsorted(line, line, "right"), position + span + 1)
        for batch in _iter_runs(query_idx // _SAMPLE_SIZE):
            queries = query_idx[batch]
            candidates = position[low[queries[0]] : high[queries[-1]]]
            candidates = candidates[np.argsort(self.number[item_idx[candidates]])]
            # Add 1 and round to float32 so equal distances tie and the lower `number` comes first.
            distances = (
                self._squared_distances(item_idx[queries], item_idx[candidates]) + 1
            ).astype(np.float32)
            outside_window = (candidates < low[queries, None]) | (
                candidates >= high[queries, None]
            )
            np.putmask(
                distances,
                outside_window | (group[candidates] == group[queries, None]),
                np.inf,
            )
            for _ in range(k):
                rows = np.arange(len(queries))
                nearest = distances.argmin(axis=1)
                found = distances[rows, nearest] < np.inf
                distances[rows, nearest] = np.inf
                yield item_idx[queries[found]], item_idx[candidates[nearest[found]]]

    def distinct(self, pairs: Iterator[_Pairs]) -> _Pairs:
        """Deduplicate pairs and return them as (shorter, longer) by term count.

        Pairs are sorted by the index of the longer item.
        """
        keys = [np.empty(0, np.int64)]
        n_items = len(self.number)
        for a, b in pairs:
            length_a = self.length[a]
            length_b = self.length[b]
            a_first = np.where(length_a == length_b, a < b, length_a < length_b)
            keys.append(np.where(a_first, b * n_items + a, a * n_items + b))
        keys = np.sort(np.concatenate(keys))
        longer, shorter = np.divmod(keys[np.diff(keys, prepend=-1) > 0], n_items)
        return shorter, longer

    def distances(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Compute each distinct pair's distance. Results are bitwise identical across chunks."""
        # Each item's terms are sorted, so these keys are sorted too.
        keys = (
            np.repeat(np.arange(len(self.number)), self.length) * len(self.words)
            + self.words
        )
        dot = np.zeros(len(shorter))
        for batch in _iter_runs(np.cumsum(self.length[shorter]) // _LOOKUP_BATCH_SIZE):
            a, b = shorter[batch], longer[batch]
            pair_idx, idx_a = self._terms(a)
            lookup_keys = b[pair_idx] * len(self.words) + self.words[idx_a]
            offset = self.start[b[0]]
            idx_b = offset + np.searchsorted(
                keys[offset : self.start[b[-1] + 1]], lookup_keys
            )
            matches = np.flatnonzero(keys.take(idx_b, mode="clip") == lookup_keys)
            products = self.weights[idx_a[matches]] * self.weights[idx_b[matches]]
            dot[batch] = np.bincount(pair_idx[matches], products, len(a))
        point_sq_dist = sum(
            (axis[shorter] - axis[longer]) ** 2 for axis in self.point.T
        )
        return np.sqrt(
            np.maximum(
                point_sq_dist + (self.square[shorter] + self.square[longer] - 2 * dot),
                0,
            )
        )

    def _squared_distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the squared distance matrix between items `a` (rows) and `b` (columns)."""
        (row, idx_a), (column, idx_b) = self._terms(a), self._terms(b)
        word_order = np.argsort(self.words[idx_b])
        column = column[word_order]
        idx_b = idx_b[word_order]
        words_a = self.words[idx_a]
        words_b = self.words[idx_b]
        starts = np.searchsorted(words_b, words_a)
        counts = np.searchsorted(words_b, words_a, "right") - starts

        is_dense = counts > _DENSITY_THRESHOLD * len(b)
        dense_starts, unique_idx, dense_col = np.unique(
            starts[is_dense], return_index=True, return_inverse=True
        )
        left = np.zeros((len(a), len(dense_starts)))
        right = np.zeros((len(b), len(dense_starts)))
        left[row[is_dense], dense_col] = self.weights[idx_a[is_dense]]
        dense_col, matches = _expand_ranges(dense_starts, counts[is_dense][unique_idx])
        right[column[matches], dense_col] = self.weights[idx_b[matches]]
        sq_norm_a, sq_norm_b = (
            self.square[x] + (self.point[x] ** 2).sum(axis=1) for x in (a, b)
        )
        left = np.column_stack(
            [-2 * left, -2 * self.point[a], sq_norm_a, np.ones(len(a))]
        )
        sq_distances = (
            left @ np.column_stack([right, self.point[b], np.ones(len(b)), sq_norm_b]).T
        )

        term_idx, matches = _expand_ranges(starts, np.where(is_dense, 0, counts))
        products = self.weights[idx_a[term_idx]] * self.weights[idx_b[matches]]
        np.add.at(
            sq_distances.ravel(),
            row[term_idx] * len(b) + column[matches],
            -2 * products,
        )
        return sq_distances

    def _terms(self, items: np.ndarray) -> _Pairs:
        """Return each term's parent index in `items` and its index in the flat term arrays."""
        return _expand_ranges(self.start[items], self.length[items])


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> _Pairs:
    """Expand (start, count) ranges into parallel arrays of range indices and element indices."""
    range_idx = np.repeat(np.arange(len(starts)), counts)
    return range_idx, (starts + counts - np.cumsum(counts))[range_idx] + np.arange(
        len(range_idx)
    )


def _iter_runs(sorted_values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values in a sorted array."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts, len(sorted_values)]))
