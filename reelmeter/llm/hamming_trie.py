"""The task-local part of the fingerprint trie self-join, which traverses the lower levels."""

from collections.abc import Iterator

import numpy as np

# Maximum node pairs per step. The traversal is depth-first, so this bounds its memory usage.
_PAIRS_PER_STEP = 1 << 15


class HammingTrie:
    """A path-compressed binary trie over sorted, distinct, unsigned 64-bit `keys`.

    Node 0 is the root. Each node covers `size` keys starting at index `first`, and `known` masks
    the bits on which they all agree. The children of an internal node are `child` and `child + 1`.
    """

    def __init__(self, keys: np.ndarray):
        n_nodes = 2 * len(keys) - 1
        self.first = np.zeros(n_nodes, np.int32)
        self.size = np.full(n_nodes, len(keys), np.int32)
        self.child = np.zeros(n_nodes, np.int32)

        levels, level, n_allocated = [], np.arange(1), 1
        while len(parents := level[self.size[level] > 1]):
            start = self.first[parents]
            end = self.first[parents] + self.size[parents]
            shift = _highest_bit(keys[start] ^ keys[end - 1])
            split = np.searchsorted(keys, keys[end - 1] >> shift << shift)
            level = np.arange(n_allocated, n_allocated + 2 * len(parents))
            self.child[parents] = level[::2]
            self.first[level] = np.column_stack([start, split]).ravel()
            self.size[level] = np.column_stack([split - start, end - split]).ravel()
            levels.append(parents)
            n_allocated += len(level)

        self.bits = keys[self.first]
        self.known = ~np.zeros(n_nodes, np.uint64)
        for parents in reversed(levels):
            left = self.child[parents]
            right = self.child[parents] + 1
            matching_bits = ~(self.bits[left] ^ self.bits[right])
            self.known[parents] = self.known[left] & self.known[right] & matching_bits

    def close_keys(
        self, branch_nodes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for keys within Hamming distance `max_distance`.

        Only pairs whose lowest common ancestor is in `branch_nodes` are considered. Nodes are
        traversed in pairs, expanding the larger one first. The lower bound on their distance never
        decreases, so a pair is pruned as soon as that bound exceeds `max_distance`.
        """
        stack = [(self.child[branch_nodes], self.child[branch_nodes] + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_STEP:
                mid = len(left) // 2
                stack += [(left[:mid], right[:mid]), (left[mid:], right[mid:])]
                continue
            diff_bits = (
                (self.bits[left] ^ self.bits[right])
                & self.known[left]
                & self.known[right]
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            left = left[within_distance]
            right = right[within_distance]
            larger = np.where(self.size[left] >= self.size[right], left, right)
            smaller = left + right - larger
            is_leaf_pair = self.size[larger] == 1
            if is_leaf_pair.any():
                yield self.first[larger[is_leaf_pair]], self.first[
                    smaller[is_leaf_pair]
                ]
            if not is_leaf_pair.all():
                children = self.child[larger[~is_leaf_pair]]
                smaller = smaller[~is_leaf_pair]
                stack.append(
                    (np.concatenate([children, children + 1]), np.tile(smaller, 2))
                )


def find_connected_keys(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys with a match within `max_distance`, and each one's component representative.

    Keys are matched across the two subtrees, or within `left` if `right` is None. Matches are
    merged incrementally with union-find, so a dense cluster produces one output row per key rather
    than one per pair.
    """
    keys = np.sort(
        (left if right is None else np.concatenate([left, right])).view(np.uint64)
    )
    trie = HammingTrie(keys)
    # Two disjoint subtrees are the two children of their common root.
    branch_nodes = np.flatnonzero(trie.size > 1) if right is None else np.arange(1)
    parents = np.arange(len(keys))
    for left_indices, right_indices in trie.close_keys(branch_nodes, max_distance):
        _union_sets(parents, left_indices, right_indices)
    parents = _find_roots(parents, np.arange(len(keys)))
    has_match = np.bincount(parents)[parents] > 1
    return keys[has_match].view(np.int64), keys[parents[has_match]].view(np.int64)


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return (np.bitwise_count(values) - 1).astype(np.uint64)


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
