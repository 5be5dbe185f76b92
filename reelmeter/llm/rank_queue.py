"""Byte-pair encoding (BPE) merges using a bucket queue keyed by merge rank.

A naive encoder rescans a pre-token for its best pair after every merge, which is quadratic in its
length. Here tokens form a linked list, pairs are bucketed by rank, and a hierarchical bitmap finds
the lowest non-empty bucket. Many pre-tokens share one queue, so an entire bucket is merged in a
few vectorized operations.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmeter.llm.blocks import flatten_to_bytes, sizes_to_offsets, mark_run_starts

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of linked-list positions, keyed by rank.

    The bottom bitmap level sets one bit per non-empty bucket. Each higher level sets one bit per
    nonzero word in the level below.
    """

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ranks of `n_ranks` or higher."""
        order = np.flatnonzero(ranks < self._n_ranks)
        order = order[np.argsort(ranks[order])]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for level in self._levels:
                    index, bit = divmod(index, _WORD_BITS)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, with one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * _WORD_BITS + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return an array of token bytes indexed by token id, with nulls for unused ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        pa.large_binary(),
    )


class MergeTable:
    """A lookup table from token pairs to merge ranks. A token's id equals its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        # Sentinel for both an unmergeable pair and the separator between pre-tokens.
        self._none = max(ranks.values()) + 1
        self._tokens = build_token_lookup(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pair_ranks = {
            self._key(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pair_ranks[self._key(self._none, self._none)] = self._none
        self._keys = np.array(sorted(pair_ranks))
        self._ranks = np.array(
            [pair_ranks[key] for key in self._keys.tolist()], np.int32
        )

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets. Pre-tokens in the vocabulary skip merging."""
        vocab_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(self._none).to_numpy()
        )
        needs_merge = vocab_ids == self._none
        merged_ids, offsets = self._merge(
            *flatten_to_bytes(pre_tokens.filter(needs_merge))
        )
        sizes = np.ones(len(vocab_ids), np.int64)
        sizes[needs_merge] = np.diff(offsets)
        ids = np.repeat(vocab_ids, sizes)
        ids[ids == self._none] = merged_ids
        return ids, sizes_to_offsets(sizes)

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pre-tokens at `offsets` in `data`, and return the token ids and their offsets.

        Within a pre-token the lowest rank merges first, and ties go to the leftmost pair.
        """
        token_ids = np.insert(self._byte_ids[data], offsets, self._none)
        separator_pos = offsets + np.arange(len(offsets))
        positions = np.arange(len(token_ids), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        is_active = token_ids != self._none
        # Rank of the pair starting at each position. Queue entries with another rank are stale.
        pair_ranks = self._rank(token_ids[:-1], token_ids[1:])
        queue = RankQueue(self._none)
        queue.push(positions[:-1], pair_ranks)

        while queue:
            rank, left_pos = queue.pop()
            left_pos = np.sort(left_pos[pair_ranks[left_pos] == rank])
            if not len(left_pos):
                continue
            left_pos = left_pos[mark_run_starts(left_pos)]
            if self._is_overtaken(
                rank,
                token_ids[prev_pos[left_pos]],
                token_ids[next_pos[next_pos[left_pos]]],
            ):
                is_leftmost = mark_run_starts(np.searchsorted(separator_pos, left_pos))
                queue.push(left_pos[~is_leftmost], pair_ranks[left_pos[~is_leftmost]])
                left_pos = left_pos[is_leftmost]
            left_pos = _drop_overlapping_pairs(left_pos, next_pos)
            right_pos = next_pos[left_pos]
            token_ids[left_pos], pair_ranks[right_pos], is_active[right_pos] = (
                rank,
                self._none,
                False,
            )
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
            pair_ranks[changed_pos] = new_ranks = self._rank(
                token_ids[changed_pos], token_ids[next_pos[changed_pos]]
            )
            queue.push(changed_pos, new_ranks)
        return token_ids[is_active], np.cumsum(is_active)[separator_pos]

    def _is_overtaken(
        self, rank: int, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> bool:
        """Return whether a merge at `rank` can create a pair with a lower rank.

        That pair would have to merge before the rest of the bucket. This doesn't happen with
        trained vocabularies, but can with edited ones.
        """
        min_rank = min(
            self._rank(np.append(prev_ids, rank), rank).min(),
            self._rank(rank, next_ids).min(),
        )
        return min_rank < rank

    def _key(self, left, right):
        return left * np.int64(self._none + 1) + right

    def _rank(self, left, right) -> np.ndarray:
        keys = self._key(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self._none)


def _drop_overlapping_pairs(left_pos: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as `aaaaa`, starting from the left."""
    overlaps = left_pos[1:] == next_pos[left_pos[:-1]]
    if not overlaps.any():
        return left_pos
    index = np.arange(len(left_pos))
    run_start = np.maximum.accumulate(np.where(np.insert(overlaps, 0, False), 0, index))
    return left_pos[(index - run_start) % 2 == 0]
