"""Index the words in a batch of texts as flat arrays for n-gram hashing and word removal."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmeter.llm.blocks import (
    as_list,
    build_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
)

# Odd 64-bit multipliers with well-mixed bits, from SplitMix64.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordBlock:
    """The words in a batch of texts, split on ASCII whitespace and indexed consecutively.

    For each word, `row` is the index of its text and `position` is its index within that text.
    `n_words` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._data, self._bounds = flatten_to_bytes(texts)
        in_word = (self._data != ord(" ")) & (self._data - np.uint8(ord("\t")) > 4)
        is_boundary = np.concatenate([[True], ~in_word])
        is_boundary[self._bounds] = True
        self._starts = np.flatnonzero(in_word & is_boundary[:-1])
        first_word_idx = np.searchsorted(self._starts, self._bounds)
        self.n_words = np.diff(first_word_idx)
        self.row = np.repeat(np.arange(len(texts)), self.n_words)
        self.position = np.arange(len(self.row)) - first_word_idx[self.row]

    def fits(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a complete `size`-word n-gram within their text."""
        return self.position + size <= self.n_words[self.row]

    def covered(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words covered by the `size`-word n-grams at `starts`.

        `starts` must not contain duplicates.
        """
        deltas = np.zeros(len(self.row) + 2 * size, np.int32)
        deltas[starts + size] += 1
        deltas[starts + 2 * size] -= 1
        return np.cumsum(deltas)[size:-size] > 0

    def hashes(self, starts: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
        """Return a signed 64-bit hash of the `size`-word n-gram at each start. `seed` is 0 or 1."""
        state = np.zeros(len(starts), np.uint64)
        for offset in range(size if len(starts) else 0):
            state ^= self._word_hashes[offset:][starts]
            state *= _HASH_MULTIPLIERS[seed]
            state ^= state >> np.uint64(29)
        return state.view(np.int64)

    def listed(
        self, starts: np.ndarray, hashes: np.ndarray, hashes_by_row: pa.Array
    ) -> np.ndarray:
        """Return the `starts` whose hash appears in their text's list in `hashes_by_row`."""
        rows = pc.list_parent_indices(hashes_by_row).to_numpy()
        lookup_keys = _combine_hash_and_row(hashes_by_row.flatten().to_numpy(), rows)
        is_match = pc.is_in(
            _combine_hash_and_row(hashes, self.row[starts]), lookup_keys
        )
        return starts[is_match.to_numpy(zero_copy_only=False)]

    def texts_without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        removed_idx = np.flatnonzero(is_removed)
        starts = self._starts[removed_idx]
        next_starts = np.append(self._starts, len(self._data))[removed_idx + 1]
        ends = np.minimum(next_starts, self._bounds[self.row[removed_idx] + 1])
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        offsets = (
            self._bounds
            - sizes_to_offsets(ends - starts)[np.searchsorted(starts, self._bounds)]
        )
        texts = build_binary_array(self._data[keep_mask], offsets).cast(
            self._texts.type
        )
        return pc.if_else(self._texts.is_valid(), texts, self._texts)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        untrimmed = build_binary_array(
            self._data, np.append(self._starts, len(self._data))
        )
        words = pc.ascii_rtrim_whitespace(untrimmed.view(pa.large_string()))
        words = words.view(pa.large_binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(words.dictionary)), np.uint64
        )
        return vocab_hashes[words.indices.to_numpy()]


def _combine_hash_and_row(hashes: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Combine each hash and row index into a single lookup key."""
    return pa.array(
        hashes.view(np.uint64) + rows.astype(np.uint64) * _HASH_MULTIPLIERS[0]
    )
