"""Cached tokenization, so that each distinct word is encoded only once per task.

Operators exchange token ids in the `ids` column: a binary value of little-endian unsigned 32-bit
integers, which Spark can measure, slice and hash without unpacking it.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from reelmeter.llm.blocks import as_list, build_binary_array, flatten_to_bytes

ID_TYPE = np.dtype("<u4")

# The cache is cleared once it exceeds this size, including Python's per-entry overhead.
_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 120


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(value in members for value in range(256))


_LETTERS = string.ascii_letters.encode()
_IS_LETTER = _build_byte_mask(_LETTERS)
_IS_WORD_TERMINATOR = _build_byte_mask(bytes(range(128)).translate(None, _LETTERS))
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_VISIBLE = _build_byte_mask(
    bytes(range(33, 256)).translate(None, b"\xc2\xe1\xe2\xe3")
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class FragmentEncoder:
    """Encodes texts by splitting them into fragments and caching each fragment's token ids.

    `encode` maps an array of strings to an array of `ids`. It must use GPT-2 pre-tokenization so
    that no token spans a fragment boundary. Boundaries fall after an ASCII letter followed by an
    ASCII non-letter, and before a space followed by a visible character.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = _find_fragment_boundaries(data, text_offsets)
        fragments = build_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = flatten_to_bytes(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return build_binary_array(
            ids, offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        fragments = as_list(distinct_fragments)
        token_ids = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        if cache_misses:
            uncached = distinct_fragments.take(np.array(cache_misses))
            encoded = self._encode(uncached.cast(pa.large_string()))
            for index, ids in zip(cache_misses, as_list(encoded)):
                token_ids[index] = self._known[fragments[index]] = ids
            self._known_bytes += (
                uncached.nbytes + encoded.nbytes + _ENTRY_BYTES * len(uncached)
            )
        return pa.array(token_ids, pa.large_binary())


def _find_fragment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all fragment boundaries, including `text_offsets`."""
    raw = data.tobytes()
    is_letter, ends_word, is_visible = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_LETTER, _IS_WORD_TERMINATOR, _IS_VISIBLE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ends_word[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
