"""Naive reference implementations of the operators, used to compute expected results."""

import hashlib
import os
import struct
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpora import split_words


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def simhash(text: str, shingle_size: int, weight_fn=lambda shingle: 1) -> int:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    weights = np.array([weight_fn(shingle) for shingle in shingles])
    return sum(
        1 << b
        for b in range(64)
        if np.where(hashes >> b & 1, weights, -weights).sum() > 0
    )


def connected_components(keys, max_distance: int) -> list[set[int]]:
    components = []
    for key in set(keys):
        adjacent = [
            c
            for c in components
            if any((key ^ other).bit_count() <= max_distance for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {key}.union(*adjacent)
        ]
    return components


@cache
def _shingle_fingerprint(text: str | None) -> int:
    return simhash((text or "").encode().lower().decode(), 3)


def near_duplicate_groups(rows) -> list[list[tuple]]:
    """Return each group's `(doc_id, text, fingerprint)` rows, by ascending id with nulls last."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    docs = [(doc_id, text, _shingle_fingerprint(text)) for doc_id, text in sorted_rows]
    return [
        [d for d in docs if d[2] in keys]
        for keys in connected_components((d[2] for d in docs), 3)
    ]


def remove_repeated_windows(rows, window_size: int) -> list[list[str]]:
    """Return each row's words, excluding n-grams that occur in a document with a lower id."""

    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids, remaining_words = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + window_size))
        remaining_words.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return remaining_words
