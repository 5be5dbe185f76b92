"""Tokenize documents using a `tokenizer.json` file from the `tokenizers` library."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelmeter.llm.blocks import (
    as_list,
    build_binary_array,
    flatten_to_bytes,
    split_batches,
)
from reelmeter.llm.columns import select_texts
from reelmeter.llm.fragments import ID_TYPE, FragmentEncoder

_WORDS_PER_CALL = 256
# Matches a fragment of letters, punctuation and whitespace with no trailing whitespace.
_WORD_PATTERN = r"^[\pL\pP\s]*[\pL\pP]$"

_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
# The GPT-2 and CLIP normalizers and pre-tokenizers, for which `FragmentEncoder` is exact.
_WORD_SPLITTING_CONFIGS = (
    (None, {**_BYTE_LEVEL_CONFIG, "use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {
                        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                    },
                    "behavior": "Removed",
                    "invert": True,
                },
                {**_BYTE_LEVEL_CONFIG, "use_regex": False},
            ],
        },
    ),
)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, in input order and without a shuffle.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    If given, `end_id` is appended to every document, including null or empty ones. The tokenizer
    file is read on the driver and serialized with the tasks.
    """
    tokenize_batches = make_batch_tokenizer(tokenizer_file, end_id)
    return select_texts(docs).mapInArrow(tokenize_batches, "doc_id bigint, ids binary")


def make_batch_tokenizer(
    tokenizer_file: str, end_id: int | None
) -> Callable[[Iterator], Iterator]:
    """Build the function that `tokenize` applies to each partition's Arrow batches."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    splits_on_words = _splits_on_words(json.loads(tokenizer_json))
    suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(tokenizer_json, splits_on_words)
        for batch in split_batches(batches, "text"):
            ids = encode(batch["text"]).cast(pa.binary())
            ids = pc.binary_join_element_wise(ids, suffix, b"")
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return tokenize_batches


def _splits_on_words(config: dict) -> bool:
    return (
        config["normalizer"],
        config["pre_tokenizer"],
    ) in _WORD_SPLITTING_CONFIGS and all(
        token["special"] for token in config["added_tokens"]
    )


def _make_encoder(
    tokenizer_json: str, splits_on_words: bool
) -> Callable[[pa.Array], pa.Array]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if splits_on_words:
        return FragmentEncoder(partial(_encode_fragments, tokenizer))
    return partial(_encode_strings, tokenizer)


def _encode_strings(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    """Encode each string as token ids, using `encode_batch_fast` to avoid computing offsets."""
    encodings = (
        tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
        for string in as_list(strings)
    )
    return pa.array(
        [np.array(e.ids, ID_TYPE).tobytes() for e in encodings], pa.large_binary()
    )


def _encode_fragments(tokenizer: Tokenizer, fragments: pa.Array) -> pa.Array:
    is_word = pc.match_substring_regex(fragments, _WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    word_ids = _encode_words(tokenizer, fragments.filter(is_word))
    non_word_ids = _encode_strings(tokenizer, fragments.filter(~is_word))
    indices = (
        np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word)) - 1
    )
    return pa.concat_arrays([word_ids, non_word_ids]).take(indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words in digit-delimited batches, matching `_encode_strings` at half the cost.

    A digit between words is a separate token, so its id marks the end of each word.
    """
    word_list = as_list(words)
    starts = range(0, len(word_list), _WORDS_PER_CALL)
    joined = [
        "0",
        *(
            "0".join(word_list[start : start + _WORDS_PER_CALL]) + "0"
            for start in starts
        ),
    ]
    ids = flatten_to_bytes(_encode_strings(tokenizer, pa.array(joined)))[0].view(
        ID_TYPE
    )
    delimiter_idx = np.flatnonzero(ids == ids[:1])
    if len(delimiter_idx) != len(words) + 1:
        # Fall back to one call per word: the vocabulary has no standalone token for the digit.
        return _encode_strings(tokenizer, words)
    return build_binary_array(
        np.delete(ids, delimiter_idx), delimiter_idx - np.arange(len(delimiter_idx))
    )
