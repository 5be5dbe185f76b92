"""Byte-level BPE encoding and decoding from a table of merge ranks, matching tiktoken's output.

Both operations stream batches of documents through Python workers and require no shuffle.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelmeter.llm.blocks import (
    as_list,
    build_binary_array,
    flatten_to_bytes,
    split_batches,
)
from reelmeter.llm.columns import select_texts
from reelmeter.llm.fragments import ID_TYPE, FragmentEncoder
from reelmeter.llm.rank_queue import MergeTable, build_token_lookup

# GPT-2's pre-tokenization regex.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_merge_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = GPT2_PATTERN
) -> DataFrame:
    """Tokenize each document and return `doc_id` and `ids`. Null or empty text yields no ids.

    `pattern` must not have capturing groups. Each match is encoded independently, in roughly linear
    time even for very long matches. There are no special tokens.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Other columns
    are ignored.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    table = MergeTable(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encode_strings, table, pattern)
        if pattern == GPT2_PATTERN:
            encode = FragmentEncoder(encode)
        for batch in split_batches(batches, "text"):
            ids = encode(batch["text"]).cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_texts(docs).mapInArrow(encode_batches, "doc_id bigint, ids binary")


def encode_strings(table: MergeTable, pattern: str, strings: pa.Array) -> pa.Array:
    """Encode each string as packed token ids."""
    pre_tokenize = regex.compile(pattern).findall
    pre_tokens = []
    string_offsets = [0]
    for string in as_list(strings):
        pre_tokens += pre_tokenize(string)
        string_offsets.append(len(pre_tokens))
    ids, id_offsets = table.encode(pa.array(pre_tokens, pa.large_binary()))
    return build_binary_array(ids.astype(ID_TYPE), id_offsets[string_offsets])


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's token ids and return `doc_id`, `ids` and the `decoded` bytes.

    Null ids decode to empty bytes, and an out-of-vocabulary id raises an error. A complete document
    decodes to valid UTF-8, but a piece of one may end in the middle of a character.
    """
    token_lookup = build_token_lookup(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            packed_ids, row_offsets = flatten_to_bytes(batch["ids"])
            ids = packed_ids.view(ID_TYPE)
            if (ids >= len(token_lookup)).any() or (
                tokens := token_lookup.take(ids)
            ).null_count:
                raise ValueError("an id is not in the vocabulary")
            data, token_offsets = flatten_to_bytes(tokens)
            decoded = build_binary_array(
                data, token_offsets[row_offsets // ID_TYPE.itemsize]
            )
            yield batch.append_column("decoded", decoded.cast(pa.binary()))

    rows = encoded.selectExpr("bigint(doc_id) as doc_id", "ids")
    return rows.mapInArrow(decode_batches, "doc_id bigint, ids binary, decoded binary")
