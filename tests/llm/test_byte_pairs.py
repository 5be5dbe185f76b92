import random
import time

import pyarrow as pa
import pytest
import tiktoken

from reelmeter.llm import queries
from reelmeter.llm.byte_pairs import (
    GPT2_PATTERN,
    decode_documents,
    encode_documents,
    encode_strings,
    read_merge_ranks,
)
from reelmeter.llm.rank_queue import MergeTable
from tests.llm import plain
from tests.llm.corpora import documents
from tests.llm.test_tokenizing import make_edge_case_texts
from tests.support import assert_same_rows, make_dataframe


def make_reference_encoder(ranks, pattern=GPT2_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: plain.pack_token_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def ranks():
    return read_merge_ranks(plain.tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, corpus, ranks):
    encode = make_reference_encoder(ranks)
    expected = [
        (
            doc_id,
            len(encode(text)) // 4,
            plain.sha256(encode(text)),
            plain.sha256(text or ""),
        )
        for doc_id, text in corpus
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("pattern", [GPT2_PATTERN, r"[^\n]+|\n"])
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_and_full_vocabulary_match_tiktoken(spark, name, pattern):
    merge_ranks = read_merge_ranks(plain.tokenizer_path(name))
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(5000),
                *(t.decode(errors="ignore") for t in merge_ranks),
            ]
        )
    )
    encode = make_reference_encoder(merge_ranks, pattern)
    actual = encode_documents(documents(spark, rows), merge_ranks, pattern)
    assert_same_rows(actual, [(doc_id, encode(text)) for doc_id, text in rows])


@pytest.mark.parametrize("seed", range(40))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(50)}
    )
    rng.shuffle(merged_tokens)
    merge_ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + merged_tokens)
    }
    texts = ["".join(rng.choices("aabc", k=rng.randint(0, 40))) for _ in range(200)]
    actual = encode_strings(MergeTable(merge_ranks), ".+", pa.array(texts))
    assert actual.to_pylist() == list(
        map(make_reference_encoder(merge_ranks, ".+"), texts)
    )


def test_long_pre_token_encodes_in_near_linear_time(ranks):
    table, rng = MergeTable(ranks), random.Random(1)
    texts = ["a" * 1_000_001, "".join(rng.choices("acgt", k=1_000_000))]
    start = time.process_time()
    encoded = encode_strings(table, GPT2_PATTERN, pa.array(texts)).to_pylist()
    assert time.process_time() - start < 20
    tokens = list(ranks)
    for ids, text in zip(encoded, texts, strict=True):
        assert b"".join(tokens[i] for i in memoryview(ids).cast("I")).decode() == text


def test_decode_accepts_null_ids_and_rejects_unknown_ids(spark, ranks):
    def decode(ids):
        encoded = make_dataframe(spark, "doc_id bigint, ids binary", [(1, ids)])
        return decode_documents(encoded, ranks).first()

    assert decode(None).decoded == b""
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode(plain.pack_token_ids([len(ranks)]))
