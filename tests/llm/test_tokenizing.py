import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from reelmeter.llm import fragments
from reelmeter.llm.tokenizing import tokenize
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import assert_same_rows


def make_edge_case_texts(n_texts: int) -> list[str]:
    """Generate random strings from characters that affect pre-tokenizer split boundaries."""
    parts = [*"aAsStz09 '.,<=\n\t\r\x00\x1c\x7f\x85\xa0 　 ̸́éΣİß漢😀½«"]
    parts += ["  ", " ", " ", "'s", "'ll", "the", "<|endoftext|>"]
    rng = random.Random(n_texts)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n_texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(
    spark, settings, monkeypatch, name
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    monkeypatch.setattr(fragments, "_CACHE_BYTES", 200_000)
    rows = list(enumerate([None, *make_edge_case_texts(20_000)]))
    actual_df = tokenize(documents(spark, rows), plain.tokenizer_path(name))
    assert_same_rows(
        actual_df,
        [(n, plain.pack_token_ids(plain.token_ids(name, text))) for n, text in rows],
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(plain.tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.encode_special_tokens = True
    tokenizer.save(str(tmp_path / "other.json"))
    rows = list(enumerate(make_edge_case_texts(300)))
    actual_df = tokenize(documents(spark, rows), str(tmp_path / "other.json"), end_id=9)
    assert_same_rows(
        actual_df,
        [
            (n, plain.pack_token_ids([*tokenizer.encode(text).ids, 9]))
            for n, text in rows
        ],
    )
