import random
import zlib
from collections import defaultdict
from functools import cache

import pytest

from reelmeter.llm import queries
from reelmeter.llm.bin_completion import best_fit_decreasing, pack_bins
from reelmeter.llm.packing import split_into_pieces, assemble_sequences, pack_pieces
from tests.llm import plain
from tests.support import assert_same_rows, make_dataframe


def min_bin_count(lengths, capacity: int) -> int:
    @cache
    def solve_subset(mask: int) -> tuple[int, int]:
        candidates = []
        for index, length in enumerate(lengths):
            if mask >> index & 1:
                n_bins, bin_load = solve_subset(mask ^ 1 << index)
                fits = bin_load + length <= capacity
                candidates.append(
                    (n_bins, bin_load + length) if fits else (n_bins + 1, length)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset((1 << len(lengths)) - 1)[0]


def expected_pieces(corpus) -> list[tuple]:
    pieces = []
    for doc_id, text in corpus:
        ids = [*plain.token_ids("byte_bpe_50k.json", text), 2]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(stop - 1024, 0)
            checksum = zlib.crc32(plain.pack_token_ids(ids[start:stop]))
            pieces.append((doc_id, piece_index, start, stop - start, checksum))
    return pieces


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def test_packing_covers_each_token_once_and_is_no_worse_than_best_fit(
    spark, corpus_dir, corpus
):
    rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(corpus))
    assert count_gapless_sequences(rows, 1024) <= len(
        best_fit_decreasing([row.length for row in rows], 1024)
    )


def test_completed_search_is_optimal():
    rng, n_improved = random.Random(1), 0
    for _ in range(600):
        capacity = rng.choice([10, 31, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = pack_bins(lengths, capacity, max_steps=10**7)
        assert sorted(length for contents in bins for length in contents) == sorted(
            lengths
        )
        assert all(sum(contents) <= capacity for contents in bins)
        assert len(bins) == min_bin_count(lengths, capacity)
        n_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert n_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 500, 300_000])
def test_step_limited_search_packs_all_items(max_steps):
    rng = random.Random(2)
    lengths = [rng.randint(200, 520) for _ in range(3000)]
    bins = pack_bins(lengths, 1024, max_steps)
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert max(map(sum, bins)) <= 1024
    assert len(bins) <= len(best_fit_decreasing(lengths, 1024)) - (
        30 if max_steps > 500 else 0
    )


def test_assembled_sequences_preserve_token_ids(spark):
    rng = random.Random(3)
    sizes = [rng.choice([7, rng.randint(1, 40)]) for _ in range(300)]
    docs = [
        (n, plain.pack_token_ids([70_000 + n] * size)) for n, size in enumerate(sizes)
    ]
    tokenized = make_dataframe(
        spark, "doc_id bigint, ids binary", [*docs, (-1, None), (-2, b"")]
    )
    pieces = split_into_pieces(tokenized, 16).selectExpr(
        "*", "0 as offset", "1 as number", "2 as row"
    )
    packed = pack_pieces(pieces, 16, group_size=50)
    count_gapless_sequences(packed.collect(), 16)
    ids_by_doc = defaultdict(bytes)
    for row in assemble_sequences(packed).collect():
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 16]):
            ids_by_doc[doc_id] += row.ids[4 * start : 4 * end]
    assert ids_by_doc == dict(docs)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="must fit a sequence"):
        pack_pieces(make_dataframe(spark, "length bigint", [(length,)]), 16)
