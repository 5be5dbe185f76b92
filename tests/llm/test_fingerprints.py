import random

import pytest

from reelmeter.llm.fingerprints import find_hamming_neighbours, fingerprint_documents
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, documents, generate_text
from tests.support import assert_same_rows, make_dataframe, get_physical_plan


def to_signed_int64(key: int) -> int:
    return key - (key >> 63 << 64)


def make_clustered_keys(seed: int, n_clusters: int = 25) -> list[int]:
    """Generate uint64 keys in clusters of varying density, including at both ends of the range."""
    rng, keys = random.Random(seed), []
    for centre in [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(n_clusters)),
    ]:
        flippable_bits = rng.sample(range(64), rng.choice([8, 64]))
        for _ in range(rng.choice([1, 4, 60])):
            keys.append(
                centre
                ^ sum(1 << b for b in rng.sample(flippable_bits, rng.randint(0, 4)))
            )
    return keys


def test_fingerprints_match_weighted_simhash(spark):
    rows = make_edge_case_documents()
    expected = [
        (
            doc_id,
            to_signed_int64(
                plain.simhash(
                    (text or "").lower(), 2, lambda shingle: min(len(shingle), 24)
                )
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(fingerprint_documents(documents(spark, rows)), expected)


def test_passthrough_columns_do_not_collide_with_intermediate_columns(spark):
    actual = fingerprint_documents(
        documents(spark, [(1, None)]), keep=["words", "start", "hash"]
    )
    assert_same_rows(actual, [("words", "start", "hash", 0)])


def test_hamming_distance_grows_with_fraction_of_words_replaced(spark):
    rng = random.Random(1)
    old = generate_text(rng, 2000).split()
    new = generate_text(rng, 2000).upper().replace("A", "x").split()
    rows = [(n, " ".join(new[:n] + old[n:])) for n in (0, 10, 1000, 2000)]
    fingerprints = dict(fingerprint_documents(documents(spark, rows)).collect())
    distances = [
        ((fingerprints[0] ^ fingerprints[n]) % 2**64).bit_count()
        for n in (10, 1000, 2000)
    ]
    assert distances[0] <= 3 < distances[1] < distances[2]


@pytest.mark.parametrize(
    ("radius", "n_blocks", "tile_size"), [(3, 6, 2048), (3, 4, 7), (5, 7, 20)]
)
def test_hamming_neighbours_match_brute_force(spark, radius, n_blocks, tile_size):
    keys = make_clustered_keys(radius + n_blocks)
    fingerprints = make_dataframe(
        spark,
        "fingerprint bigint",
        [(None,), *((to_signed_int64(key),) for key in keys)],
    )
    neighbours = {
        to_signed_int64(key): sorted(
            {to_signed_int64(k) for k in keys if 0 < (key ^ k).bit_count() <= radius}
        )
        for key in keys
    }
    actual = find_hamming_neighbours(fingerprints, radius, n_blocks, tile_size)
    assert_same_rows(actual, [row for row in neighbours.items() if row[1]])


def test_fingerprinting_handles_empty_corpus_and_uses_no_python_udfs(spark):
    fingerprints = fingerprint_documents(documents(spark, []))
    assert (
        fingerprints.collect() == find_hamming_neighbours(fingerprints).collect() == []
    )
    plan = get_physical_plan(fingerprint_documents(documents(spark, [(1, "a")])))
    assert "Python" not in plan and "InArrow" not in plan
