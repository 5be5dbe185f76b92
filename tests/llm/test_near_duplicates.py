import numpy as np
import pytest

from reelmeter.llm import queries
from reelmeter.llm.hamming_trie import HammingTrie
from reelmeter.llm.near_duplicates import drop_near_duplicates, trie_self_join
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, documents
from tests.llm.test_fingerprints import make_clustered_keys, to_signed_int64
from tests.support import assert_same_rows, make_dataframe


def test_groups_match_all_pairs_comparison(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", group[0][0])
        for group in plain.near_duplicate_groups(corpus)
        for doc_id, _, fingerprint in group
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("budget", [0, 1, 3, 6, 64])
def test_trie_traversal_finds_each_close_pair_exactly_once(budget):
    keys = sorted(set(make_clustered_keys(budget)))
    trie = HammingTrie(np.array(keys, np.uint64))
    batches = trie.close_keys(np.flatnonzero(trie.size > 1), budget)
    actual = [
        sorted(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    pairs = ([i, j] for j in range(len(keys)) for i in range(j))
    expected = ([i, j] for i, j in pairs if (keys[i] ^ keys[j]).bit_count() <= budget)
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("subtree_size", [25, 10_000])
def test_self_join_preserves_connectivity_across_subtrees(spark, subtree_size):
    keys = set(make_clustered_keys(seed=5))
    fingerprints = make_dataframe(
        spark, "fingerprint bigint", [(to_signed_int64(key),) for key in keys]
    )
    adjacency = {key: set() for key in keys}
    for src, dst in trie_self_join(fingerprints, 3, subtree_size).collect():
        adjacency[src % 2**64].add(dst % 2**64)
    for component in plain.connected_components(keys, 3):
        for key in component:
            assert adjacency[key] <= component
            assert all(
                adjacency[key] & adjacency[k]
                for k in component
                if 0 < (key ^ k).bit_count() <= 3
            )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [(*group[0][:2], "head") for group in plain.near_duplicate_groups(rows)]
    assert_same_rows(deduped.select("doc_id", "text", "head"), expected)
