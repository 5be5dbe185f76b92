import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmeter.llm import queries
from reelmeter.llm.numbering import add_row_numbers
from reelmeter.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_edge_case_documents, documents
from tests.support import assert_same_rows, make_dataframe


def make_varied_documents(n_rows: int) -> list[tuple[int, str]]:
    """Generate synthetic documents that vary widely in length and bytes per word."""
    rng = random.Random(n_rows)
    return [
        (
            n,
            f"{n} "
            + f"{'x' * rng.choice([1, 4, 12])} " * int(rng.lognormvariate(3, 1)),
        )
        for n in range(n_rows)
    ]


def shard_skew_ratio(shards, agg_expr: str) -> float:
    """Return the ratio of the largest shard to the smallest, as measured by `agg_expr`."""
    totals = [
        total for _, total in shards.groupBy("shard").agg(F.expr(agg_expr)).collect()
    ]
    return max(totals) / min(totals)


def test_each_document_gets_one_slot_and_duplicates_are_colocated(
    spark, corpus_dir, corpus
):
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    slots_by_shard = defaultdict(list)
    rows_by_checksum = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        rows_by_checksum[row.text_crc32].append(row)
    assert set(slots_by_shard) <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_bytes = sum(row.size for row in rows) / 16
    for group in rows_by_checksum.values():
        assert (
            len({row.shard for row in group}) == 1
            or sum(r.size for r in group) > shard_bytes
        )


@pytest.mark.parametrize("lot_size", [1500, 100_000])
def test_shards_are_balanced_by_bytes_tokens_and_rows(spark, lot_size):
    shards = assign_shards(
        documents(spark, make_varied_documents(20_000)), 7, lot_size=lot_size
    )
    for agg_expr in ("sum(size)", "sum(n_tokens)", "count(*)"):
        assert shard_skew_ratio(shards, agg_expr) < 1.02, agg_expr


@pytest.mark.parametrize(
    ("text", "n_copies"),
    [("hot " * 60, 10_000), (None, 10_000), ("hot " * 40, 1100)],
    ids=["beyond a shard", "many rows but few bytes", "most of a shard"],
)
def test_large_duplicate_group_does_not_skew_shard_bytes(spark, text, n_copies):
    rows = make_varied_documents(20_000) + [(-1, text)] * n_copies
    shards = assign_shards(documents(spark, rows), 16)
    assert shards.count() == len(rows)
    assert shard_skew_ratio(shards, "sum(size)") < 1.02


def test_group_key_and_token_count_are_configurable(spark):
    docs = documents(spark, make_varied_documents(600))
    token_count = F.expr("nullif(doc_id % 5, 0)")
    group_key = F.expr("nullif(doc_id % 100, 0)")
    shards = assign_shards(
        docs, 4, group_key, token_count, carry=(group_key.alias("key"),)
    )
    assert shards.select("key", "shard").distinct().count() == 100
    assert shards.agg(F.sum("n_tokens")).first()[0] == 1200


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["awkward", "empty"]
)
def test_shard_files_contain_full_rows_in_slot_order(spark, tmp_path, rows):
    docs = documents(spark, rows).selectExpr("*", "'old' as shard", "'old' as slot")
    write_shards(docs, str(tmp_path / "shards"), 3)
    shards = [
        [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == (3 if rows else 0)
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    actual = [
        (row["doc_id"], row["text"], row["number"]) for shard in shards for row in shard
    ]
    assert_same_rows(actual, [(*row, "number") for row in rows])


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 13)
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 1, 1, 2, rng.randint(3, 40)]), n) for n in range(900)]
    actual = add_row_numbers(
        make_dataframe(spark, "key int, value int", rows), "key", ["value"], "place"
    )
    assert_same_rows(
        actual, [(k, n, sum(other == k for other, _ in rows[:n])) for k, n in rows]
    )
