import random

import duckdb
import numpy as np
import pytest

from reelmeter.llm import queries, queries_sql, substrings
from reelmeter.llm.substrings import remove_repeated_passages, deduplicate_passages
from tests.llm import plain
from tests.llm.corpora import documents, split_words
from tests.support import assert_same_rows


def test_report_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"create view documents as from '{corpus_dir}/documents.parquet'"
    )
    expected = connection.sql(queries_sql.REPEATED_PASSAGES).fetchall()
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize(("period", "cover"), substrings.DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_detects_full_window_passages_at_any_alignment_and_ignores_shorter_ones(
    spark, settings, window
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    period = substrings.AnchorScheme(window).period
    rows = []
    for length in (window - 1, window):
        for offsets in np.ndindex(period, period):
            passage = [f"p{len(rows)}.{index}" for index in range(length)]
            for offset in offsets:
                padding = [
                    f"o{len(rows)}.{index}" for index in range(offset + len(rows) % 3)
                ]
                rows.append(
                    (len(rows), " ".join(padding[:offset] + passage + padding[offset:]))
                )
    actual = remove_repeated_passages(documents(spark, rows), window).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(
        actual, [(n, window * (n % 2) * (2 * n > len(rows))) for n, _ in rows]
    )


def test_small_vocabulary_texts_match_brute_force(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    rng = random.Random(4)
    doc_ids = [None, *range(-20, 60)]
    rows = [
        (rng.choice(doc_ids), " ".join(rng.choices("ab", k=n % 90))) for n in range(150)
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    expected = [
        (row[0], words)
        for row, words in zip(rows, plain.remove_repeated_windows(rows, 13))
    ]
    assert_same_rows([(row.doc_id, split_words(row.text)) for row in actual], expected)


def test_removes_only_duplicate_passages_and_preserves_other_columns(spark):
    rows = list(
        enumerate([" a b\nc  d ", "\tx\n\na  b c\ny é\n", None, "b c d", "z a b c"], 1)
    )
    docs = documents(spark, rows)
    deduped = deduplicate_passages(docs, window=3)
    assert deduped.dtypes == docs.dtypes
    expected = [rows[0], (2, "\tx\n\ny é\n"), (3, None), (4, ""), (5, "z ")]
    assert_same_rows(
        deduped.select("doc_id", "text", "cut"), [(*row, "cut") for row in expected]
    )


def test_batch_emits_one_unresolved_row_per_hot_key():
    zeros = np.zeros(1000, np.int64)
    doc_ids = np.arange(1000)[::-1] // 2
    rows = substrings._build_occurrence_batch(
        zeros, zeros, doc_ids, settle_first=False
    ).to_pylist()
    assert len(rows) == 500
    assert [row["doc_id"] for row in rows if not row["is_settled"]] == [0]
