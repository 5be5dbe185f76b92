import pytest

import corpus_pipeline
from reelmeter.llm import queries
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, documents, split_words
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.support import assert_same_rows, to_tuples


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read_documents(spark, corpus_dir).dtypes
        for df in stage_outputs
    )
    filtered, deduped, passage_deduped = (
        to_tuples(df.select("doc_id", "text")) for df in stage_outputs
    )

    passing_ids = (
        queries.quality_report(spark, corpus_dir).filter("kept").select("doc_id")
    )
    assert_same_rows([row[:1] for row in filtered], passing_ids)
    assert_same_rows(
        deduped, [group[0][:2] for group in plain.near_duplicate_groups(filtered)]
    )
    assert_same_rows(
        [(doc_id, split_words(text)) for doc_id, text in passage_deduped],
        [
            (row[0], words)
            for row, words in zip(deduped, plain.remove_repeated_windows(deduped, 13))
        ],
    )
    assert stage_outputs[-1].filter("not n_chars <=> length(text)").isEmpty()
    assert_same_rows([row[:5] for row in pieces], expected_pieces(passage_deduped))
    count_gapless_sequences(pieces, 1024)


def test_stages_handle_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert result.collect()
        assert name == "packing" or result.dtypes == docs.dtypes


def test_interrupted_run_resumes_but_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "prepared")
    calls = []

    def flaky_stage(spark, docs, sf_dir):
        calls.append(docs.first().text)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return docs.selectExpr("doc_id", "concat(text, '+') as text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", flaky_stage), ("two", flaky_stage)]
    )
    writer = documents(spark, [(1, "a")]).write.mode("append")
    writer.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    for _ in range(2):
        assert to_tuples(corpus_pipeline.run(spark, data_dir, output_dir)) == [
            (1, "a++")
        ]
        assert calls == ["a", "a+", "a+"]

    writer.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(spark, data_dir, output_dir)
