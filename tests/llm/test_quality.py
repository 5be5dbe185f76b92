import random
from collections import Counter

import duckdb
import pytest

from reelmeter.llm import queries, queries_sql
from reelmeter.llm.quality import (
    QualityRule,
    evaluate_document_quality,
    filter_by_quality,
)
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import assert_same_rows, get_physical_plan, records


def test_counts_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"create view documents as from '{corpus_dir}/documents.parquet'"
    )
    expected = connection.sql(queries_sql.BASE_QUALITY_COUNTS)
    report = queries.quality_report(spark, corpus_dir)
    assert_same_rows(report.select(*expected.columns), expected.fetchall())
    assert report.filter("kept and base_failed").isEmpty()


def test_overlapping_windows_do_not_double_count_repeated_words(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=n % 60))) for n in range(300)]

    def count_repeated_words(words):
        windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(windows)
        return len(
            {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        )

    actual = evaluate_document_quality(documents(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert_same_rows(
        actual, [(n, count_repeated_words(split_words(text))) for n, text in rows]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic text; each variant intentionally violates exactly one rule.
    words = generate_text(random.Random(2), 90).split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 90, 6)]
    failing_texts = {
        "n_words": " ".join(words[:19]),
        "repeated_word_share": " ".join(words + words[:30]),
        "mean_word_length": " ".join(w if len(w) < 4 else w * 3 for w in words),
        "symbols_per_word": " ".join(w if len(w) < 4 else f"{w}#" for w in words),
        "capital_share": " ".join(words).upper(),
        "alphabetic_word_share": " ".join(
            f"{w} {n + 1000}" for n, w in enumerate(words)
        ),
        "stop_word_share": " ".join(f"x{w}" for w in words),
        "doubled_word_share": " ".join(f"{w} {w}" for w in words),
        "duplicate_line_share": "\nmenu\nmenu\n".join(lines),
        "bullet_line_share": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_share": "\r\n".join(f"{line}…" for line in lines),
    }
    docs = documents(
        spark, list(enumerate(["\n".join(lines), None, *failing_texts.values()]))
    )
    expected = [[], ["n_words"], *([rule_name] for rule_name in failing_texts)]
    assert_same_rows(
        evaluate_document_quality(docs).select("doc_id", "broken_rules"),
        enumerate(expected),
    )
    assert filter_by_quality(docs).collect() == docs.filter("doc_id = 0").collect()


def test_rules_and_stop_words_are_configurable(spark):
    docs = documents(spark, [(1, "it's b"), (2, "it's b c"), (3, "")])
    filtered = filter_by_quality(
        docs, [QualityRule("stop_word_share", at_least=0.5)], ["it's", "\\"]
    )
    assert_same_rows(filtered.select("doc_id"), [(1,), (3,)])
    assert filter_by_quality(docs, [], []).count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty", at_least=1)


def test_filter_decisions_agree_with_labels(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in records(data_dir, "labels")}
    report = queries.quality_report(spark, data_dir).filter("not base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in report if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_report_plan_prunes_columns_and_has_no_shuffles_or_python_udfs(spark, data_dir):
    plan = get_physical_plan(queries.quality_report(spark, data_dir))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
