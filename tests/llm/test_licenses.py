import random
import re

import pytest

from reelmeter.llm import queries
from reelmeter.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpora import documents
from tests.support import assert_same_rows

BASE_LICENSE_PHRASES = {
    ("under", "the", "mit", "license"): "mit",
    ("apache", "license", "version", "2"): "apache-2",
    ("cc", "by", "nc"): "cc-by-nc",
}


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def test_report_includes_all_exact_base_phrase_matches(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text in corpus:
        words = split_lowercase_words(text)
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if word == phrase[0] and tuple(words[start : start + len(phrase)]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))
        )
    report = queries.license_report(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in report], expected)
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_match_spans_index_into_original_text(spark):
    # Synthetic notices, some intentionally misspelled.
    cases = {
        "é😀 (Under the\nM1T  Licence)!": [("mit", "Under the\nM1T  Licence", 1, 2)],
        "CC-BY-NC cc_by_nc": [
            ("cc-by-nc", "CC-BY-NC", 0, 0),
            ("cc-by-nc", "cc_by_nc", 3, 0),
        ],
        "Allrights réserved": [("all-rights-reserved", "Allrights réserved", 0, 2)],
        "GNU Genral Public License, version 3": [
            ("gpl-3", "GNU Genral Public License, version 3", 0, 1)
        ],
        "Apache License, Version 1.1; Apache License version 20": [],
        "under the ISC license; acc by nc": [],
    }
    texts = list(cases)
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        text = texts[row.doc_id]
        actual = [
            (m.label, text[m.start : m.end], m.word, m.edits) for m in row.matches
        ]
        assert actual == cases[text]


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_seed_based_fuzzy_search_matches_brute_force(spark, max_edits):
    phrase = "free to use and share"
    rng = random.Random(max_edits)
    rows = []
    for doc_id in range(400):
        # Intentionally corrupt the phrase with random edits.
        chars = list(f"a to {phrase} e re")
        for _ in range(rng.randint(0, 5)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choices(
                "e x", k=rng.randint(0, 1)
            )
        rows.append((doc_id, "".join(chars)))

    def min_edit_distance(text: str) -> int | None:
        words = text.split()
        spans = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
        candidates = (
            span for span in spans if abs(len(span) - len(phrase)) <= max_edits
        )
        return min(
            (d for s in candidates if (d := edit_distance(s, phrase)) <= max_edits),
            default=None,
        )

    actual = scan_licenses(
        documents(spark, rows), [LicenseNotice("free", phrase, max_edits)]
    )
    expected = [(doc_id, min_edit_distance(text)) for doc_id, text in rows]
    assert_same_rows(actual.selectExpr("doc_id", "array_min(matches.edits)"), expected)
    assert actual.filter("size(matches) > 1").isEmpty()
