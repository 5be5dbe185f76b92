"""Heuristic document quality rules, compiled from thresholds into a single column expression.

The metrics follow Rae et al. (2021, appendix A). Evaluating a corpus is a single projection of
built-in functions, so it needs no shuffle and no Python worker.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmeter.llm.columns import WHITESPACE_CHAR_CLASS, bind_variable, quoted, words

REPEAT_WINDOW = 8

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())

# Metrics available to rules, as SQL over the counts. A ratio with a zero denominator is null.
QUALITY_METRICS = {
    "n_words": "counts.n_words",
    "mean_word_length": "try_divide(counts.word_chars, counts.n_words)",
    "symbols_per_word": "try_divide(counts.n_symbols, counts.n_words)",
    "capital_share": "try_divide(counts.n_capitals, counts.word_chars)",
    "alphabetic_word_share": "try_divide(counts.n_alphabetic_words, counts.n_words)",
    "stop_word_share": "try_divide(counts.n_stop_words, counts.n_words)",
    "repeated_word_share": "try_divide(counts.n_repeat_words, counts.n_words)",
    "doubled_word_share": "try_divide(counts.n_doubled_words, counts.n_words)",
    "duplicate_line_share": "try_divide(counts.n_dup_lines, counts.n_lines)",
    "bullet_line_share": "try_divide(counts.n_bullet_lines, counts.n_lines)",
    "ellipsis_line_share": "try_divide(counts.n_ellipsis_lines, counts.n_lines)",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric. A document passes if `measure` is within them or is null."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(QUALITY_METRICS)}"
            )

    def is_broken(self) -> str:
        bounds = (("<", self.at_least), (">", self.at_most))
        metric_sql = QUALITY_METRICS[self.measure]
        conditions = [
            f"{metric_sql} {op} double('{bound}')"
            for op, bound in bounds
            if bound is not None
        ]
        return " or ".join(conditions) or "false"


# Length and repetition limits that any usable text must meet.
BASE_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("repeated_word_share", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("capital_share", at_most=0.5),
    QualityRule("alphabetic_word_share", at_least=0.7),
    QualityRule("stop_word_share", at_least=0.02),
    QualityRule("doubled_word_share", at_most=0.3),
    QualityRule("duplicate_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.3),
)


def evaluate_document_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return each document's `doc_id`, counts, failed metrics (`broken_rules`) and `kept` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or blank text has zero
    counts and can only fail rules on `n_words`. There is no limit on text length. Results depend
    only on each row's text, so null ids, duplicate rows and other columns have no effect. Empty
    input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", F.inline(F.array(evaluate_text_quality("text", rules, stop_words)))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, keeping all columns and duplicates."""
    return docs.filter(evaluate_text_quality("text", rules, stop_words)["kept"])


def evaluate_text_quality(
    text_col: str, rules: Sequence[QualityRule], stop_words: Iterable[str]
) -> Column:
    """Return the `evaluate_document_quality` results for string column `text_col` as a struct."""
    count_exprs = _build_count_exprs(stop_words)
    violations_sql = ", ".join(
        f"if({rule.is_broken()}, '{rule.measure}', null)" for rule in rules
    )
    count_fields = ", ".join(f"counts.{name} as {name}" for name in count_exprs)
    bindings = {
        "body": f"coalesce({text_col}, '')",
        "words": words("body"),
        "lines": f"filter(split(body, r'\\n'), line -> line rlike r'[^{WHITESPACE_CHAR_CLASS}]')",
        "counts": f"struct({', '.join(f'bigint({sql}) as {n}' for n, sql in count_exprs.items())})",
        "broken": f"array_compact(cast(array({violations_sql}) as array<string>))",
    }
    sql = f"struct({count_fields}, broken as broken_rules, size(broken) = 0 as kept)"
    for name, value in reversed(bindings.items()):
        sql = bind_variable(name, value, sql)
    return F.expr(sql)


def _build_count_exprs(stop_words: Iterable[str]) -> dict[str, str]:
    """Return the SQL for each count, over the bound variables `body`, `words` and `lines`."""
    stop_words_sql = ", ".join(map(quoted, sorted(stop_words))) or "null"
    is_stop_word = f"lower(trim(trailing '.,;:!?' from word)) in ({stop_words_sql})"
    ends_with_ellipsis = r"trim(trailing ' \t\r' from line) like any ('%...', '%…')"
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
        "n_alphabetic_words": r"size(filter(words, word -> word rlike r'\p{L}'))",
        "n_stop_words": f"size(filter(words, word -> {is_stop_word}))",
        "n_doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_lines": "size(lines)",
        "n_bullet_lines": r"size(filter(lines, line -> line rlike r'^\s*[-*•‣◦]'))",
        "n_ellipsis_lines": f"size(filter(lines, line -> {ends_with_ellipsis}))",
    }


def _repeated_word_count_sql() -> str:
    """Return SQL that counts the `words` covered by a window occurring more than once in the text.

    Sorting the windows makes duplicates adjacent. The sort is skipped when all window hashes are
    distinct, which is true of most texts.
    """
    window = f"slice(words, start, {REPEAT_WINDOW})"
    hashes = f"transform(starts, start -> xxhash64({window}))"
    windows = f"transform(starts, start -> struct(concat_ws(' ', {window}) as phrase, start as at))"
    is_duplicate = (
        "item.phrase in (get(sorted, i - 1).phrase, get(sorted, i + 1).phrase)"
    )
    duplicate_starts = bind_variable(
        "sorted",
        f"sort_array({windows})",
        f"filter(sorted, (item, i) -> {is_duplicate}).at",
    )
    coverage_increments = (
        f"transform(twins, (at, i) -> least({REPEAT_WINDOW}, at - get(twins, i - 1)))"
    )
    covered_count = bind_variable(
        "twins",
        f"sort_array({duplicate_starts})",
        f"aggregate({coverage_increments}, 0, (a, b) -> a + b)",
    )
    repeated_count = bind_variable(
        "starts",
        f"sequence(1, size(words) - {REPEAT_WINDOW - 1})",
        f"if(size(array_distinct({hashes})) = size(starts), 0, {covered_count})",
    )
    return f"if(size(words) <= {REPEAT_WINDOW}, 0, {repeated_count})"
