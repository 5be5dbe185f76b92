"""SQL expressions and projections shared by the corpus operators."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) as doc_id", "coalesce(text, '') as text")


def nest_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and nest all columns in `row` to avoid collisions with temporary columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )


def words(text: str) -> str:
    """Return a SQL expression that splits `text` into non-empty words on ASCII whitespace."""
    return f"array_remove(split({text}, r'[{WHITESPACE_CHAR_CLASS}]'), '')"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`, evaluating `value` once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
