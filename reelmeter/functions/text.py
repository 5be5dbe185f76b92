"""Text trimming and normalization."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(F.expr(text), F.lit(WHITE_SPACE))


def empty_to_null(text: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.expr(f"nullif({text}, '')")


def normalize_title(title: str) -> Column:
    """Lowercase a title and remove accents, spaces and punctuation: `Pabeção 2!` gives `pabecao2`.

    Spark has no Unicode normalization, so this runs as a Python UDF. Apply it to distinct titles.
    """
    return F.arrow_udf(_normalize_title_array, "string")(F.expr(title))


def _normalize_title_array(titles: pa.Array) -> pa.Array:
    return pa.array(
        [title and _normalize_title_string(title) for title in titles.to_pylist()],
        pa.string(),
    )


def _normalize_title_string(title: str) -> str:
    decomposed = unicodedata.normalize("NFKD", title).lower()
    return "".join([char for char in decomposed if char.isalpha() or char.isdecimal()])
