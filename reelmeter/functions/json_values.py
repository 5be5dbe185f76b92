"""Strictly typed access to parsed JSON.

Documents are variants, which unlike `from_json` distinguish a null from a missing key and the
string "12" from the number 12.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_object_sql(document: str, path: str) -> str:
    return f"isnotnull(try_variant_get({document}, {path}, 'struct<>'))"


def is_object(document: str, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON object. Never returns null."""
    return F.expr(_is_object_sql(document, f"'{path}'"))


def as_string(value: str) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return F.expr(f"if(schema_of_variant({value}) = 'STRING', string({value}), null)")


def as_number(value: str, sql_type: str = "double") -> Column:
    """Cast a JSON number to `sql_type`; return null for any other type or on overflow."""
    is_string_or_boolean = f"schema_of_variant({value}) in ('STRING', 'BOOLEAN')"
    return F.expr(f"if({is_string_or_boolean}, null, try_cast({value} as {sql_type}))")


def find_first_non_object(document: str, keys: Sequence[str]) -> Column:
    """Traverse nested `keys` and return the first that is present but is not an object.

    Returns `$` if the root is not an object or the document is null, and null if traversal reaches
    a missing key. Traversal is skipped for documents that have an object at the last key.
    """
    segments = ["$", *keys]
    paths = [f"'{'.'.join(segments[: depth + 1])}'" for depth in range(len(segments))]
    is_present = f"isnotnull(try_variant_get({document}, at))"
    is_invalid = f"not {_is_object_sql(document, 'at')} and {is_present}"
    first_invalid_path = (
        f"get(filter(array({', '.join(paths)}), at -> {is_invalid}), 0)"
    )
    return F.expr(
        f"case when {document} is null then '$' when not {_is_object_sql(document, paths[-1])}"
        f" then substring_index({first_invalid_path}, '.', -1) end"
    )
