"""Schema drift detection for API responses, without a predefined schema."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.functions.json_values import is_object
from reelmeter.operators.api_extraction import with_parsed_document

# Matches one token of `schema_of_variant` output: a type with an optional key, or a closing `>`.
_TYPE_TOKEN = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(<?)|>")
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Count responses per day, key path and JSON type. Array elements are not inspected.

    Spark infers each body's schema and counts responses per schema first, so only each day's few
    distinct schemas need to be parsed into key paths.
    """
    schema_counts = (
        with_parsed_document(responses)
        .select(
            "response_id",
            "fetched_at",
            F.when(is_object("document"), F.schema_of_variant("document")).alias(
                "shape"
            ),
        )
        .distinct()
        .groupBy(F.expr("cast(fetched_at as date) as fetch_date"), "shape")
        .agg(F.count("shape").alias("n"), F.min("fetched_at").alias("first_seen_at"))
    )

    @F.arrow_udf("array<struct<key_path: string, json_type: string>>")
    def extract_key_types(schemas: pa.Array) -> pa.Array:
        entry_type = pa.struct({"key_path": pa.string(), "json_type": pa.string()})
        return pa.array(
            map(_parse_key_types, schemas.to_pylist()), pa.list_(entry_type)
        )

    key_counts = (
        schema_counts.select(
            "fetch_date", "n", "first_seen_at", F.inline(extract_key_types("shape"))
        )
        .groupBy("fetch_date", "key_path", "json_type")
        .agg(
            F.sum("n").alias("n_responses"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )
    daily_total_expr = (
        "max(if(key_path is null, n_responses, null)) over (partition by fetch_date)"
    )
    return key_counts.selectExpr(
        "fetch_date",
        "key_path",
        "json_type",
        "n_responses",
        f"n_responses / {daily_total_expr} as share",
        "min(first_seen_at) over (partition by key_path, json_type) as first_seen_at",
    ).filter("key_path is not null")


def _parse_key_types(shape: str | None) -> list[tuple[str | None, str]]:
    """Parse a schema string into (dotted key path, JSON type) pairs. The root's path is None."""
    key_types, key_stack, type_stack = set(), [], []
    for key, type_name, open_bracket in _TYPE_TOKEN.findall(shape or ""):
        if not type_name:
            key_stack.pop()
            type_stack.pop()
            continue
        key = key[1:-1].replace("``", "`") if key.startswith("`") else key
        if "ARRAY" not in type_stack:
            path = ".".join([*key_stack[1:], key]) if key_stack else None
            key_types.add((path, _JSON_TYPES.get(type_name, "number")))
        if open_bracket:
            key_stack.append(key)
            type_stack.append(type_name)
    return list(key_types)
