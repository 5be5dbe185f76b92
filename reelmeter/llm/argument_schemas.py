"""Validate JSON values against tool JSON Schemas using Spark's variant functions."""

import json
from collections.abc import Mapping

from reelmeter.llm.columns import bind_variable, quoted

# Keywords that are validated. All others except annotations are rejected rather than ignored.
SUPPORTED_KEYWORDS = frozenset(
    "type enum minimum maximum minLength maxLength items minItems maxItems "
    "properties required additionalProperties".split()
)
_ANNOTATION_KEYWORDS = frozenset(
    "$schema title description default examples format".split()
)

# Patterns matching the first character of each type's canonical JSON.
_TYPE_PREFIX_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
}
_NUMBER_PREFIX_PATTERN = "[-0-9]"


def to_canonical_json(variant: str) -> str:
    """Build SQL for the variant's JSON with sorted keys, no whitespace and no trailing zeros."""
    return f"to_json({variant})"


def violations(schema: Mapping, variant: str, path: str = "$") -> str:
    """Build SQL for an array of the variant's `schema` violations, each as `<path>: <keyword>`.

    A missing value, unlike a JSON null, never produces a violation.
    """
    if unsupported := set(schema) - SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    node_checks = [
        f"if({is_violated}, {quoted(f'{path}: {keyword}')}, null)"
        for keyword, is_violated in _build_violation_checks(schema).items()
    ]
    node_checks += [
        f"if(not map_contains_key(node.fields, {quoted(name)}), "
        f"{quoted(f'{path}.{name}: required')}, null)"
        for name in schema.get("required", ())
    ]
    violation_arrays = [
        f"array_compact(cast(array({', '.join(node_checks)}) as array<string>))"
    ]
    violation_arrays += [
        violations(subschema, f"node.fields[{quoted(name)}]", f"{path}.{name}")
        for name, subschema in schema.get("properties", {}).items()
    ]
    if "items" in schema:
        item_violations = f"transform(node.items, item -> {violations(schema['items'], 'item', f'{path}[]')})"
        violation_arrays.append(
            f"coalesce(array_distinct(flatten({item_violations})), array())"
        )
    return bind_variable(
        "node", _unpack_variant(variant), f"concat({', '.join(violation_arrays)})"
    )


def _unpack_variant(variant: str) -> str:
    """Build SQL for a struct with the variant's `json` and its value in the field for its type."""
    field_specs = {
        "number": (_NUMBER_PREFIX_PATTERN, "double"),
        "text": (_TYPE_PREFIX_PATTERNS["string"], "string"),
        "items": (_TYPE_PREFIX_PATTERNS["array"], "array<variant>"),
        "fields": (_TYPE_PREFIX_PATTERNS["object"], "map<string, variant>"),
    }
    typed_fields = (
        f"if(json rlike r'^{prefix}', try_cast({variant} as {sql_type}), null) as {name}"
        for name, (prefix, sql_type) in field_specs.items()
    )
    return bind_variable(
        "json",
        to_canonical_json(variant),
        f"struct(json as json, {', '.join(typed_fields)})",
    )


def _build_violation_checks(schema: Mapping) -> dict[str, str]:
    """Map each keyword that applies directly to `node` to a SQL predicate that detects violations."""
    checks = {}
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        checks["type"] = (
            f"node.json is not null and not ({' or '.join(map(_has_type, types))})"
        )
    if "enum" in schema:
        allowed = (
            to_canonical_json(f"parse_json({quoted(json.dumps(v))})")
            for v in schema["enum"]
        )
        checks["enum"] = f"node.json not in ({', '.join(allowed)})"
    bounds = {
        "minimum": "node.number <",
        "maximum": "node.number >",
        "minLength": "length(node.text) <",
        "maxLength": "length(node.text) >",
        "minItems": "array_size(node.items) <",
        "maxItems": "array_size(node.items) >",
    }
    for keyword, comparison in bounds.items():
        if keyword in schema:
            checks[keyword] = f"{comparison} double('{float(schema[keyword])}')"
    if schema.get("additionalProperties", True) is not True:
        if schema["additionalProperties"] is not False:
            raise ValueError("additionalProperties must be true or false")
        declared_keys = ", ".join(map(quoted, schema.get("properties", ())))
        extra_keys = f"array_except(map_keys(node.fields), cast(array({declared_keys}) as array<string>))"
        checks["additionalProperties"] = f"array_size({extra_keys}) > 0"
    return checks


def _has_type(name: str) -> str:
    if name == "number":
        return "node.number is not null"
    if name == "integer":
        return "node.number % 1 <=> 0"
    if name not in _TYPE_PREFIX_PATTERNS:
        raise ValueError(f"unknown type {name!r}")
    return f"node.json rlike r'^{_TYPE_PREFIX_PATTERNS[name]}'"
