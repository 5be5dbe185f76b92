"""Tests for tool call formatting. All chats, tools and results are synthetic."""

import json
import random

import pytest

from reelmeter.llm.argument_schemas import violations
from reelmeter.llm.tool_calls import TOOL_CALLS_TYPE, format_chats
from tests.support import make_dataframe

MESSAGES_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_TYPE}, "
    "tool_call_id string"
)
TRIP_TOOL_SCHEMA = {
    "type": "object",
    "description": "Plan a trip.",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "by": {"enum": ["rail", 2, None, {"a": 1, "b": "it's"}]},
        "note": {"type": ["string", "null"]},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {
                "properties": {"late": {"type": "boolean"}},
                "required": ["late"],
            },
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"trip": TRIP_TOOL_SCHEMA, "any": {}}


def call(call_id, *depends_on, name="any", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def asks(turn, *calls, conv_id=1) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def answers(turn, call_id, conv_id=1) -> tuple:
    return conv_id, turn, "tool", f"at {turn}", None, call_id


def format_and_collect(spark, rows) -> list:
    messages_df = make_dataframe(spark, MESSAGES_SCHEMA, rows).selectExpr(
        "*", "1 as calls", "2 as kind", "3 as row"
    )
    return (
        format_chats(messages_df.repartition(3), TOOLS)
        .orderBy("conv_id", "position")
        .collect()
    )


def summarize_rows(rows) -> list[tuple]:
    call_ids = (
        (event := json.loads(row.json)).get("id") or event.get("tool_call_id")
        for row in rows
    )
    return [
        (row.kind.removeprefix("tool_"), call_id, *row.problems)
        for row, call_id in zip(rows, call_ids)
    ]


def test_json_is_canonical(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9\\n"}],\n "a": true }'
    rows = [
        (1, 0, "user", 'say "é"', None, None),
        asks(1, call("a", arguments=arguments)),
    ]
    assert [
        row.json for row in format_and_collect(spark, [*rows, answers(2, "a")])
    ] == [
        '{"content":"say \\"é\\"","role":"user"}',
        '{"content":null,"role":"assistant"}',
        '{"arguments":{"a":true,"z":[1.5,{"a":"é\\n","b":null}]},'
        '"depends_on":[],"id":"a","name":"any","role":"assistant"}',
        '{"content":"at 2","name":"any","role":"tool","tool_call_id":"a"}',
    ]


def test_reports_validation_errors_without_dropping_rows(spark):
    rows = [
        answers(0, "b"),
        asks(1, call("x", "y"), call("y", "x"), call("b", "a"), call("a", "late")),
        answers(2, "a"),
        answers(3, "a"),
        answers(4, "stray"),
        asks(
            5,
            call("a"),
            call(None, name=None),
            call("late", "b", None, arguments="{oops"),
        ),
        answers(6, "late"),
        answers(7, "x", conv_id=2),
    ]
    assert summarize_rows(format_and_collect(spark, rows)) == [
        ("message", None),
        ("call", "a", "unmet_dependency"),
        ("result", "a"),
        ("result", "a", "repeated_result"),
        ("call", "b"),
        ("result", "b", "before_call"),
        ("call", "x", "dependency_cycle", "no_result"),
        ("call", "y", "dependency_cycle", "no_result"),
        ("result", "stray", "no_call"),
        ("message", None),
        ("call", "a", "no_result", "repeated_id"),
        ("call", None, "missing_id", "no_result", "unknown_tool"),
        ("call", "late", "invalid_json"),
        ("result", "late"),
        ("result", "x", "no_call"),
    ]


def test_calls_are_topologically_sorted_in_long_conversation(spark):
    rng, rows = random.Random(1), []
    for turn in range(0, 200, 2):
        call_ids = [f"{turn}.{index}" for index in range(rng.randint(0, 12))]
        calls = [
            call(call_id, *rng.sample(call_ids[:i], min(i, 2)))
            for i, call_id in enumerate(call_ids)
        ]
        rows.append(asks(turn, *rng.sample(calls, len(calls))))
        rows += [answers(turn + rng.randint(1, 30), call_id) for call_id in call_ids]
    actual = format_and_collect(spark, rng.sample(rows, len(rows)))
    completed_ids = set()
    pending_id = None
    assert [row.position for row in actual] == list(range(2 * len(rows) - 100))
    for row in actual:
        event = json.loads(row.json)
        assert not row.problems and event.get("tool_call_id") == pending_id
        assert completed_ids >= set(event.get("depends_on", ()))
        completed_ids.add(pending_id)
        pending_id = event.get("id")


def test_preserves_nulls_duplicates_and_long_texts(spark):
    long_message = (None, 1, "user", "x" * 300_000, [], None)
    rows = [
        (None,) * 6,
        long_message,
        long_message,
        asks(2, call("a"), None, conv_id=None),
    ]
    actual = format_and_collect(spark, [*rows, answers(None, "a", conv_id=None)])
    assert [(row.conv_id, row.position) for row in actual] == [
        (None, n) for n in range(7)
    ]
    assert actual[0].json == '{"content":null,"role":null}'
    assert summarize_rows(actual)[4:] == [
        ("call", "a"),
        ("result", "a"),
        ("call", None, "invalid_json", "missing_id", "no_result", "unknown_tool"),
    ]


def test_handles_missing_tool_columns_and_empty_input(spark, data_dir):
    conversations_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    actual = format_chats(conversations_df, {}).orderBy("conv_id", "position").collect()
    expected = conversations_df.orderBy("conv_id", "turn").collect()
    assert [json.loads(row.json) for row in actual] == [
        {"content": row.text, "role": row.role} for row in expected
    ]
    assert format_and_collect(spark, []) == []


def test_validates_supported_schema_keywords_and_rejects_others(spark):
    cases = {
        '{"city": "Rio", "days": 2.0, "note": null, "stops": [{"late": false}, 5]}': [],
        '{"city": "Rio", "by": {"b": "it\'s", "a": 1.0}}': [],
        '{"city": "Rio", "by": null}': [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"town": 1}': ["$: additionalProperties", "$.city: required"],
        '{"city": null, "days": "2", "by": "2"}': [
            "$.city: type",
            "$.days: type",
            "$.by: enum",
        ],
        '{"city": "R", "days": 0}': ["$.city: minLength", "$.days: minimum"],
        '{"city": "Recife", "days": 9.5}': [
            "$.city: maxLength",
            "$.days: type",
            "$.days: maximum",
        ],
        '{"city": "Rio", "note": 1, "stops": []}': [
            "$.note: type",
            "$.stops: minItems",
        ],
        '{"city": "Rio", "stops": [{}, {}, {"late": "true"}]}': [
            "$.stops: maxItems",
            "$.stops[].late: required",
            "$.stops[].late: type",
        ],
    }
    texts_df = make_dataframe(spark, "text string", [(text,) for text in cases])
    assert (
        dict(
            texts_df.selectExpr(
                "text", violations(TRIP_TOOL_SCHEMA, "parse_json(text)")
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations({"properties": {"a": {"oneOf": []}}}, "value")
