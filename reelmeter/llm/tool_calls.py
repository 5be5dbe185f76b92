"""Format chats with tool calls as ordered, validated, canonical JSON using only Spark built-ins.

Logs record results in arrival order, and results may be late, duplicated or missing. For training,
each result must follow its call, and each call must follow its dependencies. A conversation is
never collected into a single row or task, so there is no limit on its length.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmeter.llm.argument_schemas import violations
from reelmeter.llm.columns import bind_variable, quoted
from reelmeter.llm.numbering import add_row_numbers
from reelmeter.operators.skew import salted_join
from reelmeter.sources.folders import materialize

TOOL_CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

# Join key for calls and results. The struct makes the comparison null-safe for `conv_id`.
_CALL_KEY_TEMPLATE = "struct(conv_id, {} as call_id)"


def format_chats(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return `conv_id`, `position`, `kind`, `json` and `problems` per message, call and result.

    `messages` requires `conv_id`, `turn`, `role` and `text`. Optional columns are `tool_calls` (see
    `TOOL_CALLS_TYPE`) and `tool_call_id`, which marks a message as the result of that call. `tools`
    maps each tool name to the JSON Schema of its arguments.

    `position` is zero-based. Messages are ordered by `turn`, nulls first, with ties broken by
    content. A message's calls follow it in dependency order, then list order, and each call is
    followed by its results. Rows with a null `conv_id` form one conversation. In `json`, keys are
    sorted recursively and missing values are null.

    Other columns are ignored, and empty input produces empty output. Nothing is dropped, truncated
    or deduplicated. Validation errors are listed in `problems`:

    - for calls: `missing_id`, `repeated_id` (an id resolves to its first call), `no_result`,
      `unknown_tool`, `invalid_json` (the arguments are then kept as a string), any schema
      violations, `dependency_cycle` (in or downstream of a cycle; these calls sort last), and
      `unmet_dependency` (depends on a call that is not in the same or an earlier message)
    - for results: `no_call` (the result stays at its turn), `repeated_result`, `before_call`
    """
    events = materialize(_build_events(messages, tools))
    call_lookup = materialize(_match_calls_to_results(events))
    # Join and order events without their text, so the text is shuffled only once, at the end.
    event_keys = events.select("conv_id", "number", "kind", "link", "place")
    joined = salted_join(
        event_keys.filter("link is not null"), call_lookup, ["link"]
    ).unionByName(event_keys.filter("link is null"), allowMissingColumns=True)
    is_call = "kind = 'tool_call'"
    is_result = "kind = 'tool_result'"
    checks = {
        "missing_id": f"{is_call} and link is null",
        "repeated_id": f"{is_call} and number != call.number",
        "no_result": f"{is_call} and (first_result is null or number != call.number)",
        "no_call": f"{is_result} and call is null",
        "repeated_result": f"{is_result} and number != first_result.number",
        "before_call": f"{is_result} and place.turn < call.place.turn",
    }
    errors_sql = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in checks.items()
    )
    validated = joined.selectExpr(
        "conv_id",
        "number",
        f"if({is_result} and call is not null, call.place, place) as anchor",
        f"if({is_result}, place, null) as arrival",
        "call.name as tool",
        f"array_compact(array({errors_sql})) as faults",
    )
    ordered = add_row_numbers(validated, "conv_id", ["anchor", "arrival"], "position")
    result_json = _to_json_sql(
        content="text", name="tool", role="'tool'", tool_call_id="link.call_id"
    )
    return (
        events.join(ordered.select("number", "position", "tool", "faults"), "number")
        .join(_find_unmet_dependencies(events, call_lookup), "number", "left")
        .selectExpr(
            "conv_id",
            "position",
            "kind",
            f"if({is_result}, {result_json}, text) as json",
            "sort_array(concat(problems, faults, coalesce(unmet, array()))) as problems",
        )
    )


def _to_json_sql(**fields: str) -> str:
    struct_args = ", ".join(
        f"'{name}', {value}" for name, value in sorted(fields.items())
    )
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"


def _build_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Build message, call and result events with a log position (`place`) and unique `number`.

    `text` holds the final JSON for messages and calls, and the raw content for results.
    """
    columns = {name.lower() for name in messages.columns}
    calls_sql = "array()"
    if "tool_calls" in columns:
        projection = (
            "call -> struct(call.id, call.name, call.arguments, call.depends_on)"
        )
        calls_sql = f"coalesce(transform(tool_calls, {projection}), array())"
    normalized = messages.selectExpr(
        "conv_id",
        "turn",
        "role",
        "text",
        f"cast({calls_sql} as {TOOL_CALLS_TYPE}) as calls",
        f"string({'tool_call_id' if 'tool_call_id' in columns else 'null'}) as answers",
    ).selectExpr(
        "*",
        "xxhash64(role, text, calls, answers) as content",
        "monotonically_increasing_id() as row",
        f"{_dependency_levels_sql('calls')} as levels",
    )

    def build_event_sql(
        kind, call_id, level, index, text, dependencies, problems
    ) -> str:
        return (
            f"struct({kind} as kind, if({call_id} is null, null, {_CALL_KEY_TEMPLATE.format(call_id)}) as link, "
            f"struct(turn, content, row, {level} as level, {index} as index) as place, "
            f"{text} as text, {dependencies} as needs, cast({problems} as array<string>) as problems)"
        )

    message_sql = build_event_sql(
        "if(answers is null, 'message', 'tool_result')",
        "answers",
        "-1",
        "-1",
        f"if(answers is null, {_to_json_sql(content='text', role='role')}, text)",
        "cast(null as array<string>)",
        "array()",
    )
    dependencies = (
        "sort_array(array_distinct(array_compact(coalesce(call.depends_on, array()))))"
    )
    call_json = _to_json_sql(
        arguments="coalesce(arguments, cast(call.arguments as variant))",
        depends_on=dependencies,
        id="call.id",
        name="call.name",
        role="role",
    )
    cycle_error = "if(levels[index] is null, array('dependency_cycle'), array())"
    call_sql = build_event_sql(
        "'tool_call'",
        "call.id",
        "coalesce(levels[index], size(calls))",
        "index",
        call_json,
        dependencies,
        f"concat({_argument_errors_sql(tools)}, {cycle_error})",
    )
    call_sql = bind_variable("arguments", "try_parse_json(call.arguments)", call_sql)
    return normalized.selectExpr(
        "conv_id",
        f"inline(concat(array({message_sql}), transform(calls, (call, index) -> {call_sql})))",
    ).withColumn("number", F.monotonically_increasing_id())


def _dependency_levels_sql(calls: str) -> str:
    """Build SQL that computes the topological level of each call using Kahn's algorithm.

    The level is null for calls in or downstream of a cycle. Only dependencies within the same
    message are considered; ordering by turn already satisfies those on earlier messages.
    """
    positions = (
        f"transform(call.depends_on, id -> int(array_position({calls}.id, id)) - 1)"
    )
    parents = f"transform({calls}, call -> filter(coalesce({positions}, array()), at -> at >= 0))"
    is_ready = "forall(parents[index], parent -> levels[parent] is not null)"
    next_levels = f"transform(levels, (level, index) -> coalesce(level, if({is_ready}, round, null)))"
    should_continue = "round = 0 or array_contains(levels, round - 1)"
    rounds = f"transform({calls}, (call, round) -> round)"
    initial_levels = f"array_repeat(int(null), size({calls}))"
    step = f"(levels, round) -> if({should_continue}, {next_levels}, levels)"
    return bind_variable(
        "parents", parents, f"aggregate({rounds}, {initial_levels}, {step})"
    )


def _argument_errors_sql(tools: Mapping[str, Mapping]) -> str:
    when_clauses = "".join(
        f"when call.name = {quoted(name)} then {violations(schema, 'arguments')} "
        for name, schema in tools.items()
    )
    errors_sql = (
        f"case {when_clauses}else array('unknown_tool') end"
        if tools
        else "array('unknown_tool')"
    )
    return (
        f"concat({errors_sql}, if(arguments is null, array('invalid_json'), array()))"
    )


def _match_calls_to_results(events: DataFrame) -> DataFrame:
    """Return the first `call` and the `first_result` for each call key; either may be null.

    Both sides are aggregated to one row per key first, so the hash join has no hot keys.
    """

    def get_first_events(kind: str, alias: str, fields: str) -> DataFrame:
        filtered = events.filter(f"kind = '{kind}' and link is not null")
        return filtered.groupBy("link").agg(F.expr(f"min(struct({fields})) as {alias}"))

    calls = get_first_events(
        "tool_call", "call", "place, number, get_json_object(text, '$.name') as name"
    )
    results = get_first_events("tool_result", "first_result", "place, number")
    return calls.join(results.hint("shuffle_hash"), "link", "full")


def _find_unmet_dependencies(events: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Return the `number` of each call with a dependency that is missing or in a later message."""
    dependencies = events.selectExpr(
        "number", "place", "conv_id", "explode(needs) as needed"
    ).selectExpr("number", "place", f"{_CALL_KEY_TEMPLATE.format('needed')} as link")
    sort_key = "struct({0}.turn, {0}.content, {0}.row)"
    return (
        salted_join(dependencies, call_lookup, ["link"], "left")
        .filter(
            f"call is null or {sort_key.format('call.place')} > {sort_key.format('place')}"
        )
        .selectExpr("number", "array('unmet_dependency') as unmet")
        .distinct()
    )
