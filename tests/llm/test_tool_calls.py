"""Tests for tool call formatting and validation, using synthetic conversations."""

import json

from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm.json_schema import find_schema_violations
from marketvane.llm.tool_calls import MESSAGES_SCHEMA, TOOLS_SCHEMA, format_chats
from tests.rows import values

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "items": {"required": ["by"], "properties": {"by": {"enum": ["bus", 1]}}}
        },
    },
}


def call(call_id, *depends_on, name="any", arguments=None):
    return {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }


def make_tool_call_turn(turn, *calls, conv_id=1):
    return (conv_id, turn, "assistant", "", json.dumps(calls), None)


def make_tool_result_turn(turn, call_id, text="done", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


def formatted(spark, messages, *columns):
    tools_df = create_local_df(
        spark, [("plan", json.dumps(SCHEMA)), ("any", None), ("bad", "{")], TOOLS_SCHEMA
    )
    result_df = format_chats(
        create_local_df(spark, messages, MESSAGES_SCHEMA), tools_df
    )
    return values(result_df.orderBy("conv_id", "position"), *columns)


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    messages = [
        make_tool_result_turn(4, "a"),
        make_tool_call_turn(
            1, call("d", "b", "c"), call("c", "a"), call("b"), call("a")
        ),
        (1, 0, "user", "Go", None, None),
        make_tool_result_turn(2, "d"),
        make_tool_result_turn(3, "c"),
        make_tool_result_turn(9, "b"),
        make_tool_call_turn(5, call("e", "d")),
        make_tool_result_turn(6, "e"),
    ]
    actual = formatted(spark, messages, "position", "kind", "call_id", "errors")
    tool_steps = [
        (kind, call_id) for call_id in "bacd" for kind in ("tool_call", "tool_result")
    ]
    message_step = ("message", None)
    expected = [
        message_step,
        message_step,
        *tool_steps,
        message_step,
        ("tool_call", "e"),
        ("tool_result", "e"),
    ]
    assert actual == [(position, *step, []) for position, step in enumerate(expected)]


def test_json_is_canonical(spark):
    raw_json = '{ "stops": [{"z": 1.50, "by": "b\\u0075s"}],\n "city": "Köln" }'
    messages = [
        make_tool_call_turn(0, call("a", name="plan", arguments=raw_json)),
        make_tool_result_turn(1, "a", 'say "hi"\n'),
    ]
    assert formatted(spark, messages, "json") == [
        '{"content":"","role":"assistant","type":"message"}',
        '{"arguments":{"city":"Köln","stops":[{"by":"bus","z":1.5}]},"depends_on":[],'
        '"id":"a","name":"plan","type":"tool_call"}',
        '{"content":"say \\"hi\\"\\n","id":"a","name":"plan","type":"tool_result"}',
    ]


def test_reports_all_errors_without_dropping_rows(spark):
    calls = [
        call("x", "y"),
        call("y", "x"),
        call("early", "late"),
        call("twice"),
        call("twice"),
        call("who", name="nobody"),
        call("how", name="bad"),
        call("what", name="plan", arguments="{oops"),
        call("where", name="plan", arguments={}),
        call(None),
    ]
    result_call_ids = [
        "x",
        "x",
        "y",
        "early",
        "twice",
        "who",
        "how",
        "what",
        "where",
        "stray",
        None,
    ]
    messages = [
        make_tool_call_turn(0, *calls),
        make_tool_call_turn(1, call("late")),
        *(make_tool_result_turn(2, call_id) for call_id in result_call_ids),
        make_tool_result_turn(0, "late", conv_id=2),
        (1, 3, None, None, "not json", None),
    ]
    actual = formatted(spark, messages, "kind", "call_id", "errors")
    assert len(actual) == len(messages) + len(calls) + 1
    assert {(kind, call_id): errors for kind, call_id, errors in actual if errors} == {
        ("tool_call", "x"): ["circular_dependency"],
        ("tool_call", "y"): ["circular_dependency"],
        ("tool_call", "early"): ["unmet_dependency"],
        ("tool_call", "twice"): ["duplicate_id"],
        ("tool_call", "who"): ["unknown_tool"],
        ("tool_call", "how"): ["unreadable_schema"],
        ("tool_call", "what"): ["unreadable_arguments"],
        ("tool_call", "where"): ["$.city: required"],
        ("tool_call", None): ["missing_id", "unanswered"],
        ("tool_call", "late"): ["unanswered"],
        ("tool_result", "x"): ["duplicate_result"],
        ("tool_result", "twice"): ["duplicate_id"],
        ("tool_result", "stray"): ["unknown_call"],
        ("tool_result", "late"): ["unknown_call"],
        ("tool_result", None): ["unknown_call"],
        ("message", None): ["missing_role", "unreadable_calls"],
    }


def test_validates_arguments_at_every_nesting_level(spark):
    cases = [
        ({"city": "Oslo", "days": 2.0, "stops": [{"by": 1}]}, []),
        ({"city": "Oslo", "days": None}, []),
        ({"city": "O", "days": 8}, ["$.city: minLength", "$.days: maximum"]),
        (
            {"city": "O" * 10, "days": 0.5},
            ["$.city: maxLength", "$.days: type", "$.days: minimum"],
        ),
        ({"city": None, "days": "3"}, ["$.city: type", "$.days: type"]),
        ({"a.b": 1}, ["$.city: required", "$.a.b: not allowed"]),
        ({"city": "Oslo", "stops": [{}]}, ["$.stops[0].by: required"]),
        ({"city": "Oslo", "stops": [7, {"by": "1"}]}, ["$.stops[1].by: enum"]),
        ([1], ["$: type"]),
    ]
    input_df = create_local_df(
        spark, [(json.dumps(value),) for value, _ in cases], "value string"
    )
    errors = find_schema_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(SCHEMA)))
    )
    assert values(input_df.select(errors.alias("errors")), "errors") == [
        expected for _, expected in cases
    ]


def test_schema_keywords_validate_only_applicable_types(spark):
    cases = {
        "const": ({"a": 1, "b": 2}, [{"b": 2, "a": 1}], [{"a": 1}, None]),
        "exclusiveMinimum": (0, [0.5, "0"], [0, -1]),
        "exclusiveMaximum": (1, [0.5, "1"], [1, 2]),
        "minItems": (1, [[0], "", {}], [[]]),
        "maxItems": (1, [[0], "abc"], [[0, 1]]),
        "uniqueItems": (
            True,
            [[1, "1"], [], "aa"],
            [[1, 1], [{"a": 1}, {"a": 1}], [None, None]],
        ),
        "minProperties": (1, [{"a": 1}, []], [{}]),
        "maxProperties": (1, [{"a": 1}, [1, 2]], [{"a": 1, "b": 2}]),
    }
    rows = [
        (json.dumps(value), json.dumps({keyword: constraint}), errors)
        for keyword, (constraint, valid, invalid) in cases.items()
        for examples, errors in ((valid, []), (invalid, [f"$: {keyword}"]))
        for value in examples
    ]
    input_df = create_local_df(
        spark, rows, "value string, schema string, errors array<string>"
    )
    result_df = input_df.withColumn(
        "errors", find_schema_violations(F.parse_json("value"), F.parse_json("schema"))
    )
    assert values(result_df, "value", "schema", "errors") == rows


def test_reports_unsupported_schema_keywords_as_errors(spark):
    # The schemas and arguments are synthetic test data.
    unsupported_keywords = {
        "pattern": "^a",
        "multipleOf": 2,
        "anyOf": [{"type": "string"}],
        "oneOf": [{"type": "string"}],
        "allOf": [{"type": "string"}],
        "not": {},
        "$ref": "#/$defs/code",
        "items": [{"type": "string"}],
        "exclusiveMinimum": True,
    }
    cases = [
        *(
            (
                {"properties": {"pattern": {keyword: constraint}}},
                [f"$.pattern: unchecked keyword {keyword}"],
            )
            for keyword, constraint in unsupported_keywords.items()
        ),
        ({"type": "array", "not": {}}, ["$: type", "$: unchecked keyword not"]),
        (
            {
                "title": "anyOf",
                "x-note": 1,
                "properties": {"pattern": {"default": {"not": 1}}},
            },
            [],
        ),
        ({"properties": {"absent": {"pattern": "^a"}}}, []),
        (True, []),
    ]
    schemas_df = create_local_df(
        spark, [(json.dumps(schema),) for schema, _ in cases], "schema string"
    )
    errors = find_schema_violations(
        F.parse_json(F.lit('{"pattern": 3}')), F.parse_json("schema")
    )
    assert values(schemas_df.select(errors.alias("errors")), "errors") == [
        expected for _, expected in cases
    ]


def test_conversation_positions_are_sequential_across_blocks(strained):
    turns = range(150)
    messages = [
        row
        for n in turns
        for row in (
            make_tool_call_turn(n, call(str(n))),
            make_tool_result_turn(999, str(n)),
        )
    ]
    expected = [call_id for n in turns for call_id in (None, str(n), str(n))]
    assert formatted(strained, messages, "position", "call_id") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark, odd_docs):
    turn = F.when(F.col("lang").isNotNull(), 1)
    message_columns = {
        "conv_id": F.col("doc_id") % 2,
        "turn": turn,
        "role": F.col("source"),
    }
    messages_df = odd_docs.withColumns(
        message_columns | {"depth": F.lit("x"), "json": F.lit(1)}
    )
    result_pdf = format_chats(
        messages_df, create_local_df(spark, [], TOOLS_SCHEMA)
    ).toPandas()
    contents = sorted(json.loads(line)["content"] for line in result_pdf.json)
    assert contents == sorted(text or "" for text in values(messages_df, "text"))
    for _, positions in result_pdf.groupby("conv_id", dropna=False).position:
        assert sorted(positions) == list(range(len(positions)))
