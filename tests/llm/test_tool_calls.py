"""Tests for tool call linking and validation. All messages, tools and results are synthetic."""

import json

import pytest

from blotter.llm.json_values import (
    to_canonical_json,
    validate_schema,
    parse_strict_json,
    find_violations,
)
from blotter.llm.tool_calls import link_tool_calls
from tests.compare import get_physical_plan, collect_rows

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 1, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "units": {"type": "array", "maxItems": 2, "items": {"enum": ["c", "f", 1]}},
        "at": {"anyOf": [{"type": "null"}, {"const": "noon"}]},
    },
}
TOOLS = {"forecast": FORECAST_SCHEMA, "echo": True}


def make_assistant_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", "done", None, call_id


def make_echo_call(call_id, *dependencies):
    return (
        call_id,
        "echo",
        json.dumps({"of": [{"$ref": dep_id} for dep_id in dependencies]}),
    )


def collect_linked_events(spark, messages, *columns):
    events_df = link_tool_calls(
        spark.createDataFrame(messages, MESSAGE_SCHEMA).selectExpr("*", "0 AS json"),
        TOOLS,
    )
    return collect_rows(events_df.orderBy("conv_id", "position").select(*columns))


def test_canonical_json_normalizes_equivalent_values():
    raw_json = '{ "b": [1.0, 2.50, -0.0, 1e2], "a": "\\u00e9\\n\\ud800" }'
    assert (
        to_canonical_json(parse_strict_json(raw_json))
        == '{"a":"é\\n\\ud800","b":[1,2.5,0,100]}'
    )


@pytest.mark.parametrize(
    "text",
    ['{"a": 1, "a": 2}', "NaN", "1e999", "{", "[" * 100_000, "[" * 999 + "]" * 999],
    ids=len,
)
def test_rejects_ambiguous_or_invalid_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


@pytest.mark.parametrize(
    ("arguments", "broken"),
    [
        ({"city": "Oslo", "days": 7, "units": ["c", 1], "at": None}, []),
        ({"city": {"$ref": "earlier"}}, []),
        ([], ["$: type"]),
        (
            {"days": True, "x": 1},
            ["$.city: required", "$.days: type", "$.x: not allowed"],
        ),
        (
            {"city": "", "days": 8},
            ["$.city: minLength", "$.city: pattern", "$.days: exclusiveMaximum"],
        ),
        (
            {"city": "A", "at": 3, "units": ["c", True, "f"]},
            ["$.at: anyOf", "$.units: maxItems", "$.units[1]: enum"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, broken):
    assert list(find_violations(arguments, FORECAST_SCHEMA)) == broken


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="uniqueItems"):
        validate_schema({"properties": {"a": {"uniqueItems": True}}})


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    messages = [
        (1, 0, "user", "Rain in Oslo?", None, None),
        make_assistant_message(
            1,
            make_echo_call("c", "a", "b"),
            make_echo_call("b", "a"),
            ("a", "forecast", '{"days": 2.0, "city": "Oslo"}'),
            make_echo_call("d"),
        ),
        *(make_tool_response(turn, call_id) for turn, call_id in enumerate("dcab", 2)),
        make_assistant_message(6, make_echo_call("e", "c")),
        make_tool_response(7, "e"),
    ]
    events = collect_linked_events(
        spark, messages, "position", "call_id", "errors", "json"
    )
    assert [row[:3] for row in events] == [
        (n, i, []) for n, i in enumerate([None, None, *"aabbccdd", None, *"ee"], 1)
    ]
    assert [row[3] for row in events[:4]] == [
        '{"content":"Rain in Oslo?","role":"user","type":"message"}',
        '{"content":null,"role":"assistant","type":"message"}',
        '{"arguments":{"city":"Oslo","days":2},"id":"a","name":"forecast","type":"tool_call"}',
        '{"content":"done","id":"a","type":"tool_result"}',
    ]


def test_reports_all_errors_without_dropping_events(any_spark):
    messages = [
        make_tool_response(0, "early"),
        make_assistant_message(
            1,
            make_echo_call("x", "y"),
            make_echo_call("y", "x"),
            make_echo_call("early", "later", "nowhere"),
        ),
        make_assistant_message(2, ("later", "gone", "{"), (None, "forecast", None)),
        make_assistant_message(3, make_echo_call("twice"), make_echo_call("twice")),
        *[make_tool_response(4, "twice")] * 2,
        make_tool_response(5, None),
        make_tool_response(0, "x", conv_id=2),
    ]
    events = collect_linked_events(any_spark, messages, "kind", "call_id", "errors")
    assert [row for row in events if row[0] != "message"] == [
        ("call", "early", ["forward_reference", "unknown_reference"]),
        ("result", "early", ["result_before_call"]),
        ("call", "x", ["circular_reference", "missing_result"]),
        ("call", "y", ["circular_reference", "missing_result"]),
        ("call", "later", ["unknown_tool", "malformed_arguments", "missing_result"]),
        (
            "call",
            None,
            ["missing_id", "invalid_arguments $.city: required", "missing_result"],
        ),
        ("call", "twice", ["duplicate_id"]),
        *[("result", "twice", ["duplicate_result"])] * 2,
        ("call", "twice", ["duplicate_id"]),
        ("result", None, ["missing_id", "orphan_result"]),
        ("result", "x", ["orphan_result"]),
    ]


def test_assigns_positions_across_partitions_for_large_conversation(large_data_spark):
    messages = [
        row
        for n in range(300)
        for row in (
            make_assistant_message(n, make_echo_call(f"c{n}")),
            make_tool_response(900 - n, f"c{n}"),
        )
    ]
    events_df = link_tool_calls(
        large_data_spark.createDataFrame(messages, MESSAGE_SCHEMA), TOOLS
    )
    assert "_slice" in get_physical_plan(events_df)
    turns = [turn for n in range(300) for turn in (n, n, 900 - n)]
    assert sorted(collect_rows(events_df.select("position", "turn"))) == list(
        enumerate(turns, 1)
    )


def test_handles_nulls_long_text_and_empty_input(spark):
    messages = [
        (None, None, None, "x" * 3_000_000, [None], None),
        make_assistant_message(1, make_echo_call("a"), conv_id=None),
        make_tool_response(1, "a", None),
    ]
    events = collect_linked_events(spark, messages, "kind", "errors", "json")
    assert [row[:2] for row in events] == [
        ("message", []),
        ("call", ["missing_id", "unknown_tool", "missing_result"]),
        ("message", []),
        ("call", []),
        ("result", []),
    ]
    assert len(json.loads(events[0][2])["content"]) == 3_000_000
    assert collect_linked_events(spark, [], "json") == []
