"""Test tool call linking, ordering, validation and serialization. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from tests.made_up import get_physical_plan
from triplake.llm.argument_checks import find_violations
from triplake.llm.tool_calls import link_tool_calls, serialize
from triplake.session import scoped_settings
from triplake.sources.literals import create_literal_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {"find": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_tool_call(call_id, *depends_on, tool="find", arguments="{}"):
    return {
        "name": tool,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "", json.dumps(calls), None


def make_tool_message(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def link_messages(spark, rows):
    return link_tool_calls(create_literal_df(spark, rows, MESSAGE_SCHEMA), TOOLS)


def summarize_events(rows, conv_id):
    events = sorted(
        (row for row in rows if row.conv_id == conv_id), key=lambda row: row.position
    )
    assert [row.position for row in events] == list(range(len(events)))
    return [
        " ".join(filter(None, [row.kind, row.call_id, *row.errors])) for row in events
    ]


def test_serializes_to_canonical_json(spark):
    object_args_call = make_tool_call(
        "a", arguments={"z": [1.5, {"b": None, "a": 'é"\n'}], "n": 2}
    )
    string_args_call = make_tool_call(
        "a", arguments='{ "n": 2.0, "z": [1.50, {"a": "\\u00e9\\"\\n", "b": null}] }'
    )
    rows = [
        make_assistant_message(1, 1, object_args_call),
        make_assistant_message(2, 7, string_args_call),
        make_tool_message(1, 0, "a"),
        make_tool_message(2, 9, "a"),
    ]
    first, second = serialize(link_messages(spark, rows)).collect()
    expected_call = {
        "id": "a",
        "name": "find",
        "arguments": object_args_call["arguments"],
    }
    messages = [
        {"role": "assistant", "content": ""},
        {"role": "assistant", "tool_call": expected_call},
        {"role": "tool", "tool_call_id": "a", "content": "ok"},
    ]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert (
        first.json
        == second.json
        == json.dumps({"messages": messages}, **canonical_options)
    )
    assert (first.valid, first.n_messages, first.n_calls) == (True, 3, 1)


def test_sorts_random_dependency_graphs_topologically(spark):
    rng, rows, graphs = random.Random(1), [], {}
    for conv_id in range(30):
        call_ids = rng.sample("abcdefghij", 10)
        graphs[conv_id] = {
            call_id: rng.sample(call_ids[:i], min(i, conv_id % 4))
            for i, call_id in enumerate(call_ids)
        }
        rows.append(
            make_assistant_message(
                conv_id,
                5,
                *(
                    make_tool_call(call_id, *graphs[conv_id][call_id])
                    for call_id in sorted(call_ids)
                ),
            )
        )
        rows += [
            make_tool_message(conv_id, rng.randrange(12), call_id)
            for call_id in call_ids
        ]
    events = link_messages(spark, rows).collect()
    for conv_id, graph in graphs.items():
        get_position = summarize_events(events, conv_id).index
        for call_id, dependencies in graph.items():
            assert get_position(f"call {call_id}") < get_position(f"result {call_id}")
            assert all(
                get_position(f"result {dependency}") < get_position(f"call {call_id}")
                for dependency in dependencies
            )


def test_flags_errors_without_dropping_events(spark):
    rows = [
        make_assistant_message(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "later"),
        ),
        *(make_tool_message(1, 1, call_id) for call_id in ("a", "b", "c", "later")),
        make_assistant_message(
            1,
            2,
            make_tool_call("later", tool="nope"),
            make_tool_call("c"),
            make_tool_call("d", arguments='{"n": "1"}'),
        ),
        make_tool_message(1, 3, "a", "again"),
        make_tool_message(1, 4, "ghost"),
        (1, 5, "assistant", None, "[{", None),
        make_assistant_message(1, 6, make_tool_call(None, arguments="{")),
        make_tool_message(2, 0, "d"),
    ]
    events = link_messages(spark, rows).collect()
    assert summarize_events(events, 2) == ["result d orphan_result"]
    assert summarize_events(events, 1) == [
        "message",
        "call c unmet_dependency",
        "result c",
        "call a cyclic_dependency",
        "call b cyclic_dependency",
        "result a",
        "result b",
        "message",
        "call later unknown_tool",
        "call c duplicate_call",
        "call d $.n: type missing_result",
        "result later",
        "result a duplicate_result",
        "result ghost orphan_result",
        "message malformed_calls",
        "message",
        "call missing_id malformed_arguments missing_result",
    ]


def test_splits_long_conversation_into_multiple_records(spark):
    messages_df = spark.range(2500).selectExpr(
        "1 conv_id", "id turn", "'user' role", "id text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = sorted(serialize(link_tool_calls(messages_df, {})).collect())
    assert [(row.part, row.n_messages) for row in parts] == [
        (0, 1000),
        (1, 1000),
        (2, 500),
    ]
    contents = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert contents == list(map(str, range(2500)))


def test_splitting_into_parts_preserves_positions(spark):
    rows = [(2, 0, "user", "short", None, None)] + [
        (3, 0, "user", "echo", None, None)
    ] * 40
    for conv_id in (1, None):
        rows += [
            make_assistant_message(
                conv_id, n, make_tool_call(f"b{n}", f"a{n}"), make_tool_call(f"a{n}")
            )
            for n in range(6)
        ] * 2
        rows += [
            make_tool_message(conv_id, 9 - n, f"{prefix}{n}")
            for n in range(6)
            for prefix in "ab"
        ]
    messages_df = create_literal_df(spark, rows, MESSAGE_SCHEMA)
    unsplit_events = link_tool_calls(messages_df, TOOLS).collect()
    split_events = link_tool_calls(messages_df, TOOLS, 4).collect()
    assert len(split_events) == 62 and all(
        row.part == row.position // 4 for row in split_events
    )
    assert all(
        summarize_events(split_events, conv_id)
        == summarize_events(unsplit_events, conv_id)
        for conv_id in (1, 2, 3, None)
    )
    with pytest.raises(ValueError, match="positive"):
        link_tool_calls(messages_df, TOOLS, 0)


def test_serialization_adds_no_shuffle(spark):
    events_df = link_messages(
        spark,
        [
            make_assistant_message(1, 0, make_tool_call("a")),
            make_tool_message(1, 1, "a"),
        ],
    )
    shuffles_before, shuffles_after = (
        get_physical_plan(df).count("hashpartitioning")
        for df in (events_df, serialize(events_df))
    )
    assert shuffles_before == shuffles_after > 0


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None,) * 6,
        make_assistant_message(None, 0, make_tool_call("a")),
        make_tool_message(None, None, "a", "x" * 10**6),
    ] * 2
    rows += [(None, 1, "user", text, "null", None) for text in ("tie", "tied")]
    conflicting_columns = {
        name: lit(1) for name in ("message", "calls", "place", "json", "errors", "kind")
    }
    events = link_tool_calls(
        create_literal_df(spark, rows, MESSAGE_SCHEMA).withColumns(conflicting_columns),
        TOOLS,
    ).collect()
    expected = [
        "message",
        "call a",
        "result a",
        "message",
        "message",
        "message missing_role",
    ]
    assert summarize_events(events, None) == expected
    assert serialize(link_messages(spark, [])).isEmpty()


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "list": {
                "type": "array",
                "items": {"properties": {"e": {"enum": ["x", 1, True]}}},
            },
        },
    }
    cases = {
        '{"n": 2.0, "s": "ab", "list": [{"e": 1.0}, {"e": true}, 3]}': [],
        '{"n": null}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$: required n", "$: additionalProperties"],
        '{"n": 0.5, "s": null}': ["$.n: type", "$.n: minimum", "$.s: type"],
        '{"n": 6, "s": "b"}': ["$.n: maximum", "$.s: minLength", "$.s: pattern"],
        '{"n": "3", "s": "abcd"}': ["$.n: type", "$.s: maxLength"],
        '{"n": 1, "list": [{"e": "1"}]}': ["$.list[].e: enum"],
    }
    values_df = create_literal_df(spark, [(case,) for case in cases], "value string")
    violations_df = values_df.select(
        "value", find_violations(parse_json("value"), schema)
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="not supported"):
        find_violations(col("value"), {"oneOf": []})
