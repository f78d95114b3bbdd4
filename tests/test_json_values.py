"""Test that JSON extraction preserves values as written. The malformed bodies are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull

from triplake.functions import json_values as J
from triplake.sources.literals import create_literal_df

TEXT = st.text('ab1-.e:,"\\[]{} \né😀', max_size=8)
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXT, children, max_size=3),
    max_leaves=6,
)


def read(spark, bodies, *extractors):
    df = create_literal_df(spark, [(body,) for body in bodies], "body string")
    df = df.select(
        J.get_member(J.parse_object(col("body")), "v", "absent").alias("value")
    )
    return list(
        map(
            tuple,
            df.select([extractor(col("value")) for extractor in extractors]).collect(),
        )
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(JSON_VALUES, min_size=10, max_size=30),
    st.sampled_from([None, 2]),
    st.booleans(),
)
def test_json_values_round_trip(spark, values, indent, ensure_ascii):
    def get_expected_outputs(value):
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return compact_json, (
            value if value is None or isinstance(value, str) else compact_json
        )

    bodies = [
        json.dumps({"v": value}, indent=indent, ensure_ascii=ensure_ascii)
        for value in values
    ]
    assert read(spark, bodies, J.as_json, J.as_text) == list(
        map(get_expected_outputs, values)
    )


def test_preserves_number_formatting(spark):
    literals = ["1.50", "1e3", "-0", "2.0E-7", f"{10**30}.10", '{"z":1.0,"a":2}']
    bodies = [f'{{"v": {text} }}' for text in literals]
    assert read(spark, bodies, J.as_text) == [(text,) for text in literals]


def test_distinguishes_missing_keys_nulls_and_quoted_literals(spark):
    expected = {
        '{"V": 1, "w": {"v": 1}}': ("absent", "string"),
        '{"v": null}': (None, "null"),
        '{"\\u0076": ""}': ("", "string"),
        '{"v": "7"}': ("7", "string"),
        '{"v": "7:"}': ("7:", "string"),
        '{"v": 7}': ("7", "number"),
        '{"v": "true"}': ("true", "string"),
        '{"v": true}': ("true", "boolean"),
        '{"v": "[]"}': ("[]", "string"),
        '{"v": [ ]}': ("[]", "array"),
    }
    assert read(spark, expected, J.as_text, J.json_type) == list(expected.values())


def test_parses_only_well_formed_objects(spark):
    def is_json_object(body):
        try:
            # int() rejects NaN and Infinity, which are not valid JSON.
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    valid_body = ' {"v": [10.5, -2e1, "a\\"1"], "w": {"x": true}}\n'
    offsets = range(len(valid_body) + 1)
    bodies = [valid_body[:end] for end in offsets] + [
        valid_body[:i] + valid_body[i + 1 :] for i in offsets
    ]
    bodies += [
        valid_body[:i] + char + valid_body[i:]
        for i in offsets
        for char in '0-.e:,"\\]}x'
    ]
    bodies += [
        valid_body + suffix
        for suffix in (valid_body, f",{valid_body}", "] x", ',{"seal":"1"}]')
    ]
    bodies += ["{'v': 1}", '{"v": NaN}', "{1: 2}", '{"v": 01}', "null", "[{}]", '"{}"']
    parsed = dict(zip(bodies, read(spark, bodies, isnotnull), strict=True))
    assert [body for body in bodies if parsed[body] != (is_json_object(body),)] == []


def test_very_long_strings(spark):
    text = 'say "1", \\ ' * 100_000
    body = json.dumps({"v": text})
    assert read(spark, [body, body[:-2]], J.as_text) == [(text,), (None,)]
