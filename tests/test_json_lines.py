"""Tests for reading raw JSON Lines exports, checked against Python's JSON parser. Malformed lines are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from reviewlake.functions.json_text import infer_field_types, parse_object
from reviewlake.schemas import INT, RAW_AUTHORS, STRING, make_schema
from reviewlake.sources.json_lines import (
    LINES_BY_FILE,
    bronze_to_silver,
    read_json,
    read_lines,
    write_lines,
)
from tests.support import assert_rows, collect_rows, table

SCHEMA = make_schema(a=STRING, list=ArrayType(make_schema(x=STRING)))

INVALID_OBJECT_LINES = [
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1}\xa0',
        '{"a":1',
    ),
    *('[{"a":1}]', "[]", "null", '"a"', "4", "plain text", "\x0c", '\ufeff{"a":1}'),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1 /* c */}',
        '{"z":"\\q"}',
        '{"z":"a\tb"}',
    ),
    *('{"a":1}],"z":[', '{"a":1}],"entries":[{},{"a":2}', '{"a":1},{}]}'),
]


def parse_lines(spark, lines, schema=SCHEMA):
    df = table(spark, [(line,) for line in lines], "line string")
    return [
        row[0] for row in collect_rows(df.select(parse_object(col("line"), schema)))
    ]


def get_member_types(spark, lines):
    df = table(spark, [(line,) for line in lines], "line string")
    inferred_types = [
        row[0] for row in collect_rows(df.select(infer_field_types(col("line"))))
    ]
    return [
        members and sorted(tuple(member.values()) for member in members)
        for members in inferred_types
    ]


def test_rejects_lines_that_are_not_a_single_valid_json_object(spark):
    assert (
        parse_lines(spark, INVALID_OBJECT_LINES)
        == get_member_types(spark, INVALID_OBJECT_LINES)
        == [None] * len(INVALID_OBJECT_LINES)
    )


def test_preserves_raw_text_of_non_string_values(spark):
    values = [
        "4.50",
        "1e3",
        "1E400",
        "-0",
        "true",
        "9" * 40,
        '{"k" : [1.0, "]}"]}',
        "[ ]",
    ]
    assert [
        row["a"]
        for row in parse_lines(
            spark, [f'{{"z":{{"a":0}}, "a" :  {value} }}' for value in values]
        )
    ] == values


@pytest.mark.parametrize(
    "unknown",
    ["[" * 100 + "]" * 100, '{"k":' * 3000 + "1" + "}" * 3000, "7" * 1200],
    ids=len,
)
def test_ignores_deeply_nested_or_long_unknown_fields(spark, unknown):
    values = ["4.50", "4e0", "[ " * 100 + "1.0" + "]" * 100]
    lines = [
        f'{{"z":{unknown},"a":{value},"list":[{{"z":{unknown},"x":{value}}}]}}'
        for value in values
    ]
    assert parse_lines(spark, lines) == [
        {"a": value, "list": [{"x": value}]} for value in values
    ]


def test_keys_are_unescaped_and_case_sensitive_and_last_duplicate_wins(spark):
    expected_by_line = {
        '{"\\u0061":" \\u00e9\\n"}': " é\n",
        '{"A":1}': None,
        '{"a":1.10,"a":2.20}': "2.20",
        '{"a":1,"a":null}': None,
    }
    assert [row["a"] for row in parse_lines(spark, expected_by_line)] == list(
        expected_by_line.values()
    )


def test_array_field_accepts_only_objects_and_nulls(spark):
    valid_cases = {
        '[{"x":1.50},null,{}]': [{"x": "1.50"}, None, {"x": None}],
        "[]": [],
        "null": None,
        '"x","list":[]': [],
    }
    rows = parse_lines(spark, [f'{{"list":{value}}}' for value in valid_cases])
    assert [row["list"] for row in rows] == list(valid_cases.values())
    invalid_values = ['"[]"', '""', "{}", "5", "[1]", '[""]', "[[]]", '[{}, "x"]']
    assert parse_lines(spark, [f'{{"list":{value}}}' for value in invalid_values]) == [
        None
    ] * len(invalid_values)


def test_typed_fields_must_be_castable(spark):
    assert parse_lines(
        spark, ['{"n":4}', '{"n":"4"}', '{"n":"four"}'], make_schema(n=INT)
    ) == [{"n": 4}, {"n": 4}, None]


KEYS = st.sampled_from(["a", "b", 'q"', ":", ""])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('a"\\:,{}[] é\n4.', max_size=6)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(KEYS, inner),
    max_leaves=5,
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.dictionaries(KEYS, VALUES), min_size=15, max_size=30))
def test_random_objects_match_python_json(spark, objects):
    lines = [json.dumps(item) for item in objects]
    values = [item.get("a") for item in objects]
    expected = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    ]
    assert [row["a"] for row in parse_lines(spark, lines)] == expected
    assert get_member_types(spark, lines) == [
        sorted(
            (key, JSON_TYPES.get(type(value), "null")) for key, value in item.items()
        )
        for item in objects
    ]


@pytest.fixture
def bronze(tmp_path):
    bronze_dir = tmp_path / "bronze"
    bronze_dir.mkdir()
    (bronze_dir / "one.json").write_text(
        '{"author_id": 7, "name": "Ada"}\n\n \t\n{"author_id": "8", "na\n{}\n'
    )
    (bronze_dir / "the 2nd+%.json").write_text(
        '{"name": "Bo", "born": 1950}\r\nexport interrupted'
    )
    return str(bronze_dir)


def test_captures_malformed_lines_in_corrupt_record_column(spark, bronze):
    expected = [
        ("7", "Ada", None),
        (None, None, '{"author_id": "8", "na'),
        (None, None, None),
        (None, "Bo", None),
        (None, None, "export interrupted"),
    ]
    assert_rows(read_json(spark, bronze, RAW_AUTHORS), expected)
    inferred_df = read_json(spark, bronze)
    assert inferred_df.columns == ["author_id", "born", "name", "malformed_line"]
    assert_rows(inferred_df.drop("born"), expected)


def test_bronze_to_silver_reconciles_line_counts_and_is_idempotent(
    spark, bronze, tmp_path
):
    silver_path = str(tmp_path / "silver")
    for _ in range(2):
        line_counts_df = bronze_to_silver(spark, bronze, silver_path, RAW_AUTHORS)
        assert_rows(
            line_counts_df, [("one.json", 5, 2, 1, 2), ("the 2nd+%.json", 2, 0, 1, 1)]
        )
        assert spark.read.parquet(silver_path).count() == 3


def test_write_and_read_lines_round_trip(spark, tmp_path):
    lines = [
        ("{}", "001"),
        ("", "001"),
        ("  é ", "a/b=c%.json"),
        ("x", "_hidden"),
        ("x", ""),
        ("x", ""),
    ]
    write_lines(table(spark, lines, LINES_BY_FILE), str(tmp_path / "out"))
    assert_rows(read_lines(spark, str(tmp_path / "out")), lines)


@pytest.mark.parametrize("parts", [1, 2, 6])
def test_strips_byte_order_marks_consistently_on_every_line(spark, tmp_path, parts):
    lines = [
        (line, "f") for line in ['\ufeff{"name": "Ada"}', "\ufeff\ufeffx", "\ufeff"] * 2
    ]
    write_lines(
        table(spark, lines, LINES_BY_FILE).repartition(parts), str(tmp_path / "in")
    )
    assert_rows(
        read_json(spark, str(tmp_path / "in"), RAW_AUTHORS),
        [(None, "Ada", None), (None, None, "x")] * 2,
    )
    assert_rows(
        bronze_to_silver(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), RAW_AUTHORS
        ),
        [("f", 6, 2, 2, 2)],
    )
