"""Strict, lossless parsing of JSON Lines.

By default, ``from_json`` ignores trailing content after the first value, accepts single quotes and ``NaN``, and
reserializes non-string values that it reads as strings (``4.50`` becomes ``4.5``). The silver layer must not hide
corrupt records or alter values, so these expressions wrap ``from_json`` to prevent both.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    btrim,
    concat,
    exists,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from reviewlake.functions import all_of, any_of
from reviewlake.schemas import STRING, field_types, make_schema

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches the start of a reserialized array, object, infinity or decimal number.
_RESERIALIZED_PATTERN = r'^(?:[\[{"]|-?[0-9]++\.)'

# -0 is reserialized as 0, the only case that cannot be detected from the parsed value.
_NEGATIVE_ZERO_PATTERN = r"-0[,}\s]"

# Matches everything up to and including the next bracket, comma or colon outside a string.
_TOKEN_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^"\[\]{{}},:]++)*+[\[\]{{}},:]'


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse ``line`` into a struct, or return null unless it is exactly one valid JSON object matching ``schema``.

    String fields accept any value: JSON strings are unescaped and other values are kept verbatim. Array-of-struct
    fields must be null or an array of objects and nulls. All other fields must be convertible to their declared type.
    For duplicate keys, the last value is used. Most lines are parsed once; a line is reparsed only if the first
    attempt fails or may have altered a value.
    """

    def reparse_if_needed(row: Column) -> Column:
        needs_reparse = (
            row.isNull()
            | _may_be_reserialized(row, schema)
            | line.rlike(_NEGATIVE_ZERO_PATTERN)
        )
        return when(needs_reparse, _parse_verbatim(line, schema)).otherwise(row)

    return _evaluate_once(_parse_strict(line, schema), reparse_if_needed)


def infer_field_types(line: Column) -> Column:
    """Return the top-level ``(field_name, json_type)`` pairs of ``line``, or null unless it is exactly one JSON object."""
    # Replace string values with "" so that each value's type can be inferred from its first character.
    masked_line = regexp_replace(
        line, rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}', '$1""'
    )
    reversed_entries = reverse(
        map_entries(from_json(masked_line, MapType(STRING, STRING), _JSON_OPTIONS))
    )

    def infer_type_per_key(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return transform(
            deduplicated,
            lambda entry: struct(
                entry["key"].alias("field_name"),
                _infer_json_type(entry["value"]).alias("json_type"),
            ),
        )

    return when(_is_object(line), _evaluate_once(reversed_entries, infer_type_per_key))


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _parse_strict(line: Column, schema: StructType) -> Column:
    """Parse ``line`` with ``from_json``, returning null unless it is exactly one valid JSON object.

    The line is embedded in an array between two sentinel entries that contain its hash. Any content other than
    a single object makes the array malformed, changes its length or displaces a sentinel.
    """
    line_hash = xxhash64(line).cast("string")
    sentinel = concat(lit('{"_seal":'), line_hash, lit("}"))
    envelope = concat(
        lit('{"entries":['), sentinel, lit(","), line, lit(","), sentinel, lit("]}")
    )

    def extract_payload(parsed: Column) -> Column:
        first, payload, last = (get(parsed["entries"], index) for index in range(3))
        is_intact = (
            (size(parsed["entries"]) == 3)
            & (first["_seal"] == last["_seal"])
            & (last["_seal"] == line_hash)
        )
        return when(parsed["error"].isNull() & is_intact, payload.dropFields("_seal"))

    envelope_schema = make_schema(
        entries=ArrayType(make_schema(**field_types(schema), _seal=STRING)),
        error=STRING,
    )
    return _evaluate_once(
        from_json(envelope, envelope_schema, _JSON_OPTIONS), extract_payload
    )


def _may_be_reserialized(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return any_of(
                _may_be_reserialized(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            return exists(
                value,
                lambda element: _may_be_reserialized(element, data_type.elementType),
            )
        case StringType():
            return value.rlike(_RESERIALIZED_PATTERN)
        case _:
            return lit(False)


def _is_object(line: Column) -> Column:
    return _parse_strict(line, make_schema(_unused=STRING)).isNotNull()


def _parse_verbatim(line: Column, schema: StructType) -> Column:
    """Parse ``line`` by extracting each value from the raw text. This is the slow path of ``parse_object``."""

    def extract_raw_values(parts: Column) -> Column:
        keys, values = (
            reverse(F.filter(parts, lambda _, index: index % 2 == parity))
            for parity in (0, 1)
        )

        def get_last_value_per_field(unescaped_keys: Column) -> Column:
            indices = [
                array_position(unescaped_keys, name).cast("int") - 1
                for name in schema.names
            ]
            return transform(
                array(*[get(values, index) for index in indices]),
                lambda v: when(v != "null", v),
            )

        return _evaluate_once(
            _unescape_strings(array_join(keys, ",")), get_last_value_per_field
        )

    def to_record(raw_values: Column) -> Column:
        def null_if_conversion_failed(row: Column) -> Column:
            field_checks = [
                raw_values[i].isNull() | row[name].isNotNull()
                for i, name in enumerate(schema.names)
            ]
            return when(all_of(field_checks), row)

        converted = [
            _convert_raw_value(raw_values[i], field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
        return _evaluate_once(struct(*converted), null_if_conversion_failed)

    return when(
        _is_object(line),
        _evaluate_once(
            _evaluate_once(_split_top_level(line), extract_raw_values), to_record
        ),
    )


def _unescape_strings(strings: Column) -> Column:
    """Decode comma-separated JSON string literals into an array of strings."""
    return from_json(
        concat(lit("["), strings, lit("]")), ArrayType(STRING), _JSON_OPTIONS
    )


def _split_top_level(text: Column) -> Column:
    """Split valid JSON into raw top-level array elements or alternating object keys and values. Values may nest to any depth."""

    def consume_token(state: Column, token: Column) -> Column:
        delimiter = right(token, lit(1))
        end = state["end"] + length(token)
        depth = state["depth"] + delimiter.isin("[", "{").cast("int")
        split_offsets = when(depth == 1, array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        return make_state(
            depth - delimiter.isin("]", "}").cast("int"), end, split_offsets
        )

    def make_state(depth: Column, end: Column, split_offsets: Column) -> Column:
        return struct(depth, end, split_offsets).cast(
            "struct<depth: int, end: int, cuts: array<int>>"
        )

    def extract_parts(state: Column) -> Column:
        def slice_part(offset: Column, index: Column) -> Column:
            return btrim(
                substr(text, offset + 1, get(state["cuts"], index + 1) - offset - 1),
                lit(" \t\r\n"),
            )

        return F.filter(transform(state["cuts"], slice_part), lambda part: part != "")

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return aggregate(
        tokens, make_state(lit(0), lit(0), array()), consume_token, extract_parts
    )


def _convert_raw_value(raw_value: Column, data_type: DataType) -> Column:
    match data_type:
        case ArrayType(elementType=StructType() as element_schema):
            return _parse_record_list(raw_value, element_schema)
        case ArrayType() | MapType() | StructType():
            return when(
                ~raw_value.startswith('"'),
                from_json(raw_value, data_type, _JSON_OPTIONS),
            )
        case _:
            return (
                when(raw_value.startswith('"'), _unescape_strings(raw_value)[0])
                .otherwise(raw_value)
                .try_cast(data_type)
            )


def _parse_record_list(text: Column, schema: StructType) -> Column:
    """Parse a JSON array into structs, or return null unless ``text`` is an array of nulls and objects matching ``schema``."""

    def parse_elements(elements: Column) -> Column:
        def null_if_parsing_failed(records: Column) -> Column:
            null_count = size(elements) - size(array_remove(elements, "null"))
            return when(
                size(array_compact(records)) + null_count == size(elements), records
            )

        return _evaluate_once(
            transform(elements, lambda element: _parse_verbatim(element, schema)),
            null_if_parsing_failed,
        )

    return when(
        text.startswith("["), _evaluate_once(_split_top_level(text), parse_elements)
    )
