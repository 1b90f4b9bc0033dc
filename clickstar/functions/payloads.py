"""Parse and validate JSON message payloads."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.schemas import EVENT_FIELDS, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Only these fields can have type mismatches. The string fallback accepts any JSON value.
_FALLBACK_STRING_TYPES = dict.fromkeys(
    ("time_stamp", "show_recommendation", "option"), "string"
)

# Spark parses numbers with a fraction or exponent as doubles, even for string fields. To preserve
# their text, they are quoted and prefixed with this sentinel (two Unicode noncharacters).
_NUMBER_SENTINEL = "\ufdd0\ufdef"
_DOUBLE_OR_NESTED = r'\A(?:[\[{"]|-?\d++\.\d++(?:E|\z))'
_FRACTION = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
_NEXT_FRACTION = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|-?\d++(?![.eE])|[^"'\d-]++)*+)"""
    f"({_FRACTION})"
)


def decode_payload(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_json(payload: Column) -> Column:
    """Check whether `payload` is valid UTF-8 containing exactly one standard JSON value.

    Spark's parsers ignore trailing content after the first value, so the text is parsed twice:
    wrapped in an array and wrapped in an object. Any trailing content fails one of the checks.
    """
    json_str = payload.cast("string")
    array_length = F.json_array_length(F.concat(F.lit("["), json_str, F.lit("]")))
    parsed_object = _parse(
        F.concat(F.lit('{"value":'), json_str, F.lit("}")), {}, _STRICT_JSON_OPTIONS
    )
    return (
        F.is_valid_utf8(json_str)
        & array_length.eqNullSafe(1)
        & parsed_object["fault"].isNull()
    )


def decode_event(json_str: Column, fields: Collection[str]) -> Column:
    """Parse an event into a struct of `fields`, the id, the three non-string fields and `fault`.

    `fault` is null if the object matches the schema, and otherwise `not_object`, `broken_json` or
    `bad_<field>`. Fields with a type mismatch become null; the rest are preserved. Null or blank
    input returns a null struct. The fast path parses once; only events with errors or possibly
    reformatted numbers take the slower fallback.
    """
    selected_fields = {*fields, "id", *_FALLBACK_STRING_TYPES}
    field_types = {
        name: data_type
        for name, data_type in EVENT_FIELDS.items()
        if name in selected_fields
    }

    def parse_fallback(tagged_json: Column) -> Column:
        event = _let(
            _parse(tagged_json, field_types | _FALLBACK_STRING_TYPES),
            lambda raw_event: _cast_and_validate(raw_event, tagged_json),
        )
        return _restore_numbers(event, field_types)

    def reparse_if_needed(event: Column) -> Column:
        use_fast_path = event["fault"].isNull() & ~_may_contain_fraction(
            event, json_str, field_types
        )
        tagged_json = F.regexp_replace(
            json_str, _NEXT_FRACTION, f'$1"{_NUMBER_SENTINEL}$2"'
        )
        return F.when(use_fast_path, event).otherwise(_let(tagged_json, parse_fallback))

    return _let(_parse(json_str, field_types), reparse_if_needed)


def last_entries(members: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value for duplicate keys."""
    keys = F.map_keys(members)
    entries = F.map_entries(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def last_value(members: Column, name: str) -> Column:
    """Return the last value for key `name` in a parsed JSON object. Indexing returns the first."""
    values = F.map_values(F.map_filter(members, lambda key, _: key == name))
    return F.try_element_at(values, F.lit(-1))


def parse_tagged_entries(json_str: Column) -> Column:
    """Return a JSON object's top-level (`key`, `value`) entries as strings; null for non-objects.

    `"7"` and `7` are indistinguishable as strings, so every JSON string, including keys, is
    prefixed with a one-letter type tag, which `strip_type_tag` removes and `json_type` reads.
    """
    tagged_json = F.regexp_replace(json_str, _STRING_TOKEN, '"s$1"')
    return _let(
        F.from_json(tagged_json, "map<string,string>", _STRICT_JSON_OPTIONS),
        last_entries,
    )


def strip_type_tag(tagged_str: Column) -> Column:
    """Remove the type tag from a key or string value returned by `parse_tagged_entries`."""
    return F.substr(tagged_str, F.lit(2))


def json_type(value: Column) -> Column:
    """Return a `parse_tagged_entries` value's JSON type. Integers have no fraction or exponent."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("number")
    )


def _let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once, regardless of how many times `body` references it."""
    return F.get(F.transform(F.array(expr), body), 0)


def _parse(
    json_str: Column,
    field_types: Mapping[str, str],
    options: Mapping[str, str] | None = None,
) -> Column:
    """Parse a JSON object into a struct of `field_types` plus the corrupt record field `fault`."""
    # Passing an option also stops Spark from pruning unused fields, whose types must be checked.
    schema = to_ddl({**field_types, "fault": "string"})
    return F.from_json(
        json_str, schema, {"columnNameOfCorruptRecord": "fault", **(options or {})}
    )


def _may_contain_fraction(
    event: Column, json_str: Column, field_types: Mapping[str, str]
) -> Column:
    """Check whether any parsed string may have come from an unquoted double or nested JSON."""
    field_checks = [
        event[name].rlike(_DOUBLE_OR_NESTED)
        & ~(json_str.contains(f'"{name}":"') | json_str.contains(f'"{name}": "'))
        for name, data_type in field_types.items()
        if data_type == "string"
    ]
    option_values = F.flatten(
        F.transform(F.array_compact(event["option"]), F.map_values)
    )
    option_check = F.exists(option_values, lambda value: value.rlike(_DOUBLE_OR_NESTED))
    return F.greatest(*field_checks, option_check, F.lit(False))


def _restore_numbers(event: Column, field_types: Mapping[str, str]) -> Column:
    """Restore sentinel-tagged numbers in an event's string values to their original text."""
    # After serialization, both quotes around a number nested in a field's JSON text are escaped.
    untagged_json = F.regexp_replace(
        F.to_json(event),
        rf'\\"{_NUMBER_SENTINEL}([^\\"]*+)\\"|{_NUMBER_SENTINEL}',
        "$1",
    )
    return F.from_json(untagged_json, to_ddl({**field_types, "fault": "string"}))


def _cast_and_validate(raw_event: Column, json_str: Column) -> Column:
    """Cast fallback string fields to their schema types and record the first error in `fault`."""

    def parse_typed_field(name: str, data_type: str) -> Column:
        # A variant preserves the value's original type. It is null for objects with duplicate keys.
        return _let(
            _parse(json_str, {name: "variant"})[name],
            lambda value: F.when(
                F.schema_of_variant(value) == data_type, value.cast(data_type)
            ),
        )

    timestamp = parse_typed_field("time_stamp", "BIGINT")
    show_recommendation = parse_typed_field("show_recommendation", "BOOLEAN")
    raw_option = raw_event["option"]
    parsed_option = _parse(
        F.concat(F.lit('{"option":'), raw_option, F.lit("}")),
        {"option": EVENT_FIELDS["option"]},
    )
    # An array and a JSON-encoded array string are indistinguishable once parsed as strings.
    is_array = _parse(json_str, {"option": "array<string>"})["option"].isNotNull()
    is_option_valid = raw_option.isNull() | (parsed_option["fault"].isNull() & is_array)
    error_code = (
        F.when(~json_str.rlike(r"\A[ \t\r\n]*\{"), "not_object")
        .when(raw_event["fault"].isNotNull(), "broken_json")
        .when(
            raw_event["time_stamp"].isNotNull() & timestamp.isNull(), "bad_time_stamp"
        )
        .when(
            raw_event["show_recommendation"].isNotNull() & show_recommendation.isNull(),
            "bad_show_recommendation",
        )
        .when(~is_option_valid, "bad_option")
    )
    return (
        raw_event.withField("id", F.when(raw_event["fault"].isNull(), raw_event["id"]))
        .withField("time_stamp", timestamp)
        .withField("show_recommendation", show_recommendation)
        .withField("option", F.when(is_option_valid, parsed_option["option"]))
        .withField("fault", error_code)
    )
