"""Strict parsing and editing of untrusted JSON objects.

`from_json` alone is too permissive for validation: it accepts single quotes, ignores trailing
content after the first value, unwraps arrays and returns partial results for malformed objects.
"""

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    left,
    length,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    trim,
    when,
    zip_with,
)

# By default Spark rejects deep nesting, long numbers and long strings, even in unselected members.
NO_SIZE_LIMITS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

# Input is wrapped in an envelope that is well-formed only if it contains exactly one value. The
# sentinel key is random so that a crafted payload cannot close the envelope early.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **NO_SIZE_LIMITS,
}

# The parser's limit of 50,000 on member name length is not configurable.
_MAX_NAME_LENGTH = 10_000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'

# The parser converts numbers with a fraction or exponent to doubles. These match parsed values that
# may contain such a number, and raw text that may exceed the precision or range of a double.
_POSSIBLE_DOUBLE_PATTERN = r'\A(?:-?\d+\.|"-?Infinity"|[\[{])'
_PRECISION_LOSS_PATTERN = r"[\d.]{16}|\d[eE][+-]?\d{3}"

# Matches a delimiter (brace, bracket or comma) and the text up to the next one outside a string.
_SEGMENT_PATTERN = r'[{}\[\],](?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\],]++)*+'

_JSON_WHITESPACE = " \t\r\n"
_STRING_ARRAY_TYPE = "array<string>"


def parse_json_object(text: Column, members: Collection[str]) -> Column:
    """Parse top-level members into a struct; null unless `text` is exactly one strict JSON object.

    Strings are decoded, other values are returned as equivalent JSON text, and missing members
    are null. For duplicate names, the last occurrence is used.
    """
    return _let(
        _parse_with_sentinel(text, members),
        lambda parsed: _restore_number_precision(parsed, text, members),
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one strict JSON object."""
    return _parse_with_sentinel(text, ()).isNotNull()


def is_json_array(text: Column) -> Column:
    """Check whether `text` is exactly one strict JSON array. Return null for null input."""
    # Only a single JSON value is valid both as a member value and as the contents of an array.
    as_member = concat(lit('{"value":'), text, lit("}"))
    as_element = concat(lit('{"value":['), text, lit("]}"))
    return (
        text.rlike(r"\A\s*\[") & is_json_object(as_member) & is_json_object(as_element)
    )


def split_json_elements(text: Column) -> Column:
    """Split a strict JSON array or object into the raw text of its elements or members."""

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["depth"] + _depth_delta(segment)
        index = state["index"]
        boundaries = state["borders"]
        is_boundary = (
            (index == 1) | (depth == 0) | ((depth == 1) & segment.startswith(","))
        )
        new_boundaries = when(is_boundary, array_append(boundaries, index)).otherwise(
            boundaries
        )
        return _boundary_scan_state(depth, index + 1, new_boundaries)

    def group_segments(segments: Column) -> Column:
        def split_at_boundaries(state: Column) -> Column:
            def join_segments(stop: Column, i: Column) -> Column:
                start = state["borders"][i]
                return array_join(F.slice(segments, start, stop - start), "")

            return transform(
                F.slice(state["borders"], 2, size(segments)), join_segments
            )

        initial_state = _boundary_scan_state(lit(0), lit(1), array().cast("array<int>"))
        is_flat = (
            size(F.filter(segments, lambda segment: ~segment.startswith(","))) == 2
        )
        nested_elements = aggregate(
            segments, initial_state, update_state, split_at_boundaries
        )
        return when(is_flat, F.slice(segments, 1, size(segments) - 1)).otherwise(
            nested_elements
        )

    delimited_elements = _let(
        regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), group_segments
    )
    elements = transform(
        delimited_elements, lambda x: btrim(substr(x, lit(2)), lit(_JSON_WHITESPACE))
    )
    return array_remove(elements, "")


def parse_json_members(text: Column) -> Column:
    """Parse all top-level members of a strict JSON object, preserving their order.

    Each has a decoded `name` and a raw `quoted_name` and `value`. Members are deduplicated by
    name, keeping the last occurrence.
    """

    def parse_member(raw_member: Column) -> Column:
        def build_struct(quoted_name: Column) -> Column:
            remainder = substr(raw_member, length(quoted_name) + 1)
            return struct(
                decode_json_string(quoted_name).alias("name"),
                quoted_name.alias("quoted_name"),
                btrim(remainder, lit(f":{_JSON_WHITESPACE}")).alias("value"),
            )

        return _let(
            regexp_extract(raw_member, r'\A"(?:[^"\\]++|\\.)*+"', 0), build_struct
        )

    def deduplicate(members: Column) -> Column:
        def keep_last(reversed_names: Column) -> Column:
            def is_last(member: Column, i: Column) -> Column:
                return (
                    array_position(reversed_names, member["name"]) == size(members) - i
                )

            has_duplicates = size(array_distinct(reversed_names)) < size(members)
            return when(has_duplicates, F.filter(members, is_last)).otherwise(members)

        return _let(reverse(members["name"]), keep_last)

    return _let(transform(split_json_elements(text), parse_member), deduplicate)


def decode_json_string(value: Column) -> Column:
    """Decode a strict JSON string value. Return null for other JSON types."""
    unescaped = from_json(
        concat(lit("["), value, lit("]")), _STRING_ARRAY_TYPE, NO_SIZE_LIMITS
    )[0]
    unquoted = substr(value, lit(2), length(value) - 2)
    text = when(value.contains("\\"), unescaped).otherwise(unquoted)
    return when(value.startswith('"'), text)


def json_type(value: Column) -> Column:
    """Return a strict JSON value's type. An `integer`, of any size, has no fraction or exponent."""
    return (
        when(value.startswith('"'), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value == "null", "null")
        .when(value.rlike("[.eE]"), "number")
        .otherwise("integer")
    )


def truncate_member_names(text: Column) -> Column:
    """Truncate member names to fit the parser's length limit. Malformed JSON stays malformed."""
    long_name_pattern = rf'("{_STRING_CHAR_PATTERN}{{{_MAX_NAME_LENGTH}}}+){_STRING_CHAR_PATTERN}++("(?=\s*+:))'
    string_pattern = r'("(?:[^"\\]++|\\.)*+"?)'
    truncated = regexp_replace(
        text, f"(?s){long_name_pattern}|{string_pattern}", "$1$2$3"
    )
    return when(octet_length(text) > _MAX_NAME_LENGTH, truncated).otherwise(text)


def is_string_member(text: Column, name: str, value: Column) -> Column:
    """Check whether `value`, as returned by `parse_json_object`, was a JSON string in `text`.

    The text is reparsed only if the value could also be interpreted as another JSON type.
    """
    is_ambiguous = left(value, lit(1)).isin(*"-0123456789[{") | value.isin(
        "true", "false"
    )
    return when(is_ambiguous, _is_quoted(text, name)).otherwise(value.isNotNull())


def parse_integer_member(text: Column, name: str, value: Column) -> Column:
    """Cast a `parse_json_object` value to int; null unless it was a 32-bit JSON integer in `text`.

    The text is reparsed only if it contains the quoted value or escapes that could encode it.
    """
    could_be_quoted = text.contains(concat(lit('"'), value, lit('"'))) | text.contains(
        "\\"
    )
    return when(could_be_quoted & _is_quoted(text, name), None).otherwise(
        value.try_cast("int")
    )


def set_json_member(text: Column, name: str, value: Column) -> Column:
    """Return a single-line JSON object with exactly one top-level member `name`, set to `value`.

    The text is edited rather than reserialized, so other members are preserved verbatim.
    The object must have at least one other member, and `name` and `value` must be plain words
    that need no escaping.
    """
    member_suffix = concat(lit(f',"{name}":"'), value, lit('"}'))
    may_have_member = text.contains(name) | text.contains("\\u00")
    is_trimmed_line = (
        text.startswith("{")
        & text.endswith("}")
        & ~text.contains("\n")
        & ~text.contains("\r")
    )
    # In strict JSON a raw line break or tab can only be whitespace between tokens.
    line = trim(regexp_replace(text, r"[\n\r\t]", " "))
    unclosed_json = left(line, length(line) - 1)
    prefix = (
        when(may_have_member, _remove_member(unclosed_json, name))
        .when(is_trimmed_line, left(text, length(text) - 1))
        .otherwise(unclosed_json)
    )
    return concat(prefix, member_suffix)


def _parse_with_sentinel(text: Column, members: Collection[str]) -> Column:
    """Parse `members` with `from_json`; null unless `text` is exactly one strict JSON object."""
    fields_ddl = "".join(f"`{name}`: string, " for name in members)
    prefix = lit(f'{{"{_SENTINEL_KEY}":[')
    suffix = lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    envelope = from_json(
        concat(prefix, truncate_member_names(text), suffix),
        f"{_SENTINEL_KEY} array<struct<{fields_ddl}{_SENTINEL_KEY}: boolean>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        return when(
            parsed["error"].isNull() & get(values, 1)[_SENTINEL_KEY], get(values, 0)
        )

    return _let(envelope, unwrap)


def _is_quoted(text: Column, name: str) -> Column:
    variant = from_json(
        truncate_member_names(text), f"`{name}` variant", NO_SIZE_LIMITS
    )[name]
    return schema_of_variant(variant).eqNullSafe("STRING")


def _restore_number_precision(
    parsed: Column, text: Column, members: Collection[str]
) -> Column:
    """Replace `parsed` values with their raw text wherever a number may have lost precision."""
    values = array([parsed[name] for name in members])
    prefix_patterns = lit(
        [rf'\A[{{,]\s*"{_member_name_pattern(name)}"\s*:\s*' for name in members]
    )

    def restore_value(value: Column, prefix_pattern: Column) -> Column:
        def select_value(raw_value: Column) -> Column:
            may_lose_precision = ~raw_value.startswith('"') & raw_value.rlike(
                _PRECISION_LOSS_PATTERN
            )
            return when(may_lose_precision, raw_value).otherwise(value)

        exact_value = _let(_extract_raw_value(text, prefix_pattern), select_value)
        return when(value.rlike(_POSSIBLE_DOUBLE_PATTERN), exact_value).otherwise(value)

    def to_struct(exact_values: Column) -> Column:
        return struct([exact_values[i].alias(name) for i, name in enumerate(members)])

    needs_precision_check = exists(
        values, lambda value: value.contains(".") | value.contains('"')
    )
    restored = _let(zip_with(values, prefix_patterns, restore_value), to_struct)
    return when(needs_precision_check, restored).otherwise(
        parsed.dropFields(_SENTINEL_KEY)
    )


def _extract_raw_value(text: Column, prefix_pattern: Column) -> Column:
    """Extract the raw value of the last top-level member that matches `prefix_pattern`."""

    def build_state(*fields: Column) -> Column:
        names = ("depth", "index", "first", "stop")
        return struct([field.alias(name) for field, name in zip(fields, names)])

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["depth"] + _depth_delta(segment)
        index = state["index"]
        is_member_start = (index == 1) | ((depth == 1) & segment.startswith(","))
        is_match = is_member_start & regexp_like(segment, prefix_pattern)
        is_match_end = (is_member_start | (depth == 0)) & (
            state["stop"] <= state["first"]
        )
        start = when(is_match, index).otherwise(state["first"])
        return build_state(
            depth, index + 1, start, when(is_match_end, index).otherwise(state["stop"])
        )

    def find_member(segments: Column) -> Column:
        def join_segments(state: Column) -> Column:
            return array_join(
                F.slice(segments, state["first"], state["stop"] - state["first"]), ""
            )

        return aggregate(
            segments, build_state(*map(lit, (0, 1, 1, 1))), update_state, join_segments
        )

    raw_member = _let(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), find_member)
    return btrim(
        regexp_replace(raw_member, prefix_pattern, lit("")), lit(_JSON_WHITESPACE)
    )


def _member_name_pattern(name: str) -> str:
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


def _depth_delta(segment: Column) -> Column:
    delimiter = left(segment, lit(1))
    return when(delimiter.isin("{", "["), 1).when(delimiter == ",", 0).otherwise(-1)


def _boundary_scan_state(depth: Column, index: Column, boundaries: Column) -> Column:
    return struct(
        depth.alias("depth"), index.alias("index"), boundaries.alias("borders")
    )


def _remove_member(unclosed_json: Column, name: str) -> Column:
    """Remove all top-level members named `name` from JSON object text with no closing brace."""
    name_pattern = _member_name_pattern(name)

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["depth"]
        index = state["index"]
        boundaries = state["borders"]
        # Boundaries alternate between the start and stop indices of the segment ranges to keep.
        in_retained_range = size(boundaries) % 2 == 1
        is_boundary = (depth == 0) & (
            segment.rlike(rf'\A, *"{name_pattern}"') == in_retained_range
        )
        new_boundaries = when(is_boundary, array_append(boundaries, index)).otherwise(
            boundaries
        )
        return _boundary_scan_state(
            depth + _depth_delta(segment), index + 1, new_boundaries
        )

    def build_retained_text(segments: Column) -> Column:
        def join_ranges(state: Column) -> Column:
            def extract_range(start: Column, i: Column) -> Column:
                stop = coalesce(get(state["borders"], i + 1), state["index"])
                text = array_join(F.slice(segments, start, stop - start), "")
                return when(i % 2 == 0, text)

            return array_join(transform(state["borders"], extract_range), "")

        initial_state = _boundary_scan_state(lit(0), lit(1), array().cast("array<int>"))
        return aggregate(segments, initial_state, update_state, join_ranges)

    # Replace the opening brace with a comma so that every member starts with the same delimiter.
    segments = regexp_extract_all(
        overlay(unclosed_json, lit(","), 1), lit(_SEGMENT_PATTERN), 0
    )
    return overlay(_let(segments, build_retained_text), lit("{"), 1)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]
