"""Strict JSON parsing that preserves each value's JSON type, so that 1, 1.0 and "1" remain distinguishable.

JSON values lose their type when read as strings, so every string and number is tagged before parsing:
"abc" becomes ":abc", and 1.5 becomes "1.5:". A member's value is then a tagged string or number, `true` or `false`,
the tagged text of an array or object, or null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_LITERAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Leave a number before a colon untagged so that parsing fails; quoting it would make it a valid member name.
_NUMBER_VALUE_PATTERN = rf"({_NUMBER_LITERAL_PATTERN})(?!\s*+:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

# In Java regex, a greedy quantifier over enumerated characters is faster than a possessive quantifier or a range.
_UNESCAPED_PATTERN = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(0x20)) + "]*"
# "Simple" JSON has no whitespace between tokens and no escape sequences other than escaped quotes.
_SIMPLE_TEXT_PATTERN = rf'{_UNESCAPED_PATTERN}(?:\\"{_UNESCAPED_PATTERN})*+'
_SIMPLE_SCALAR_PATTERN = rf'(?:"{_SIMPLE_TEXT_PATTERN}"|{_NUMBER_LITERAL_PATTERN}|null)'
# Matches a simple JSON string, number or null, or a flat object of those values.
SIMPLE_VALUE_PATTERN = rf'(?:{_SIMPLE_SCALAR_PATTERN}|\{{"\w++":{_SIMPLE_SCALAR_PATTERN}(?:,"\w++":{_SIMPLE_SCALAR_PATTERN})*+\}})'


def simple_object_pattern(member_types: Mapping[str, str]) -> str:
    """Build a regex for a simple JSON object with exactly these members, in order, each a string or a number."""
    member_patterns = [
        f'"{name}":'
        + (
            f'"{_SIMPLE_TEXT_PATTERN}"'
            if data_type == "string"
            else _NUMBER_LITERAL_PATTERN
        )
        for name, data_type in member_types.items()
    ]
    return r"\{" + ",".join(member_patterns) + r"\}"


def extract_simple_values(
    text: Column, template: str, value_types: Sequence[str]
) -> Column:
    """Extract an array of tagged values from simple JSON with a known layout. On a mismatch, every element is ":".

    `template` is a regex with a `%s` placeholder per value, and `value_types` marks each as a string or a number. A
    single regex match validates the text and extracts the values, which is much cheaper than `parse_object`.
    """
    pattern = template % tuple(
        (
            f'"({_SIMPLE_TEXT_PATTERN})"'
            if data_type == "string"
            else f"({_NUMBER_LITERAL_PATTERN})"
        )
        for data_type in value_types
    )
    replacement = "\n".join(
        f":${group}" if data_type == "string" else f"${group}:"
        for group, data_type in enumerate(value_types, start=1)
    )
    tagged = regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*+)", replacement)
    return split(replace(tagged, lit('\\"'), lit('"')), "\n")


def parse_object(text: Column, names: Sequence[str]) -> Column:
    """Parse the named members of a well-formed JSON object into a struct of tagged values; null for any other input.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an envelope with a sentinel
    that must immediately follow it. The input can't spoof the sentinel because all of its member names are tagged.
    """
    tagged = regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_VALUE_PATTERN}", '"$2:$1"'
    )
    wrapped = concat(lit('{"values":['), tagged, lit(',{"closes":true}]}'))
    fields_ddl = ", ".join(f"`:{name}`: string" for name in names)
    parsed = from_json(
        wrapped,
        f"values array<struct<{fields_ddl}, closes: boolean>>, trouble string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(envelope: Column) -> Column:
        value = get(envelope["values"], 0)
        is_valid = (
            envelope["trouble"].isNull()
            & value.isNotNull()
            & get(envelope["values"], 1)["closes"]
        )
        return when(
            is_valid, struct(*[value[f":{name}"].alias(name) for name in names])
        )

    return transform(array(parsed), unwrap)[0]


def parse_json_object(value: Column) -> Column:
    """Parse a tagged object into a map for `get_member_names` and `get_last_member`; null for any other value."""
    return from_json(when(value.startswith("{"), value), "map<string, string>")


def get_member_names(members: Column) -> Column:
    return transform(map_keys(members), json_string)


def get_last_member(members: Column, name: str | Column) -> Column:
    """Return the value for `name`. JSON allows duplicate keys, in which case the last occurrence is used."""
    reverse_position = array_position(
        reverse(map_keys(members)), concat(lit(":"), lit(name))
    ).cast("int")
    return get(map_values(members), size(members) - reverse_position)


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.endswith(":"), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )


def json_string(value: Column) -> Column:
    """Return a JSON string without its tag; null for any other value."""
    return when(value.startswith(":"), substr(value, lit(2)))


def json_integer(value: Column, data_type: str) -> Column:
    """Cast a JSON number with no fraction or exponent to the integer `data_type`; null on overflow or other values."""
    return when(
        value.rlike(r"\A-?\d+:\z"), substring_index(value, ":", 1).try_cast(data_type)
    )


def json_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to the decimal `data_type`; null on overflow or other values."""
    number_text = substring_index(value, ":", 1)
    # Cast scientific notation via double, since expanding an extreme exponent as a decimal would hang.
    return when(value.rlike(r"\A[-\d.]+:"), number_text.try_cast(data_type)).when(
        json_type(value) == "number", number_text.try_cast("double").try_cast(data_type)
    )
