"""Strict JSON parsing.

``from_json`` alone is lenient: it accepts single quotes and NaN, ignores anything after the first value and
returns partial results for truncated input. These functions disable the former and detect the rest by appending
a sentinel to the input. The sentinel is parsed at the expected position only if the input is exactly one value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, bind, column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_KEY = "wakeline_end_of_text"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'
_STRING_TAG, _NUMBER_TAG = "s", "n"
# Group 1 is everything from the previous match to the next number outside a string; group 2 is that number.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)([\d.eE+-]++)'


def is_json_object(text: ColumnOrName) -> Column:
    """Return true if a string is exactly one well-formed JSON object, otherwise false or null."""
    text = column(text)
    pair = F.from_json(
        _append_sentinel(text, "[", "]"),
        f"array<struct<{_SENTINEL_KEY} string>>",
        STRICT_JSON_OPTIONS,
    )
    return bind(pair, lambda parsed: _ends_with_sentinel(parsed, text))


def parse_object(text: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """Parse the given fields into a struct. Returns null unless the string is exactly one well-formed JSON object.

    A field that is missing or has the wrong type is null and does not affect the others.
    """
    text = column(text)
    fields_ddl = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {**fields, _SENTINEL_KEY: "string"}.items()
    )
    schema = f"pair array<struct<{fields_ddl}>>, faulty string"
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "faulty"}

    def extract_if_valid(parsed: Column) -> Column:
        # Spark skips unreadable fields, whether mistyped or malformed, so only corrupt records need a second parse.
        is_valid = _ends_with_sentinel(parsed["pair"], text) & (
            parsed["faulty"].isNull() | is_json_object(text)
        )
        return F.when(is_valid, F.get(parsed["pair"], 0).dropFields(_SENTINEL_KEY))

    return bind(
        F.from_json(_append_sentinel(text, '{"pair":[', "]}"), schema, options),
        extract_if_valid,
    )


def parse_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of strings. Returns null unless the input is exactly one well-formed array.

    String elements are unquoted, nulls stay null and all other elements are returned as JSON text.
    """
    text = column(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',["'), _sentinel_checksum(text), F.lit('"]]')
    )
    parsed = F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)
    return bind(
        parsed,
        lambda pair: F.when(
            F.get(F.get(pair, 1), 0) == _sentinel_checksum(text), F.get(pair, 0)
        ),
    )


def parse_object_array(text: ColumnOrName) -> Column:
    """Like :func:`parse_array`, but replace every non-object element with null.

    Numbers keep their exact value, even if it cannot be represented as a double.
    """
    text = column(text)
    # A string element starting with a brace looks like an object, and a number with an exponent or over 15 digits
    # may lose precision as a double. Only these cases need a second parse, with strings and numbers as tagged strings.
    needs_reparse = text.rlike(r'"(?:\{|\\u007[bB])|\d(?:[eE][-+\d]|[\d.]{16})')
    tagged_text = F.regexp_replace(
        tag_strings(text), _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )
    tagged_elements = F.when(needs_reparse, parse_array(tagged_text)).otherwise(
        F.array()
    )

    def object_or_null(plain: Column, tagged: Column) -> Column:
        untagged = F.regexp_replace(
            tagged,
            f'"{_NUMBER_TAG}([^"]++)"|("){_STRING_TAG}({_STRING_CONTENT_PATTERN}")',
            "$1$2$3",
        )
        return F.when(
            F.coalesce(tagged, plain).startswith("{"), F.coalesce(untagged, plain)
        )

    return F.zip_with(parse_array(text), tagged_elements, object_or_null)


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix every string in a JSON document, including keys, with a one-letter type tag.

    When parsed as strings, "5" and 5 are indistinguishable. After tagging, the first character identifies the type.
    """
    return F.regexp_replace(
        text, f'"({_STRING_CONTENT_PATTERN})"', f'"{_STRING_TAG}$1"'
    )


def tag_key(name: str) -> str:
    return _STRING_TAG + name


def untag_string(value: Column) -> Column:
    """Strip the type tag from a key or string parsed from tagged JSON."""
    return F.substr(value, F.lit(2))


def tagged_json_type(value: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string from tagged JSON."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def shape(text: ColumnOrName) -> Column:
    """Replace string values with "" and numbers with 0 in well-formed JSON, preserving keys and types."""
    strings_blanked = F.regexp_replace(
        text, rf'({_STRING_PATTERN}\s*+:)|("){_STRING_CONTENT_PATTERN}"', "$1$2$2"
    )
    return F.regexp_replace(strings_blanked, _NEXT_NUMBER_PATTERN, "$10")


def parse_object_entries(text: Column) -> Column:
    """Parse a JSON object into (key, value) entries with string values, keeping the last entry for duplicate keys."""

    def keep_last_per_key(entries: Column) -> Column:
        reversed_keys = F.reverse(entries["key"])
        return F.filter(
            entries,
            lambda entry, index: F.array_position(reversed_keys, entry["key"])
            == F.size(entries) - index,
        )

    def deduplicate(entries: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
        return F.when(has_duplicates, keep_last_per_key(entries)).otherwise(entries)

    return bind(
        F.map_entries(F.from_json(text, "map<string, string>", STRICT_JSON_OPTIONS)),
        deduplicate,
    )


def _sentinel_checksum(text: Column) -> Column:
    """Derive the sentinel value from a hash of the input, so that the input cannot spoof it."""
    return F.xxhash64(text).cast("string")


def _append_sentinel(text: Column, prefix: str, suffix: str) -> Column:
    return F.concat(
        F.lit(prefix),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":"'),
        _sentinel_checksum(text),
        F.lit('"}' + suffix),
    )


def _ends_with_sentinel(pair: Column, text: Column) -> Column:
    return F.get(pair, 0).isNotNull() & (
        F.get(pair, 1)[_SENTINEL_KEY] == _sentinel_checksum(text)
    )
