"""Strict parsing of JSON payloads and serialization of posts to topic messages.

``from_json`` alone is not exact enough. It ignores text after the object, turns a bare ``NaN`` (how
publishers encode a missing value) into a string, and rewrites ``12345678.0`` as ``1.2345678E7``. Regexes can
prevent this, but cost several times as much as parsing. Every payload therefore takes a fast path, which
also validates it, and only the few whose values may have been altered are reparsed exactly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

# The leading space ensures that an invalid escape such as \NaN stays invalid.
_NAN_PLACEHOLDER = " null"
# Skips string literals so that NaN inside a string is not matched.
_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
# Matches negative zero and floats other than simple ones like 1234.0. All other numbers round-trip unchanged.
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-0[\s,}\]]|-?+(?!\d{1,7}\.0[\s,}\]])\d++[.eE])"
_MAX_DOUBLE_LENGTH = 24
_BACKSLASH = r"\\(?:\\|u005[cC])"
# The parser writes an emoji in a nested value as a surrogate pair, matched here with its backslashes escaped again.
_SURROGATE_ESCAPE = r"\\(\\uD[89A-F])"


def parse_json_fast(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the payload inside an envelope whose final checksum field detects truncation and trailing content.

    The checksum (``seal``) is the payload's own hash, so the payload cannot forge it. :func:`unwrap_envelope`
    verifies it and extracts the ``fields`` from the result.
    """
    text = replace(
        try_validate_utf8(payload.cast("string")), lit("NaN"), lit(_NAN_PLACEHOLDER)
    )
    return from_json(
        concat(
            lit('{"values":['),
            text,
            lit('],"seal":'),
            xxhash64(payload).cast("string"),
            lit("}"),
        ),
        f"values array<struct<{_string_schema(fields)}>>, seal bigint, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )


def unwrap_envelope(envelope: Column, payload: Column) -> Column:
    """Return the fields from :func:`parse_json_fast`, or null unless the payload is a single complete JSON object."""
    is_valid = (envelope["seal"] == xxhash64(payload)) & envelope["fault"].isNull()
    return when(is_valid & (size(envelope["values"]) == 1), get(envelope["values"], 0))


def may_be_inexact(payload: Column, values: Sequence[Column]) -> Column:
    """Return whether the fast path may have altered a number, an emoji or a string containing ``NaN``."""

    def may_contain_number(value: Column) -> Column:
        maybe_float = (
            value.between("-", ":")
            & (octet_length(value) <= _MAX_DOUBLE_LENGTH)
            & value.contains(".")
        )
        maybe_nested = value.startswith("{") | (
            value.startswith("[") & ~value.startswith("['")
        )
        return maybe_float | maybe_nested | value.isin("0", '"Infinity"', '"-Infinity"')

    altered = reduce(
        or_,
        [value.contains(_NAN_PLACEHOLDER) | value.contains("\\uD") for value in values],
    )
    return altered | when(
        reduce(or_, map(may_contain_number, values)),
        payload.cast("string").rlike(_INEXACT_NUMBER),
    )


def parse_json_exact(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the fields of a valid payload, preserving strings and number formatting at any nesting depth."""
    marked_json = to_json(
        from_json(_quote_numbers(payload), _string_schema(fields), _STRICT_JSON_OPTIONS)
    )
    # Reserializing to JSON allows all fields to be restored in one step; nested quotes are escaped in this form.
    restored_json = _unquote_numbers(
        regexp_replace(marked_json, _SURROGATE_ESCAPE, "$1"), payload, quote='\\"'
    )
    return from_json(restored_json, _string_schema(fields), _STRICT_JSON_OPTIONS)


def parse_typed_fields(payload: Column, schema: str) -> Column:
    """Parse a valid payload into a struct. Fields whose JSON type does not match the schema are null."""
    return from_json(_replace_bare_nan(payload), schema, _STRICT_JSON_OPTIONS)


def parse_exact_strings(payload: Column, field: str, parsed_values: Column) -> Column:
    """Restore the original number formatting in a string array parsed by :func:`parse_typed_fields`."""
    marked_values = from_json(
        _quote_numbers(payload), f"`{field}` array<string>", _STRICT_JSON_OPTIONS
    )[field]
    exact_values = transform(
        marked_values, lambda text: _unquote_numbers(text, payload, quote='"')
    )
    needs_reparse = parsed_values.isNotNull() & payload.cast("string").rlike(
        _INEXACT_NUMBER
    )
    return when(needs_reparse, exact_values).otherwise(parsed_values)


def json_field_types(payload: Column) -> Column:
    """Map each top-level field name of a valid payload to its JSON type. Bare ``NaN`` counts as ``null``."""
    fields = from_json(
        _replace_bare_nan(payload), "map<string, variant>", _STRICT_JSON_OPTIONS
    )
    return transform_values(fields, lambda _, value: _json_type(value))


def may_contain_true(payload: Column) -> Column:
    """Return false only if no payload value can be ``true``, allowing for any case and Unicode escapes."""
    text = payload.cast("string")
    return text.rlike("(?i)true") | text.contains("\\u00")


def to_message(*fields: Column | str) -> Column:
    """Serialize the fields in order as compact JSON, with nulls omitted and timestamps as ``...T10:00:00.000Z``."""
    return to_json(struct(*fields), _JSON_WRITE_OPTIONS)


def from_message(payload: Column, schema: str) -> Column:
    """Deserialize a :func:`to_message` payload, skipping the validation needed for external publishers."""
    return from_json(payload.cast("string"), schema, _JSON_WRITE_OPTIONS)


def _replace_bare_nan(payload: Column) -> Column:
    text = payload.cast("string")
    return when(
        text.contains("NaN"), regexp_replace(text, _BARE_NAN, "$1null")
    ).otherwise(text)


def _number_markers(payload: Column) -> tuple[Column, Column]:
    """Return start and end markers for a quoted number. They embed the payload's hash so it cannot forge them."""
    payload_hash = F.hex(xxhash64(payload))
    return concat(lit("<"), payload_hash, lit("<")), concat(
        lit(">"), payload_hash, lit(">")
    )


def _quote_numbers(payload: Column) -> Column:
    """Wrap each number in markers and quotes so the parser preserves it. Also mark literal backslashes."""
    start_marker, end_marker = _number_markers(payload)
    replacement = concat(lit('$1"'), start_marker, lit("$2"), end_marker, lit('"'))
    text = regexp_replace(
        _replace_bare_nan(payload), lit(_BACKSLASH), concat(lit("$0"), start_marker)
    )
    return regexp_replace(text, lit(_NUMBER), replacement)


def _unquote_numbers(text: Column, payload: Column, quote: str) -> Column:
    """Undo :func:`_quote_numbers`, also stripping the ``quote`` that remains around numbers in nested values."""
    start_marker, end_marker = _number_markers(payload)
    for marker in (
        concat(lit(quote), start_marker),
        concat(end_marker, lit(quote)),
        start_marker,
        end_marker,
    ):
        text = replace(text, marker)
    return text


def _json_type(value: Column) -> Column:
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_name = when(
        variant_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(variant_type)
    )
    return type_name.when(
        variant_type.isNull() | (variant_type == "VOID"), "null"
    ).otherwise("number")


def _string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in fields)
