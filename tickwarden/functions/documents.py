"""Strict JSON parsers that isolate type errors.

``from_json`` alone ignores trailing content, accepts single quotes, and rejects an entire array
when one element has the wrong type. These parsers accept only well-formed documents (unquoted NaN
and Infinity count as numbers) and limit a type mismatch to the affected field.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickwarden.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_FLAT_HEADER = rf'\A\[(\s*+\{{(?:[^{{}}"]++|{_STRING_LITERAL})*+\}})'
_STRING_MARKER = "'"

# Use a random key so that input documents cannot spoof the wrapper added by _parse_wrapped.
_SENTINEL_KEY = secrets.token_hex(8)


def decode_utf8(payload: Column) -> Column:
    """Decode a binary ``payload``, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type.

    Objects are tried first: they are the common case, and their fields can be skipped, not copied.
    """
    is_object = let(_parse_wrapped(text, StructType()), _has_single_value)
    return is_object | let(_parse_wrapped(text, StringType()), _has_single_value)


def parse_json_strict(
    text: Column, schema: DataType, path: Sequence[str] = ()
) -> Column:
    """Parse the value at ``path``, returning null for malformed JSON or a schema mismatch."""
    for name in reversed(path):
        schema = StructType([StructField(name, schema)])
    value = let(_parse_wrapped(text, schema), _unwrap_single_value)
    for name in path:
        value = value[name]
    return value


def extract_raw_elements(text: Column, path: Sequence[str] = ()) -> Column:
    """Return the raw JSON of each array element at ``path``, or null if there is no such array.

    String elements become null so that JSON embedded in them is not mistaken for nested data.
    Such strings require an escaped quote, so only documents containing one are parsed twice.
    """
    elements = parse_json_strict(text, ArrayType(StringType()), path)
    variants = F.coalesce(
        parse_json_strict(text, ArrayType(VariantType()), path), F.array()
    )

    def null_if_string(element: Column, variant: Column) -> Column:
        return F.when(~F.schema_of_variant(variant).eqNullSafe("STRING"), element)

    has_escaped_quote = text.contains('\\"')
    return F.when(
        has_escaped_quote, F.zip_with(elements, variants, null_if_string)
    ).otherwise(elements)


def parse_records(text: Column, schema: StructType, path: Sequence[str] = ()) -> Column:
    """Parse the array at ``path`` into flat records, returning null if there is no such array.

    Element positions are preserved. Mistyped fields become null, as do all fields of a non-object
    element. Only documents with these errors fall back to per-element parsing.
    """
    return F.coalesce(
        parse_json_strict(text, ArrayType(schema), path),
        F.transform(
            extract_raw_elements(text, path),
            lambda element: F.from_json(element, schema),
        ),
    )


def parse_records_after_header(text: Column, schema: StructType) -> Column:
    """Parse the records of each page in ``[header, page, ...]``; return null for other input.

    The header is usually a flat object. Wrapping it in an array gives all elements the same type,
    so the document can be parsed in a single pass instead of element by element.
    """
    normalized = F.regexp_replace(text, _FLAT_HEADER, "[[$1]")
    elements = F.coalesce(
        parse_json_strict(normalized, ArrayType(ArrayType(schema))),
        F.transform(
            extract_raw_elements(text), lambda element: parse_records(element, schema)
        ),
    )
    return F.filter(elements, lambda _, index: index > 0)


def infer_field_types(text: Column, path: Sequence[str]) -> Column:
    """Return top-level ``(field, json_type)`` pairs for each object in the array at ``path``.

    Every string is prefixed with a marker so that ``"1"`` and ``1`` remain distinguishable when
    parsed as text. For duplicate keys, the last occurrence is used.
    """
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    marked_path = [_STRING_MARKER + name for name in path]
    map_type = MapType(StringType(), StringType())
    fallback = F.transform(
        parse_json_strict(marked, ArrayType(StringType()), marked_path),
        lambda element: F.when(element.startswith("{"), F.from_json(element, map_type)),
    )
    objects = F.coalesce(
        parse_json_strict(marked, ArrayType(map_type), marked_path), fallback
    )
    return F.transform(F.array_compact(objects), _typed_fields)


def _typed_fields(marked_object: Column) -> Column:
    keys = F.map_keys(marked_object)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    def to_typed_field(entry: Column) -> Column:
        field = F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1))
        return F.struct(
            field.alias("field"), _json_type(entry["value"]).alias("json_type")
        )

    entries = F.map_entries(marked_object)
    all_distinct = F.size(F.array_distinct(keys)) == F.size(keys)
    deduplicated = F.when(all_distinct, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    return F.transform(deduplicated, to_typed_field)


def _json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_wrapped(text: Column, schema: DataType) -> Column:
    """Parse ``text`` inside a wrapper object whose final sentinel key detects trailing content."""
    content_type = MapType(StringType(), ArrayType(schema))
    wrapper_type = (
        StructType().add(_SENTINEL_KEY, content_type).add("fault", StringType())
    )
    prefix = f'{{"{_SENTINEL_KEY}":{{"values":['
    suffix = f'],"{_SENTINEL_KEY}":null}}}}'
    return F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)), wrapper_type, _STRICT_JSON_OPTIONS
    )


def _has_single_value(frame: Column) -> Column:
    content = frame[_SENTINEL_KEY]
    is_valid = frame["fault"].isNull() & (
        F.map_keys(content) == F.lit(["values", _SENTINEL_KEY])
    )
    return F.coalesce(is_valid & (F.size(content["values"]) == 1), F.lit(False))


def _unwrap_single_value(frame: Column) -> Column:
    return F.when(_has_single_value(frame), frame[_SENTINEL_KEY]["values"][0])
