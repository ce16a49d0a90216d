"""Strict JSON parsing into Spark's VARIANT type, and typed accessors with no implicit coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.arrays import let

# Patterns for ``schema_of_variant`` type names: all numbers, and those with a zero fraction such as ``12.0``.
NUMBER_TYPES = "^(?:BIGINT|DECIMAL|DOUBLE)"
ZERO_FRACTION_TYPES = r"^DECIMAL\((?:\d|1[0-8]),0\)"
# Spark's parser rejects longer strings. Shorter inputs are within all of its size limits.
MAX_STRING_LENGTH = 20_000_000


def parse_json(text: Column) -> Column:
    """Parse the text as exactly one JSON value, returning null otherwise.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    parsed as ``[text, checksum]``: the checksum is the second element only if the text is a single value.
    """
    checksum = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    return let(
        pair,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == checksum,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def is_too_large(text: Column) -> Column:
    """Return whether text that failed to parse could be valid JSON exceeding the parser's size limits."""
    return F.octet_length(text) > MAX_STRING_LENGTH


def get_member(value: Column, name: str) -> Column:
    """Return an object member, or SQL null if it is missing. A JSON ``null`` is preserved as a variant value."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def get_array_member(value: Column, name: str) -> Column:
    """Return an object member as ``array<variant>``, or null if it is not an array."""
    return F.try_variant_get(value, f'$["{name}"]', "array<variant>")


def as_array(value: Column) -> Column:
    """Return a JSON array as ``array<variant>``, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """Return a JSON object as ``map<string, variant>``, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object; never null."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<>"))


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value, including numeric strings."""
    return F.when(
        F.rlike(F.schema_of_variant(value), F.lit(NUMBER_TYPES)),
        F.try_variant_get(value, "$", "double"),
    )


def as_integer(value: Column) -> Column:
    """Return a JSON integer literal that fits in 64 bits as a bigint, or null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def as_text(value: Column) -> Column:
    """Return strings unchanged and numbers in their shortest form (``12``, ``12.0``, ``12.5``); null otherwise."""
    type_name = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(type_name == "STRING", text)
        .when(
            F.rlike(type_name, F.lit(ZERO_FRACTION_TYPES)), F.concat(text, F.lit(".0"))
        )
        .when(F.rlike(type_name, F.lit(NUMBER_TYPES)), text)
    )


def to_string_maps(elements: Column, array_json: Column) -> Column:
    """Convert each object in an array to a map of ``as_text`` values. Other elements become null.

    Parsing does not preserve key order, so the order is recovered from the array's raw JSON.
    """

    def build_ordered_map(members: Column, object_json: Column) -> Column:
        source_keys = F.coalesce(F.json_object_keys(object_json), F.array())
        parsed_keys = F.map_keys(members)
        ordered_keys = F.array_intersect(
            F.concat(source_keys, parsed_keys), parsed_keys
        )
        return F.map_from_entries(
            F.transform(ordered_keys, lambda key: F.struct(key, as_text(members[key])))
        )

    raw_elements = F.slice(
        F.coalesce(F.from_json(array_json, "array<string>"), F.array()),
        1,
        F.array_size(elements),
    )
    return F.zip_with(F.transform(elements, as_object), raw_elements, build_ordered_map)


def get_json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_name = F.schema_of_variant(value)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name.rlike(NUMBER_TYPES), "number")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .otherwise("null")
    )
