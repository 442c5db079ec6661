"""Strict JSON parsing (RFC 8259). For duplicate keys, the last occurrence takes precedence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, let

# If the schema has a string field with this name, Spark populates it when the input does not match the schema.
CORRUPT_RECORD_COLUMN = "_misfit"

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# When read as a string, a JSON object is indistinguishable from a string containing a serialized object.
# Masking these escape sequences first ensures that no string can parse as a non-empty object.
ESCAPED_QUOTE_OR_BACKSLASH = r'\\(["\\]|u0022)'
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def parse_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse with ``from_json``, rejecting the single quotes and ``NaN`` that Spark accepts by default."""
    return F.from_json(text, schema, STRICT_OPTIONS)


def is_standard_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Returns false for null.

    Spark's parsers stop after the first value and ignore trailing content. Input that is valid both
    as an object member and as a single array element cannot have trailing content. Neither pass
    materializes the parsed values.
    """
    text = as_column(text)
    parsed_object = parse_strict(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')),
        f"`end` int, {CORRUPT_RECORD_COLUMN} string",
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]")))
    return (
        text.isNotNull()
        & parsed_object[CORRUPT_RECORD_COLUMN].isNull()
        & array_length.eqNullSafe(2)
    )


def strip(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Returns null for other input, such as ``21,4``, ``NaN`` or ``true``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def array_elements_as_strings(variant: Column) -> Column:
    """Return a variant's elements as strings, or null if it is not an array."""
    return F.try_variant_get(variant, "$", "array<string>")


def has_element(variant: Column, index: Column) -> Column:
    """Check whether a variant is an array with an element at ``index``, without deserializing its elements."""
    return F.call_function(
        "try_variant_get", variant, F.concat(F.lit("$["), index, F.lit("]"))
    ).isNotNull()


def is_array(variant: Column) -> Column:
    return has_element(variant, F.lit(0)) | F.to_json(variant).eqNullSafe("[]")


def _cast_if_type_matches(
    variant: Column, type_pattern: str, result_type: str
) -> Column:
    return let(
        variant,
        lambda bound: F.when(
            F.schema_of_variant(bound).rlike(type_pattern),
            F.try_variant_get(bound, "$", result_type),
        ),
    )


def json_number(variant: Column) -> Column:
    """Return a variant's value if it is a JSON number, else null. Quoted numbers return null."""
    return _cast_if_type_matches(variant, "^(BIGINT|DECIMAL|DOUBLE)", "double")


def json_integer(variant: Column) -> Column:
    """Return a variant's value if it is a JSON number with no fraction or exponent, else null."""
    return _cast_if_type_matches(variant, "^BIGINT", "bigint")


def json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null."""
    return _cast_if_type_matches(variant, "^STRING", "string")


def last_members(members: Column) -> Column:
    """Deduplicate the entries of a map parsed from a small JSON object, keeping the last entry per key."""
    reversed_keys = F.reverse(F.map_keys(members))
    return F.filter(
        F.map_entries(members),
        lambda entry, index: F.array_position(reversed_keys, entry["key"])
        == F.size(members) - index,
    )
