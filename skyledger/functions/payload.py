"""Parsing of forecast payloads: JSON objects whose ``hourly`` member holds parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, let
from skyledger.functions.json_text import (
    DECIMAL_PATTERN,
    ESCAPED_QUOTE_OR_BACKSLASH,
    CORRUPT_RECORD_COLUMN,
    STRICT_OPTIONS,
    last_members,
    parse_strict,
)

TIME_NOT_ARRAY = "time_not_array"
BAD_TIME = "bad_time"
BAD_MEASURE = "bad_measure"

_SERVICE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?\z"
_FULL_DATE_PATTERN = r"\d-\d\d?-\d"
_ARRAY_LIKE_STRING_PATTERN = r':\s*"(?=\[|\\u005[bB])'
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_JSON_STRING_PATTERN = rf'(:)(\s*")({_STRING_TAIL_PATTERN})|("{_STRING_TAIL_PATTERN})'


def parse_hourly_arrays(payload_col: str, measures: Sequence[str]) -> Column:
    """Parse the JSON in ``payload_col`` into ``struct<times, series, fault>``.

    ``times`` is the time axis as strings, or null if missing. ``series`` holds one array of doubles per
    measure, or null for a missing array; elements beyond the length of the time axis should be ignored.
    ``fault`` is ``TIME_NOT_ARRAY``, ``BAD_MEASURE`` or null. Series not in ``measures`` are skipped.

    Nearly all payloads contain plain numbers and are parsed directly into doubles in one pass. Those that
    do not match the schema, such as payloads with quoted numbers, fall back to element-wise parsing.
    """
    # Every job starts with this expression. Building it as SQL takes one Py4J call instead of a thousand.
    typed_sql = _from_json_sql(
        payload_col,
        f"{_hourly_schema('array<string>', 'array<double>', measures)}, {CORRUPT_RECORD_COLUMN} string",
    )
    series_sql = ", ".join(f"typed.hourly.`{name}`" for name in measures)
    case_sql = f"""
        CASE WHEN typed.{CORRUPT_RECORD_COLUMN} IS NULL AND typed.hourly.time IS NOT NULL
             THEN {_arrays_struct_sql("typed.hourly.time", f"array({series_sql})", "NULL")}
             ELSE {_irregular_arrays_sql(payload_col, measures)} END"""
    return F.expr(_let_sql("typed", typed_sql, case_sql))


def _irregular_arrays_sql(payload_col: str, measures: Sequence[str]) -> str:
    members_sql = ", ".join(f"loose.`{name}`" for name in ("time", *measures))
    # When read as a string, a JSON array is indistinguishable from a string containing a serialized array.
    # Prefix such strings with a space so that only real arrays start with a bracket.
    disambiguated_sql = (
        f"regexp_replace({payload_col}, r'{_ARRAY_LIKE_STRING_PATTERN}', '$0 ')"
    )
    elements_sql = (
        f"if(startswith(one, '['), {_from_json_sql('one', 'array<string>')}, NULL)"
    )
    string_arrays_sql = _let_sql(
        "loose",
        _from_json_sql(disambiguated_sql, _hourly_schema("string", "string", measures))
        + ".hourly",
        f"""CASE WHEN loose IS NOT NULL AND array_contains({_object_keys_sql(payload_col, "hourly")}, 'time')
                 THEN transform(array({members_sql}), one -> {elements_sql}) END""",
    )
    series_sql = f"transform(slice(texts, 2, {len(measures)}), one -> slice(one, 1, array_size(texts[0])))"
    error_sql = f"""
        CASE WHEN texts IS NOT NULL AND texts[0] IS NULL THEN '{TIME_NOT_ARRAY}'
             WHEN exists({series_sql}, one -> exists(one, text -> text NOT RLIKE r'{DECIMAL_PATTERN}'))
             THEN '{BAD_MEASURE}' END"""
    return _let_sql(
        "texts",
        string_arrays_sql,
        _arrays_struct_sql("texts[0]", series_sql, error_sql),
    )


def _object_keys_sql(payload_col: str, name: str) -> str:
    """Build SQL for the keys of the last top-level member called ``name``. A non-object has no keys."""
    masked_sql = f"regexp_replace({payload_col}, r'{ESCAPED_QUOTE_OR_BACKSLASH}', '_')"
    return f"json_object_keys({_from_json_sql(masked_sql, f'{name} string')}.{name})"


def _let_sql(name: str, value_sql: str, body_sql: str) -> str:
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _from_json_sql(json_sql: str, schema: str) -> str:
    options_sql = ", ".join(
        f"'{option}', '{value}'" for option, value in STRICT_OPTIONS.items()
    )
    return f"from_json({json_sql}, '{schema}', map({options_sql}))"


def _hourly_schema(time_type: str, series_type: str, measures: Sequence[str]) -> str:
    fields = [
        f"`time`: {time_type}",
        *(f"`{name}`: {series_type}" for name in measures),
    ]
    return f"hourly struct<{', '.join(fields)}>"


def _arrays_struct_sql(times_sql: str, series_sql: str, error_sql: str) -> str:
    numeric_series_sql = f"try_cast({series_sql} AS array<array<double>>)"
    return f"named_struct('times', {times_sql}, 'series', {numeric_series_sql}, 'fault', string({error_sql}))"


def hour_count(payload_col: str) -> Column:
    """Return the length of the payload's time axis, or 0 if it is missing."""
    return F.coalesce(
        F.array_size(parse_hourly_arrays(payload_col, ())["times"]), F.lit(0)
    )


def forecast_time(text: Column) -> Column:
    """Parse a time axis element as ``timestamp_ntz``. Nulls are preserved; unparseable input fails the job."""
    # The cast alone would accept a bare year or month as its first hour. Checking the usual dash positions skips the regex.
    has_date = (F.substring(text, 5, 1) == "-") & (
        F.substring(text, 8, 1) == "-"
    ) | text.rlike(_FULL_DATE_PATTERN)
    parsed = F.when(has_date, text.try_cast("timestamp_ntz"))
    parse_error = F.raise_error(
        F.concat(F.lit(f"Unreadable payload: {BAD_TIME} '"), text, F.lit("'"))
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def is_service_time(text: Column) -> Column:
    """Check whether ``text`` is null or a valid ``yyyy-MM-ddTHH:mm`` timestamp with optional seconds."""
    return text.isNull() | (
        text.rlike(_SERVICE_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()
    )


def extract_top_level_fields(payload_col: ColumnOrName, *names: str) -> Column:
    """Extract the named top-level members as a struct of variants."""
    return parse_strict(payload_col, ", ".join(f"`{name}` variant" for name in names))


def extract_object_members(payload_col: str, *names: str) -> Column:
    """Return a struct with the members of each named top-level object as ``array<struct<key, value variant>>``."""

    def extract_members(parsed: Column, name: str) -> Column:
        # If the last duplicate of a key is not an object, Spark keeps an earlier one and flags the record as corrupt.
        last_is_object = F.array_size(F.expr(_object_keys_sql(payload_col, name))) > 0
        member_map = F.when(parsed[CORRUPT_RECORD_COLUMN].isNull(), parsed[name]).when(
            last_is_object, _extract_members_from_text(payload_col, name)
        )
        return let(member_map, last_members).alias(name)

    schema = (
        "".join(f"`{name}` map<string, variant>, " for name in names)
        + f"{CORRUPT_RECORD_COLUMN} string"
    )
    return let(
        parse_strict(payload_col, schema),
        lambda parsed: F.struct(*[extract_members(parsed, name) for name in names]),
    )


def _extract_members_from_text(payload_col: str, name: str) -> Column:
    """Extract a top-level object's members, tolerating nested duplicate keys, which variants do not support.

    A nested object with duplicate keys becomes an empty object, or its JSON string if it is inside an array.
    String values are first prefixed with a colon to distinguish them from other serialized values.
    """

    def to_variant(_: Column, text: Column) -> Column:
        array_fallback = F.when(
            text.startswith("["), parse_strict(text, "array<string>").cast("variant")
        )
        non_string_value = F.coalesce(
            F.try_parse_json(F.coalesce(text, F.lit("null"))),
            array_fallback,
            F.parse_json(F.lit("{}")),
        )
        return F.when(
            text.startswith(":"), F.substr(text, F.lit(2)).cast("variant")
        ).otherwise(non_string_value)

    prefixed_json = F.regexp_replace(payload_col, _JSON_STRING_PATTERN, "$1$2$1$3$4")
    return F.transform_values(
        parse_strict(prefixed_json, f"`{name}` map<string, string>")[name], to_variant
    )


def get_member_value(members: Column, key: Column) -> Column:
    """Look up ``key`` in a member array from ``extract_object_members``. Returns null if it is absent."""
    return F.get(F.filter(members, lambda member: member["key"] == key), 0)["value"]


def digest(payload_col: ColumnOrName = "raw_json") -> Column:
    """Return the SHA-256 hash of the raw JSON, so that payloads can be compared without shuffling them."""
    return F.unhex(F.sha2(payload_col, 256))
