"""Strict JSON object parsing with Spark's built-in parser.

By default, ``from_json`` accepts single quotes and ``NaN`` and ignores trailing content. To reject these in a single
parse, the input is wrapped in an array and followed by a sentinel, which is the second and last element only if the
input is exactly one value. The array's key and the sentinel's value are random, so the input cannot spoof them.
"""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    left,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
)

from touchline.functions.frames import first_matching_label

_ITEMS = f"_{token_hex(8)}"
_MARKER = "__marker__"
_BROKEN = "__broken__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _BROKEN,
}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
_INITIALS_BY_TYPE = {
    "string": _STRING_TAG,
    "object": "{",
    "array": "[",
    "boolean": "tf",
}

# A cheap pre-check for values with a fraction or exponent, and a pattern capturing such a value and the text before it.
_MAY_HAVE_FRACTION = r":\s*+-?[0-9]++[.eE]"
_UP_TO_FRACTION = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?[0-9]++[.eE]))*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
)


def _parse_once(
    text: Column, object_type: str, preprocessed: Column | None = None
) -> Column:
    """Return a single-row generator that parses ``text`` as ``object_type``; null unless it is exactly one JSON object.

    Catalyst inlines ordinary expressions into every filter that uses them. It cannot inline a generator, so each input
    is parsed once regardless of downstream filters. If given, ``preprocessed`` is parsed in place of ``text``.
    """
    content = text if preprocessed is None else preprocessed
    wrapped = concat(
        lit(f'{{"{_ITEMS}":['), content, lit(f',{{"{_MARKER}":"{_ITEMS}"}}]}}')
    )
    starts_with_brace = text.startswith("{") | text.rlike(r"^\s++\{")
    parsed = from_json(
        when(starts_with_brace, wrapped),
        f"{_ITEMS} array<{object_type}>, {_BROKEN} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_object(wrapper: Column) -> Column:
        items = wrapper[_ITEMS]
        is_valid = (
            wrapper[_BROKEN].isNull()
            & (size(items) == 2)
            & (get(items, 1)[_MARKER] == _ITEMS)
        )
        return when(is_valid, get(items, 0))

    return explode(transform(array(parsed), unwrap_object))


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Parse the top-level ``fields`` of ``text`` into the struct ``output_col``; null unless it is one valid object.

    Every field is read as a string: numbers keep their original formatting and nested objects remain JSON. Objects and
    JSON-encoded strings can therefore be parsed further in the same way. For duplicate keys, the last value is used.
    """
    fields_ddl = ",".join(f"`{field}`:string" for field in (*fields, _MARKER))
    # The parser would normalise 12.50 to 12.5, so quote such values first.
    quoted_text = when(
        text.rlike(_MAY_HAVE_FRACTION), regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')
    )
    return df.withColumn(
        output_col,
        _parse_once(text, f"struct<{fields_ddl}>", quoted_text.otherwise(text)),
    )


def with_schema_signature(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add ``output_col``, a compact signature of a JSON object's field names and types; null for any other input.

    The signature maps each top-level field to the first character of its value. Strings are tagged before parsing so
    that this character identifies the type regardless of their content. Use :func:`field_types` to decode a signature.
    """
    tagged = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1"')
    parsed_df = df.withColumn(output_col, tagged).withColumn(
        output_col, _parse_once(col(output_col), "map<string,string>")
    )
    return parsed_df.withColumn(
        output_col,
        to_json(transform_values(output_col, lambda _, value: left(value, lit(1)))),
    )


def field_types(signature: Column) -> Column:
    """Map each field in a schema signature to its JSON type. For duplicate keys, the last value is used."""

    def to_type_map(fields: Column) -> Column:
        names = reverse(map_keys(fields))
        initials = reverse(map_values(fields))

        def to_entry(name: Column) -> Column:
            initial = element_at(initials, array_position(names, name).cast("int"))
            type_conditions = {
                label: initial.isin(*characters)
                for label, characters in _INITIALS_BY_TYPE.items()
            }
            return struct(
                substr(name, lit(2)),
                first_matching_label(
                    {"null": initial.isNull(), **type_conditions}, "number"
                ),
            )

        return map_from_entries(transform(array_distinct(names), to_entry))

    return when(
        signature.isNotNull(),
        transform(array(from_json(signature, "map<string,string>")), to_type_map)[0],
    )


def has_fields(object_json: Column) -> Column:
    """Check whether a valid JSON object string has at least one field."""
    return object_json.contains('"')


def as_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer; null for decimals, non-numeric text, surrounding whitespace or overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
