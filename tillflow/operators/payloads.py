"""JSON parsing that tolerates null, truncated, mistyped and non-JSON payloads without raising errors."""

import secrets
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    create_map,
    forall,
    from_json,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    parse_json,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillflow.functions.numbers import is_finite
from tillflow.operators.columns import all_of, any_of, look_up, with_computed_once
from tillflow.schemas import BOOLEAN, DOUBLE, TEXT, build_schema

_STRICT_JSON = {"allowSingleQuotes": "false"}
# Random token that producers cannot predict or forge.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_TEXT_LIST = ArrayType(TEXT)
# From the end of the previous match, capture the text up to the next unquoted number, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dNI+-]++)*+)([\dNI+-][\w.+-]*+)'
# Numbers that Spark would reformat, and parsed strings that may be or contain such a number.
_REFORMATTABLE_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_REFORMATTED_VALUE = r'^(?:-?\d++\.\d|0\z|[\[{"])'
# Maps a variant schema prefix to its JSON type. All other prefixes are numbers.
_JSON_TYPES = {
    "STR": "string",
    "VOI": "null",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}
# Maps a tagged value's first character to placeholder JSON of the same type. Spark quotes NaN and Infinity.
_TYPE_PLACEHOLDERS = {_STRING_TAG: '""', "{": "{}", "[": "[]", '"': "0.5"}


def with_json_fields(df: DataFrame, payload_col: str, schema: StructType) -> DataFrame:
    """Parse the string column ``payload_col`` and add the fields of ``schema`` plus a ``readable`` flag.

    A payload is readable if it is exactly one JSON object; otherwise all fields are null. A missing or
    mistyped member nulls only its own field. String fields receive non-string values as JSON text, preserving
    the original number formatting. Most rows are parsed once; only ambiguous ones are reparsed.
    """
    text, body = col(payload_col), col("_body")
    wrapped = concat(lit(f'{{"body_{_SENTINEL}":'), _wrap_with_sentinel(text), lit("}"))
    arrays = {
        field.name: ArrayType(VariantType())
        for field in schema
        if field.dataType == _TEXT_LIST
    }
    envelope = build_schema(
        **{
            f"body_{_SENTINEL}": ArrayType(
                build_schema(schema, **arrays, **{_SENTINEL: BOOLEAN})
            )
        }
    )
    items = from_json(wrapped, envelope, _STRICT_JSON)[f"body_{_SENTINEL}"]
    record, sentinel = (get("_items", index) for index in range(2))
    # Spark also ignores invalid syntax inside a member's value, so revalidate the payload if any field is null.
    is_valid = all_of(
        record[name].isNotNull() for name in schema.names
    ) | _is_single_json_object(text)
    parsed = df.withColumn("_items", items).withColumn(
        "_body", when(sentinel[_SENTINEL] & is_valid, record)
    )

    fields = {
        field.name: _enforce_type(body[field.name], field.dataType, text, [field.name])
        for field in schema
    }
    if strings := {field.name: TEXT for field in schema if field.dataType == TEXT}:
        ambiguous = any_of(
            body[name].rlike(_REFORMATTED_VALUE) for name in strings
        ) & text.rlike(_REFORMATTABLE_NUMBER)
        quoted = regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"')
        parsed = parsed.withColumn(
            "_as_sent", when(ambiguous, from_json(quoted, build_schema(**strings)))
        )
        for name in strings:
            unquoted = regexp_replace(
                col("_as_sent")[name], f'^{_SENTINEL}|"{_SENTINEL}([^"]*)"', "$1"
            )
            fields[name] = coalesce(unquoted, fields[name])
    fields["readable"] = body.isNotNull()
    # A generator containing a JSON parser skips codegen, so parse in projections below a single generator.
    parsed = parsed.withColumns(fields).drop("_items", "_body", "_as_sent")
    return with_computed_once(parsed, **{name: col(name) for name in fields})


def with_json_members(df: DataFrame, payload_col: str) -> DataFrame:
    """Add ``members``, a map of all top-level members, or null if the payload is not a JSON object.

    Each key maps to a variant of the member's JSON type. Duplicate keys keep their last value.
    """
    text = col(payload_col)
    is_single_value = try_variant_get("_items", f"$[1].{_SENTINEL}", "boolean")
    fast_path = when(
        is_single_value, try_variant_get("_items", "$[0]", "map<string, variant>")
    )
    members = coalesce(
        fast_path,
        when(_is_single_json_object(text), _parse_members_fallback(payload_col)),
    )
    parsed = with_computed_once(df, _items=try_parse_json(_wrap_with_sentinel(text)))
    return with_computed_once(parsed, members=members).drop("_items")


def json_type(value: Column) -> Column:
    """Classify a ``members`` value as ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return coalesce(
        look_up(_JSON_TYPES, substring(schema_of_variant(value), 1, 3)), lit("number")
    )


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array with a sentinel to detect trailing content.

    Spark's parsers stop after the first value. The sentinel is the second element only if ``text`` is a single value.
    """
    return concat(lit("["), text, lit(f',{{"{_SENTINEL}":true}}]'))


def _is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object. No members are converted, so any syntax error stops parsing."""
    items = from_json(
        _wrap_with_sentinel(text),
        ArrayType(build_schema(**{_SENTINEL: BOOLEAN})),
        _STRICT_JSON,
    )
    return to_json(items, {"ignoreNullFields": "true"}).eqNullSafe(
        f'[{{}},{{"{_SENTINEL}":true}}]'
    )


def _parse_members_fallback(payload_col: str) -> Column:
    """Parse ``members`` for the rare objects that the variant parser rejects: those with duplicate keys or bare NaN.

    This slow path parses into a string map, which cannot distinguish "7" from 7, so every string is tagged first.
    """
    tagged = regexp_replace(payload_col, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    string_map = from_json(tagged, MapType(TEXT, TEXT), _STRICT_JSON)

    def upsert_member(members: Column, entry: Column) -> Column:
        name = substr(entry.key, lit(len(_STRING_TAG) + 1))
        text = coalesce(entry.value, lit("null"))
        value = parse_json(
            coalesce(look_up(_TYPE_PLACEHOLDERS, substring(text, 1, 1)), text)
        )
        return map_concat(
            map_filter(members, lambda key, _: key != name), create_map(name, value)
        )

    return aggregate(
        map_entries(string_map),
        create_map().cast("map<string, variant>"),
        upsert_member,
    )


def _enforce_type(
    value: Column, data_type: DataType, text: Column, path: list[str]
) -> Column:
    """Null out values that Spark coerces too leniently: string arrays with non-strings, and quoted "NaN" as a number."""
    if data_type == _TEXT_LIST and len(path) == 1:
        return when(
            forall(value, lambda item: schema_of_variant(item) == "STRING"),
            value.cast(data_type),
        )
    if isinstance(data_type, StructType):
        fields = [
            _enforce_type(value[f.name], f.dataType, text, [*path, f.name]).alias(
                f.name
            )
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if data_type != DOUBLE:
        return value
    pruned_schema = reduce(
        lambda acc, name: build_schema(**{name: acc}), reversed(path), VariantType()
    )
    raw_value = reduce(getitem, path, from_json(text, pruned_schema, _STRICT_JSON))
    return when(value.isNull() | is_finite(value), value).when(
        schema_of_variant(raw_value) != "STRING", value
    )
