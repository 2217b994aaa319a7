"""Strict JSON object parsing: ``"7"`` is not a number, ``1.0`` is not an integer, and trailing text is an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import ArrayType, DataType, StringType

from weekledger.functions.values import with_columns_no_pushdown
from weekledger.spec import schema_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# By default, the parser reports deep nesting, long numbers and long strings as syntax errors.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_checksum(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse the text as the first element of an array whose second element holds the text's checksum.

    Spark's parser stops after the first value and ignores trailing content. The checksum only appears at the expected
    position if the text was exactly one JSON value.
    """
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_seal":"'), _seal(text), lit('"}]}')
    )
    item_schema = schema_of(**fields, _seal=StringType())
    return from_json(
        wrapped_json,
        schema_of(items=ArrayType(item_schema), error=StringType()),
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )


def _is_fully_parsed(parsed: Column, text: Column) -> Column:
    return parsed["error"].isNull() & (get(parsed["items"], 1)["_seal"] == _seal(text))


def with_json_object(
    df: DataFrame, text: Column, fields: Mapping[str, DataType], output_col: str
) -> DataFrame:
    """Parse the given top-level fields into the struct ``output_col``, null unless the text is a single JSON object.

    On a type mismatch, a numeric field is null and a string field contains the value's JSON text.
    Spark reports type mismatches like syntax errors, so only rows that fail are parsed again, without any fields.
    """
    parsed = col(output_col)
    is_object = _is_fully_parsed(parsed, text) | _is_fully_parsed(
        _parse_with_checksum(text, {}), text
    )
    parsed_df = with_columns_no_pushdown(
        df, {output_col: _parse_with_checksum(text, fields)}
    )
    return with_columns_no_pushdown(
        parsed_df, {output_col: when(is_object, get(parsed["items"], 0))}
    )
