"""Safe casts that return null for invalid values instead of failing the job.

Every string cast first validates the format with a regex. This makes the accepted input independent of the session's
ANSI and time parser settings, and avoids the cost of an exception in Spark for most malformed values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring_index, when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

from weekledger.functions.values import to_year_month

ASCII_WHITESPACE = " \t\n\x0b\f\r"

_INTEGER = r"[+-]?\d++(?:\.\d*+)?"
_DOUBLE = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|[+-]?inf(?:inity)?)"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d++)?)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only ASCII whitespace."""
    return text.isNull() | _full_match(text, r"\s*+")


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an integer, truncating any fraction (``3.7`` becomes 3). Exponents and overflow return null."""
    integer_part = substring_index(text, ".", 1)
    return when(
        _full_match(text, rf"\s*+{_INTEGER}\s*+"), integer_part.try_cast(data_type)
    )


def has_fraction(text: Column) -> Column:
    """Check whether parsing the string as an integer would truncate a non-zero fraction."""
    return text.contains(".") & text.rlike(r"\.0*+[1-9]")


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or infinity. Separators, units and type suffixes return null."""
    return when(_full_match(text, rf"\s*+(?:{_DOUBLE})\s*+"), text.try_cast("double"))


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd."""
    return when(_full_match(text, rf"{_YEAR}-\d\d-\d\d"), text.try_cast("date"))


def _parse_date_with_suffix(text: Column, suffix_pattern: str) -> Column:
    pattern = rf"\s*+{_YEAR}(?:-\d\d?(?:-\d\d?(?:[ T]{suffix_pattern})?)?)?\s*+"
    return when(_full_match(text, pattern), trim_whitespace(text).try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse a valid yyyy, yyyy-M or yyyy-M-d date, ignoring anything after a space or T that follows the day."""
    return _parse_date_with_suffix(text, "(?s:.*+)")


def parse_month_lenient(text: Column) -> Column:
    """Parse a date leniently and return its month as yyyyMM. Only a valid time of day may follow the day."""
    return to_year_month(_parse_date_with_suffix(text, _TIME_OF_DAY))


def cast_or_null(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    date_parser: Callable[[Column], Column] = strict_date,
) -> Column:
    """Cast between any two types, returning null on failure. Strings use this module's parsing rules."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return parse_integer(value, target_type)
        if isinstance(target_type, DoubleType):
            return parse_double(value)
        if isinstance(target_type, DateType):
            return date_parser(value)
    return value.try_cast(target_type)
