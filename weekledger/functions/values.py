"""Column expression helpers for typed values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, month, struct, when, year


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities (NaN sorts above infinity), and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def to_year_month(date: Column) -> Column:
    """Convert a date to a yyyyMM integer."""
    return year(date) * 100 + month(date)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in col_names))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown to avoid re-evaluating expensive expressions.

    The optimizer pushes a filter through a projection by inlining the projected expression once per reference.
    It cannot push one through a generator, so the new columns are wrapped in a single-element array and exploded.
    """
    packed = struct(*[column.alias(name) for name, column in columns.items()])
    unpacked = {name: col("_once")[name] for name in columns}
    return (
        df.withColumn("_once", explode(array(packed)))
        .withColumns(unpacked)
        .drop("_once")
    )
