"""Helpers for short numeric vectors stored as array columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size, split, zip_with


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array literal from a single string, avoiding the JVM call per element that ``lit`` would make."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def vector_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def vector_mean(vector: Column) -> Column:
    return vector_sum(vector) / size(vector)


def squared_distance(left: Column, right: Column) -> Column:
    return vector_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))
