"""DataFrame helpers shared by the operators: materialized intermediate results and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from weekledger.operators.skew import join_spread
from weekledger.session import temp_scratch_dir, store, generate_unique_name

MaterializeFn = Callable[[DataFrame], DataFrame]

MOST_BROADCAST_ITEMS = 500_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame to shared storage for the duration of the ``with`` block.

    A materialized result survives executor loss, and its shuffle files are cleaned up as soon as it is written.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with temp_scratch_dir(spark, "steps") as scratch_dir:
            yield lambda rows: store(
                rows, f"{scratch_dir}/{generate_unique_name('step')}"
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, overwriting any columns with the same names."""
    temp_col = generate_unique_name("result")
    return (
        rows.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def deduplicate_by_id(rows: DataFrame, key: str, content_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate by it, keeping the row whose ``content_col`` sorts highest.

    If there are no duplicates, only the ids are shuffled.
    """
    rows = rows.where(col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    rank_col = generate_unique_name("rank")
    window = Window.partitionBy(key).orderBy(
        desc(content_col), xxhash64(struct("*").cast("string"))
    )
    return (
        rows.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def broadcast_if_small(rows: DataFrame, items: int) -> DataFrame:
    """Broadcast ``rows`` if its id or span count, ``items``, is small enough. This avoids shuffling the texts."""
    return broadcast(rows) if items <= MOST_BROADCAST_ITEMS else rows


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group. Groups with a large precomputed ``size`` are salted by ``spread_by``."""
    return join_spread(rows, groups, on, spread_by, how, sizes=groups)


def explode_range(count: Column) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    return explode(sequence(lit(0).cast("long"), count.cast("long") - 1))
