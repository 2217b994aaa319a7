"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_HOT_KEYS = 100_000
ROWS_PER_SALT = 128


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_spread(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a ``lookup`` with one row per key, salting hot keys to spread them across tasks.

    The ``MAX_HOT_KEYS`` most frequent keys are salted by the ``spread_by`` column; any other key has less than
    ``1 / MAX_HOT_KEYS`` of all rows. ``sizes`` can supply per-key row counts in a ``size`` column. Otherwise ``df``
    is scanned again to compute them, so it should be materialized or cached.
    """
    on, size = list(on), col("size")
    if sizes is None:
        sizes = df.groupBy(*on).agg(count("*").alias("size"))
    salts_per_key = least(
        ceil(size / ROWS_PER_SALT), lit(4 * get_shuffle_partitions(df))
    )
    top_keys = (
        sizes.select(*on, size)
        .where(size > ROWS_PER_SALT)
        .orderBy(size.desc(), *on)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(top_keys.select(*on, salts_per_key.alias("_salt")))
    num_salts = coalesce("_salt", lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
