"""Per-partition Bloom filters over a table's keys, stored as a regular table of 64-bit words.

All bits for a key fall in the same word (a register-blocked Bloom filter). Building is therefore a ``bit_or``
aggregation and probing is a single equi-join, so no filter has to fit on one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from weekledger.operators.history import get_current_rows
from weekledger.operators.keyed import count_rows_per_partition
from weekledger.spec import TableSpec

_WORD_BITS = 64
_BITS_SET_PER_KEY = 6


def _word_index(spec: TableSpec) -> Column:
    return pmod(xxhash64(*spec.record_key), col("word_count"))


def _bit_mask(spec: TableSpec) -> Column:
    """Build a key's bit mask, taking each bit position from six bits of a second hash.

    A shift uses only the low six bits of its distance.
    """
    second_hash = xxhash64(lit("bits"), *spec.record_key)
    bits = [
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(second_hash, 6 * n).bitwiseAND(63),
        )
        for n in range(_BITS_SET_PER_KEY)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _join_filter_sizes(
    keys: DataFrame, sizes: DataFrame, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Join each partition's filter size, broadcasting to avoid a shuffle when ``source`` has few partitions."""
    can_broadcast = count_rows_per_partition(source, spec) is not None
    return keys.join(
        broadcast(sizes) if can_broadcast else sizes, spec.partition, "left"
    )


def build_key_filters(
    history: DataFrame, spec: TableSpec, bits_per_key: int = 16
) -> DataFrame:
    """Build Bloom filters sized to each partition's current keys. 16 bits per key gives about 0.4% false positives."""
    keys = get_current_rows(history, spec).select(*spec.key)
    sizes = keys.groupBy(spec.partition).agg(
        ceil(count("*") * bits_per_key / _WORD_BITS).alias("word_count")
    )
    return (
        _join_filter_sizes(keys, sizes, history, spec)
        .groupBy(spec.partition, "word_count", _word_index(spec).alias("word_no"))
        .agg(bit_or(_bit_mask(spec)).alias("word"))
    )


def probe_key_filters(
    keys: DataFrame, filters: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each distinct key with ``maybe_stored``, which is false only if the key is definitely absent."""
    sizes = filters.select(spec.partition, "word_count").distinct()
    probes = _join_filter_sizes(keys.select(*spec.key).distinct(), sizes, filters, spec)
    # Keys in a partition without a filter get a hashed word index to avoid skewing the join.
    indexed_probes = probes.withColumn(
        "word_no", coalesce(_word_index(spec), xxhash64(*spec.record_key))
    )
    joined = indexed_probes.join(
        filters.drop("word_count"), [spec.partition, "word_no"], "left"
    )
    mask = _bit_mask(spec)
    maybe_stored = col("word").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(
        spec.partition, *spec.record_key, maybe_stored.alias("maybe_stored")
    )
