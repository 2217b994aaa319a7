"""Key lookups against a table's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from weekledger.operators.history import is_upsert
from weekledger.operators.keyed import prune_to_batch_partitions, semi_join
from weekledger.operators.skew import join_spread
from weekledger.session import materialize
from weekledger.spec import COMMIT_TIME, OP, TableSpec


def lookup_as_of(
    probes: DataFrame,
    history: DataFrame,
    spec: TableSpec,
    id_col: str,
    instant_col: str,
) -> DataFrame:
    """As-of join each probe to the version of its key that was current at the instant in ``instant_col``.

    Adds the history's non-key columns, which are null if the key had no version yet. Probes are deduplicated by
    ``id_col``, and only the partitions they reference are read. Each key's versions are collected into one array to
    avoid join fan-out, and hot keys are salted to spread their probes across tasks.
    """
    probes = materialize(probes.dropDuplicates([id_col]), "probes")
    version = struct(
        COMMIT_TIME,
        *(name for name in history.columns if name not in (*spec.key, COMMIT_TIME)),
    )
    pruned_history = prune_to_batch_partitions(history, probes, spec)
    versions = pruned_history.groupBy(*spec.key).agg(
        collect_list(version).alias("_versions")
    )
    as_of_version = array_max(
        F.filter("_versions", lambda v: v[COMMIT_TIME] <= col(instant_col))
    )
    joined = join_spread(probes, versions, spec.key, spread_by=id_col, how="left")
    return joined.withColumn("_held", as_of_version).select(*probes.columns, "_held.*")


def locate_keys(keys: DataFrame, history: DataFrame, spec: TableSpec) -> DataFrame:
    """Report for each distinct key whether a delete would match a live row and, if not, why.

    ``status`` is 'current', 'elsewhere' (the record is live only in other partitions), 'deleted' or 'unknown'.
    ``stored_partitions`` lists all partitions in which the record is live.
    """
    requests = keys.select(*spec.key, lit(True).alias("_requested"))
    versions = semi_join(
        history.select(*spec.key, COMMIT_TIME, OP), keys, spec.record_key
    )
    key_stats = (
        requests.unionByName(versions, allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            count("_requested").alias("request_count"),
            F.max(COMMIT_TIME).alias("last_commit_time"),
            F.max(when(is_upsert(), col(COMMIT_TIME))).alias("last_written"),
        )
    )

    is_live = col("last_written") == col("last_commit_time")
    live_partitions = collect_list(when(is_live, col(spec.partition))).over(
        Window.partitionBy(*spec.record_key)
    )
    status = (
        when(is_live, "current")
        .when(size("stored_partitions") > 0, "elsewhere")
        .when(col("last_written").isNotNull(), "deleted")
        .otherwise("unknown")
    )
    located = key_stats.withColumn(
        "stored_partitions", sort_array(live_partitions)
    ).where("request_count > 0")
    return located.select(
        spec.partition,
        *spec.record_key,
        "request_count",
        status.alias("status"),
        "stored_partitions",
        "last_commit_time",
    )
