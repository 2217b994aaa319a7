"""Read-only queries that inspect pending batches before they are applied to the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekledger.operators import change_batches, keyed, reconcile
from weekledger.operators.history import get_current_rows, get_latest_commit_times
from weekledger.operators.key_filter import build_key_filters, probe_key_filters
from weekledger.operators.lookups import locate_keys
from weekledger.operators.screening import (
    ValidatedBatch,
    screen_deletes,
    screen_upserts,
)
from weekledger.session import materialize
from weekledger.sources.datasets import read_dataset
from weekledger.spec import COMMIT_TIME, OP
from weekledger.store_weeks import STORE_WEEKS, format_record_key


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "week_history")


def _load_upserts(spark: SparkSession, data_dir: str) -> ValidatedBatch:
    return screen_upserts(read_dataset(spark, data_dir, "upsert_rows"), STORE_WEEKS)


def _deletes(spark: SparkSession, data_dir: str) -> ValidatedBatch:
    return screen_deletes(read_dataset(spark, data_dir, "delete_keys"), STORE_WEEKS)


def _load_affected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_batches.get_affected_keys(
        _load_upserts(spark, data_dir).valid,
        _deletes(spark, data_dir).valid,
        STORE_WEEKS,
    )


def validate_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows and keys by validation result, such as a missing store or an invalid date or month."""
    return change_batches.summarize_batch_validation(
        _load_upserts(spark, data_dir), _deletes(spark, data_dir)
    )


def stamp_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's affected keys, with record keys and commit times that increase despite sender clock skew."""
    last_commit = max(
        get_latest_commit_times(_history(spark, data_dir), 1), default=None
    )
    commit_times = change_batches.assign_commit_times(
        read_dataset(spark, data_dir, "change_batches"), last_commit
    )
    return (
        _load_affected_keys(spark, data_dir)
        .join(commit_times, "batch_id")
        .select(
            "batch_id",
            "sale_month",
            "store",
            "sale_date",
            format_record_key().alias("record_key"),
            OP,
            COMMIT_TIME,
        )
    )


def overlapping_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of batches that share keys and therefore cannot be reordered or run concurrently."""
    overlaps = change_batches.find_batch_overlaps(
        _load_affected_keys(spark, data_dir), STORE_WEEKS
    )
    return overlaps.withColumnRenamed("shared_partitions", "shared_months")


def upsert_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per affected month, the rows that pending upserts would insert, update, rewrite unchanged or not touch."""
    impact = reconcile.compute_upsert_impact(
        _load_upserts(spark, data_dir).valid, _history(spark, data_dir), STORE_WEEKS
    )
    return impact.withColumnRenamed("new_partition", "new_month")


def dry_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the table would contain after applying the pending upserts, then the pending deletes."""
    current = get_current_rows(_history(spark, data_dir), STORE_WEEKS)
    upserted = keyed.upsert(current, _load_upserts(spark, data_dir).valid, STORE_WEEKS)
    return keyed.delete(upserted, _deletes(spark, data_dir).valid, STORE_WEEKS)


def locate_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending delete key with the partitions that contain it, or the reason it would not match."""
    located = locate_keys(
        _deletes(spark, data_dir).valid, _history(spark, data_dir), STORE_WEEKS
    )
    return located.withColumnRenamed("stored_partitions", "stored_months").replace(
        "elsewhere", "other_month", "status"
    )


def reconcile_staged_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the typed batches with the table by month, reporting mismatched key counts and sales totals."""
    staged = screen_upserts(
        read_dataset(spark, data_dir, "staged_weeks"), STORE_WEEKS
    ).valid
    return reconcile.reconcile(
        staged, _history(spark, data_dir), STORE_WEEKS, "sales_amount"
    )


def approx_key_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a key filter per month and use only the filters to find pending upserts that are definite inserts."""
    filters = build_key_filters(_history(spark, data_dir), STORE_WEEKS)
    materialized_filters = materialize(
        filters, "key_filters", partition_by=STORE_WEEKS.partition
    )
    return probe_key_filters(
        _load_upserts(spark, data_dir).valid, materialized_filters, STORE_WEEKS
    )
