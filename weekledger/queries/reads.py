"""Snapshot, time travel and incremental reads of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from weekledger.functions.instants import to_instant
from weekledger.operators import history, timeline
from weekledger.operators.feed import decode_messages, is_valid_message
from weekledger.operators.lookups import lookup_as_of
from weekledger.queries.workspace import DEFAULT_INSTANT, Workspace
from weekledger.sources.datasets import read_dataset
from weekledger.spec import COMMIT_TIME, OP
from weekledger.store_weeks import STORE_WEEKS

END_OF_2024 = "20241231235959999"
MID_MAY_2025 = "20250515000000000"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "week_history")


def _register_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def snapshot_read(
    spark: SparkSession, data_dir: str, view: str = "store_weeks_current"
) -> DataFrame:
    """Return the current snapshot and register it as the temporary view ``view``."""
    return _register_view(
        history.get_current_rows(_history(spark, data_dir), STORE_WEEKS), view
    )


def time_travel_read(
    spark: SparkSession,
    data_dir: str,
    instant: str = DEFAULT_INSTANT,
    view: str = "store_weeks_past",
) -> DataFrame:
    """Return the snapshot as of ``instant`` and register it as the temporary view ``view``."""
    return _register_view(
        history.get_rows_as_of(_history(spark, data_dir), STORE_WEEKS, instant), view
    )


def incremental_read(
    spark: SparkSession,
    data_dir: str,
    after: str = DEFAULT_INSTANT,
    view: str = "store_weeks_changed",
) -> DataFrame:
    """Return the current rows written after an instant and register them as the temporary view ``view``."""
    return _register_view(
        history.get_rows_written_since(_history(spark, data_dir), STORE_WEEKS, after),
        view,
    )


def incremental_range_read(
    spark: SparkSession,
    data_dir: str,
    after: str = DEFAULT_INSTANT,
    up_to: str = MID_MAY_2025,
) -> DataFrame:
    """Return the rows written between two instants, as of ``up_to``, so a past incremental read can be reproduced."""
    return history.get_rows_written_since(
        _history(spark, data_dir), STORE_WEEKS, after, up_to
    )


def catalog_month_query(
    spark: SparkSession,
    data_dir: str,
    first_month: int = 202411,
    last_month: int = 202501,
) -> DataFrame:
    """Query the live catalog table for holiday weeks in a month range. Only those months' partitions are scanned."""
    workspace = Workspace(spark, data_dir)
    workspace.served_table()
    name = workspace.locations.catalog_name
    return spark.sql(
        f"SELECT * FROM {name} WHERE sale_month BETWEEN :first AND :last AND holiday_flag = 1",
        {"first": first_month, "last": last_month},
    )


def preview_first_rows(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first ``count`` current rows, ordered by store, date and month."""
    return history.get_preview_rows(
        history.get_current_rows(_history(spark, data_dir), STORE_WEEKS),
        STORE_WEEKS,
        count,
    )


def last_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows written by the latest commit, with inserts flagged."""
    return history.get_last_commit_rows(_history(spark, data_dir), STORE_WEEKS)


def diff_between_instants(
    spark: SparkSession, data_dir: str, old: str = END_OF_2024, new: str = MID_MAY_2025
) -> DataFrame:
    """Return the keys added, removed or changed between two instants, excluding changes reverted in between."""
    return history.diff_snapshots(
        _history(spark, data_dir), STORE_WEEKS, old, new
    ).select(
        "sale_month",
        "store",
        "sale_date",
        col("difference").alias("kind"),
        history.changed_columns(STORE_WEEKS).alias("changed_columns"),
        col("old.sales_amount").alias("old_sales_amount"),
        col("new.sales_amount").alias("new_sales_amount"),
    )


def commit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit with its operation counts and the table's resulting row count."""
    commits = timeline.compute_commit_statistics(_history(spark, data_dir), STORE_WEEKS)
    return commits.withColumnRenamed("partition_count", "month_count")


def change_feed_with_images(
    spark: SparkSession, data_dir: str, after: str = DEFAULT_INSTANT
) -> DataFrame:
    """Return every change after an instant, including deletes, with before and after images."""
    return history.build_change_feed(_history(spark, data_dir), STORE_WEEKS, after)


def row_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row version with its validity interval (SCD Type 2)."""
    return history.build_validity_intervals(_history(spark, data_dir), STORE_WEEKS)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid feed message's key in the table as of the time the message was sent."""
    messages = decode_messages(
        read_dataset(spark, data_dir, "feed_messages"), measures=()
    ).where(is_valid_message())
    lookup_keys = messages.select(
        "message_id", *STORE_WEEKS.key, to_instant(col("sent_at")).alias("sent")
    )
    status = (
        when(col(OP).isNull(), "absent")
        .when(history.is_upsert(), "live")
        .otherwise("deleted")
    )
    sales_history = _history(spark, data_dir).select(
        *STORE_WEEKS.key, "sales_amount", COMMIT_TIME, OP
    )
    return lookup_as_of(
        lookup_keys, sales_history, STORE_WEEKS, "message_id", "sent"
    ).select(
        "message_id",
        "sale_month",
        "store",
        "sale_date",
        status.alias("status"),
        COMMIT_TIME,
        when(history.is_upsert(), col("sales_amount")).alias("stored_sales_amount"),
    )


def month_totals_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's row count and sales total after every commit that wrote to it."""
    totals = timeline.compute_totals_by_commit(
        _history(spark, data_dir), STORE_WEEKS, "sales_amount"
    )
    return totals.withColumnRenamed("total", "sales_total")
