"""Table maintenance: retention, compaction, clustering, publishing and refreshing downstream totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weekledger.operators.timeline import compute_partition_statistics
from weekledger.plans.summaries import STORE_MONTH_TOTALS, refresh_totals
from weekledger.queries.workspace import DEFAULT_INSTANT, Workspace
from weekledger.sources.datasets import read_dataset
from weekledger.spec import COMMIT_TIME, OP
from weekledger.store_weeks import STORE_WEEKS, format_record_key
from weekledger.table import layout
from weekledger.table.maintenance import (
    RETAINED_COMMITS,
    ROWS_PER_FILE,
    compact,
    retain_commits,
)
from weekledger.table.publishing import publish_current_rows


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current rows as a plain catalog table partitioned by month, and read it back from the catalog."""
    workspace = Workspace(spark, data_dir)
    name = workspace.locations.catalog_name
    location = f"{workspace.root}/published"
    publish_current_rows(
        workspace.source("week_history"),
        STORE_WEEKS,
        name,
        location,
        record_key=format_record_key(),
    )
    return spark.table(name).select(*STORE_WEEKS.columns, "record_key", COMMIT_TIME)


def retain_latest_commits(
    spark: SparkSession, data_dir: str, count: int = RETAINED_COMMITS
) -> DataFrame:
    """Expire all but the latest ``count`` commits and return the retained history."""
    table = Workspace(spark, data_dir).stored_table()
    floor_commit = retain_commits(table, count).floor
    return table.history().withColumn("floor_commit", lit(floor_commit))


def compact_history(
    spark: SparkSession, data_dir: str, up_to: str = DEFAULT_INSTANT
) -> DataFrame:
    """Compact the small commit directories up to an instant into a single base and return the current rows."""
    table = Workspace(spark, data_dir).stored_table(packed=False)
    floor_commit = compact(table, up_to).floor
    return table.snapshot().withColumn("from_base", col(COMMIT_TIME) <= floor_commit)


def cluster_by_key(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite the current rows sorted by store and date within each month and return them with their file IDs."""
    workspace = Workspace(spark, data_dir)
    history = workspace.source("week_history")
    location = f"{workspace.root}/by_key"
    layout.write_sorted_by_key(history, STORE_WEEKS, location, rows_per_file)
    return layout.read_with_file_ids(spark, location, history.drop(OP).schema)


def cluster_by_several_columns(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Cluster the current rows for data skipping on date, store or sales, and return them with their file IDs."""
    workspace = Workspace(spark, data_dir)
    history = workspace.source("week_history")
    location = f"{workspace.root}/tiled"
    layout.write_tiled(
        history,
        STORE_WEEKS,
        ["sale_date", "store", "sales_amount"],
        location,
        rows_per_file,
    )
    return layout.read_with_file_ids(spark, location, history.drop(OP).schema)


def partition_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's size, obsolete row counts and key ranges to guide compaction, cleanup and data skipping."""
    partition_stats = compute_partition_statistics(
        read_dataset(spark, data_dir, "week_history"), STORE_WEEKS
    )
    return partition_stats.withColumnsRenamed(
        {"min_sale_date": "min_date", "max_sale_date": "max_date"}
    )


def refresh_store_month_totals(
    spark: SparkSession, data_dir: str, built_at: str = DEFAULT_INSTANT
) -> DataFrame:
    """Build the store-month totals as of an instant, refresh them from the later commits, and return them."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_table()
    summary = workspace.empty_table(STORE_MONTH_TOTALS, "store_month_totals")
    first_commit = refresh_totals(table, summary, built_at)
    refresh_totals(table, summary)
    is_refreshed = col(COMMIT_TIME) > first_commit
    return summary.snapshot().select(
        *STORE_MONTH_TOTALS.columns, is_refreshed.alias("refreshed")
    )
