"""Jobs that modify the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from weekledger.functions.values import to_year_month
from weekledger.operators.history import lookup_commit_label, get_rows_with_outcome
from weekledger.plans.changes import get_applied_batches, apply_backlog, run_changes
from weekledger.plans.ingest import load_batches, sync_with_export
from weekledger.queries.workspace import DEFAULT_INSTANT, Workspace
from weekledger.session import run_concurrently
from weekledger.spec import COMMIT_TIME
from weekledger.store_weeks import STORE_WEEKS
from weekledger.table import corrections
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.writes import delete_batch, upsert_batch

_COLUMNS = STORE_WEEKS.columns


def upsert_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending rows in one commit and return each table row with its outcome."""
    workspace = Workspace(spark, data_dir)
    commit_time = upsert_batch(
        workspace.served_table(), workspace.source("upsert_rows"), workspace.quarantine
    )
    df = get_rows_with_outcome(
        spark.table(f"{workspace.locations.catalog_name}_history"),
        STORE_WEEKS,
        commit_time,
    )
    return df.drop(COMMIT_TIME).replace(["changed", "rewritten"], "updated", "outcome")


def delete_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the pending keys in one commit and return the remaining rows."""
    workspace = Workspace(spark, data_dir)
    delete_batch(
        workspace.served_table(), workspace.source("delete_keys"), workspace.quarantine
    )
    return spark.table(workspace.locations.catalog_name)


def upsert_then_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the change job (an upsert commit, then a delete commit) and return the catalog table's rows."""
    workspace = Workspace(spark, data_dir)
    pending_dfs = workspace.source("upsert_rows"), workspace.source("delete_keys")
    commits = run_changes(
        workspace.served_table().location,
        *pending_dfs,
        workspace.locations.quarantine,
        "changes",
    )
    upserted = col(COMMIT_TIME) == commits.upsert
    return spark.table(workspace.locations.catalog_name).select(
        *_COLUMNS,
        upserted.alias("upserted"),
        when(~upserted, col(COMMIT_TIME)).alias("kept_commit_time"),
    )


def replay_batches_with_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 3
) -> DataFrame:
    """Apply the change batches in two runs, with the second resuming only from the table's persisted state."""
    workspace = Workspace(spark, data_dir)
    backlog_args = (
        workspace.source("upsert_rows"),
        workspace.source("delete_keys"),
        workspace.quarantine,
    )
    table = workspace.stored_table()
    apply_backlog(table, *backlog_args, max_batches=stop_after)

    reopened = KeyedTable(spark, table.location)
    apply_backlog(reopened, *backlog_args)
    batch_id = lookup_commit_label(
        {
            commit_time: batch
            for batch, commit_time in get_applied_batches(reopened).items()
        }
    )
    return reopened.snapshot().select(
        *_COLUMNS, batch_id.cast("bigint").alias("batch_id")
    )


def load_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all typed batches into the existing table and report which rows were overwritten."""
    workspace = Workspace(spark, data_dir)
    table, _ = run_concurrently(spark, workspace.stored_table, workspace.lay_out_staged)
    commit_time = load_batches(
        table, workspace.locations.typed, workspace.quarantine
    ).commit_time
    return get_rows_with_outcome(table.history(), STORE_WEEKS, commit_time).select(
        *_COLUMNS, "outcome"
    )


def sync_table_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the exported months with the CSV export and return the resulting inserts, updates and deletes."""
    workspace = Workspace(spark, data_dir)
    diff_df = sync_with_export(
        workspace.stored_table(), workspace.source("export_rows"), workspace.quarantine
    ).report
    changes_df = diff_df.select("*", "new.*").select(
        *_COLUMNS,
        col("difference").alias("action"),
        col("old.sales_amount").alias("old_sales_amount"),
    )
    return changes_df.replace(
        {"added": "insert", "changed": "update", "removed": "delete"}, subset="action"
    )


def upsert_table_wide_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by global key (store and date) and return the table's rows. A row with a new month changes partition."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_table()
    upserted_df = corrections.global_upsert(
        table, workspace.source("upsert_rows"), workspace.quarantine
    ).report
    joined_df = table.snapshot().join(
        upserted_df.select(*STORE_WEEKS.key, "outcome"), STORE_WEEKS.key, "left"
    )
    return joined_df.select(*_COLUMNS, "outcome").fillna({"outcome": "untouched"})


def delete_table_wide_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete by global key (store and date) across all month partitions and return the deleted rows."""
    workspace = Workspace(spark, data_dir)
    deleted_df = corrections.global_delete(
        workspace.stored_table(), workspace.source("delete_keys"), workspace.quarantine
    ).report
    return deleted_df.withColumnRenamed("partition_matched", "month_matched")


def repair_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move or drop rows placed in the wrong partition by a manually entered month, and return them."""
    table = Workspace(spark, data_dir).stored_table()
    misplaced_df = corrections.fix_misplaced_records(
        table, to_year_month(col("sale_date"))
    ).report
    return misplaced_df.withColumnRenamed("right_partition", "right_month")


def restore_to_instant(
    spark: SparkSession, data_dir: str, instant: str = DEFAULT_INSTANT
) -> DataFrame:
    """Restore the table to ``instant`` in one new commit and return each row with its restore action."""
    table = Workspace(spark, data_dir).stored_table()
    commit_time = corrections.restore(table, instant)
    outcome = col("outcome")
    action = (
        when(outcome == "untouched", "kept")
        .when(outcome == "inserted", "revived")
        .otherwise("reverted")
    )
    return get_rows_with_outcome(table.history(), STORE_WEEKS, commit_time).select(
        *_COLUMNS,
        action.alias("action"),
        when(outcome == "untouched", col(COMMIT_TIME)).alias("kept_commit_time"),
    )


def concurrent_load_and_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and change jobs concurrently on one table, each with its own table handle.

    The result is equivalent to applying their three commits serially in commit-time order.
    ``written_by`` is 'load' or 'upsert' for rows written by either job, and null for untouched rows.
    """
    workspace = Workspace(spark, data_dir)
    table, _ = run_concurrently(spark, workspace.stored_table, workspace.lay_out_staged)
    pending_dfs = workspace.source("upsert_rows"), workspace.source("delete_keys")
    load_result, change_commits = run_concurrently(
        spark,
        lambda: load_batches(
            KeyedTable(spark, table.location),
            workspace.locations.typed,
            workspace.quarantine,
        ),
        lambda: run_changes(
            table.location, *pending_dfs, workspace.locations.quarantine, "changes"
        ),
    )
    writer_by_commit = {
        load_result.commit_time: "load",
        change_commits.upsert: "upsert",
    }
    return table.snapshot().withColumn(
        "written_by", lookup_commit_label(writer_by_commit)
    )
