"""Jobs that convert, validate and load the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from weekledger.functions.values import all_not_null
from weekledger.operators import conversion, deliveries, export_profile
from weekledger.operators.keyed import precombine_and_count
from weekledger.plans.full_flow import run_full_pipeline
from weekledger.plans.ingest import convert_csv, load_batches, run_ingest, split_keyless
from weekledger.plans.redelivery import reload_months
from weekledger.queries.workspace import Workspace
from weekledger.sources.datasets import read_dataset
from weekledger.sources.typed_batches import read_typed_batches
from weekledger.store_weeks import CSV_WEEKS, STORE_WEEKS, format_record_key


def convert_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the monthly CSV files to typed Parquet batches and return all rows, including invalid ones."""
    workspace = Workspace(spark, data_dir)
    workspace.lay_out_csv()
    convert_csv(
        spark, workspace.locations.csv, workspace.locations.typed, multiline=True
    )
    return read_typed_batches(spark, workspace.locations.typed, CSV_WEEKS)


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all typed batches into a new, registered table and return its rows with their record keys."""
    workspace = Workspace(spark, data_dir)
    workspace.lay_out_staged()
    table = workspace.empty_table()
    load_batches(table, workspace.locations.typed, workspace.quarantine)
    table.register(workspace.locations.catalog_name)
    return table.snapshot().select(
        *STORE_WEEKS.columns, format_record_key().alias("record_key")
    )


def convert_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly CSV files into a new, registered table and return its rows."""
    workspace = Workspace(spark, data_dir)
    workspace.lay_out_csv()
    run_ingest(spark, workspace.locations, "first-load", CSV_WEEKS, multiline=True)
    return spark.table(workspace.locations.catalog_name).select(*CSV_WEEKS.columns)


def csv_to_served_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, load, upsert and delete, then aggregate the historical, current and changed rows by month in SQL."""
    workspace = Workspace(spark, data_dir)
    workspace.lay_out_csv()
    pending_dfs = workspace.source("upsert_rows"), workspace.source("delete_keys")
    return run_full_pipeline(
        spark, workspace.locations, *pending_dfs, "first-load", multiline=True
    )


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered line into string columns using its file's header."""
    files_df = read_dataset(spark, data_dir, "drop_files")
    lines_df = read_dataset(spark, data_dir, "drop_lines")
    return deliveries.read_by_header(files_df, lines_df)


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift, malformed lines and acceptance status for each delivered file."""
    files_df = read_dataset(spark, data_dir, "drop_files")
    lines_df = read_dataset(spark, data_dir, "drop_lines")
    return deliveries.audit_deliveries(files_df, lines_df)


def reload_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the typed batches whose files were redelivered and return the rows of all batches."""
    workspace = Workspace(spark, data_dir)
    workspace.lay_out_staged()
    reload_months(
        workspace.source("drop_files"),
        workspace.source("drop_lines"),
        workspace.locations.typed,
        workspace.quarantine,
    )
    # Partition directories do not distinguish null from empty batch names, and staged batch names are never null.
    return read_typed_batches(spark, workspace.locations.typed, STORE_WEEKS).fillna(
        {"src_month": ""}
    )


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silent data loss that casting would cause, per file and column."""
    return conversion.conversion_losses(read_dataset(spark, data_dir, "export_rows"))


def quarantine_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV rows with a missing or unparseable store or date and return them with their raw values."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.source("export_rows")
    split_keyless(raw_df, workspace.root, workspace.quarantine)
    schema = conversion.keyless_rows(raw_df).schema
    return (
        workspace.quarantine.read(spark, schema)
        .select(*schema.fieldNames())
        .fillna({"file_name": ""})
    )


def _load_keyed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.keyed_rows(read_dataset(spark, data_dir, "export_rows"))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's target month partitions and how late or early its rows arrived."""
    return export_profile.compute_lateness_by_file(_load_keyed_exports(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the files and report how much their values differ."""
    return export_profile.find_duplicate_keys(_load_keyed_exports(spark, data_dir))


def approx_export_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store and key counts, per file and overall."""
    return export_profile.estimate_cardinality(_load_keyed_exports(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores that account for at least 1% of the exported rows."""
    return export_profile.find_frequent_stores(
        conversion.type_rows(read_dataset(spark, data_dir, "export_rows"))
    )


def precombine_newest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by store and date, keeping the latest batch's row and counting discarded duplicates."""
    spec = STORE_WEEKS.ordered_by(src_month=StringType())
    staged_df = read_dataset(spark, data_dir, "staged_weeks").where(
        all_not_null(spec.key)
    )
    return precombine_and_count(staged_df, spec).select(
        "src_month", *STORE_WEEKS.columns, "discarded_count"
    )
