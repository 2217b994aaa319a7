"""Command-line interface for the library's jobs. Master, catalog and storage access come from the Spark config."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekledger.functions.values import to_year_month
from weekledger.operators.history import get_preview_rows
from weekledger.operators.timeline import compute_commit_statistics
from weekledger.plans.changes import apply_backlog, run_changes
from weekledger.plans.ingest import (
    convert_csv,
    load_batches,
    run_ingest,
    sync_with_export,
)
from weekledger.plans.locations import Locations
from weekledger.plans.receipts import Receipt, apply_change
from weekledger.plans.summaries import STORE_MONTH_TOTALS, refresh_totals
from weekledger.queries.listing import discover_queries
from weekledger.sources.change_rows import create_batch_from_values, read_change_rows
from weekledger.sources.csv_batches import list_csv_batches, read_csv_batches
from weekledger.sources.feed import (
    MAX_BATCH_BYTES,
    stream_feed_files,
    stream_feed_topic,
)
from weekledger.sources.quarantine import Quarantine
from weekledger.store_weeks import STORE_WEEKS
from weekledger.streaming import ingest as streams
from weekledger.streaming.runner import StreamOptions
from weekledger.table import corrections, layout, maintenance
from weekledger.table.keyed_table import ConflictingCommit, HistoryExpired, KeyedTable
from weekledger.table.publishing import publish_current_rows

_NO_COMMIT = "unchanged"

# Each command's options are derived from its parameters; those without a default are required.
_OPTIONS = {
    "csv": {"help": "folder of monthly CSV files"},
    "typed": {"help": "folder of typed Parquet batches"},
    "table": {"help": "location of the keyed table"},
    "quarantine": {"help": "folder for rejected rows"},
    "name": {"help": "the table's name in the catalog"},
    "run_id": {"help": "names the run; repeat it to resume a run that was stopped"},
    "months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "only the files of these months",
    },
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "batch": {"help": "Parquet or CSV location of the batch"},
    "rows": {
        "nargs": "+",
        "metavar": "VALUE,VALUE,...",
        "help": "the batch typed out, instead of --batch",
    },
    "table_wide": {
        "action": "store_true",
        "help": "match on store and date alone, in whatever month",
    },
    "preview": {
        "action": "store_true",
        "help": "show the batch before the change and the table after it",
    },
    "upserts": {"help": "Parquet or CSV location of the rows to upsert"},
    "deletes": {"help": "Parquet or CSV location of the keys to delete"},
    "as_of": {
        "metavar": "INSTANT",
        "help": "a past instant, as yyyyMMddHHmmssSSS in UTC",
    },
    "since": {"metavar": "INSTANT", "help": "only rows written after this instant"},
    "statement": {
        "help": "a query on NAME, NAME_as_of(instant), NAME_since(instant) or NAME_history"
    },
    "output": {"help": "new folder for the result, as Parquet"},
    "keep": {"type": int, "help": "how many of the latest commits stay readable"},
    "rows_per_file": {"type": int, "help": "the most rows in one file"},
    "columns": {"nargs": "+", "help": "the columns to cluster by, instead of the key"},
    "feed": {"help": "folder of message files or, with --brokers, a topic"},
    "brokers": {"metavar": "HOST:PORT,...", "help": "Kafka bootstrap servers"},
    "replica": {"help": "location of the table that follows"},
    "summary": {"help": "location of the table of totals"},
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "interval": {
        "help": "keep running with this trigger, such as '1 minute'; without it, stop when caught up"
    },
    "batch_bytes": {
        "type": int,
        "help": "the most input that one batch takes; the rest waits for the next",
    },
    "query": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"help": "folder of the source tables"},
}


def _batch(
    spark: SparkSession,
    path: str | None,
    rows: list[str] | None,
    columns: Sequence[str],
) -> DataFrame:
    if (path is None) == (rows is None):
        raise SystemExit("give either --batch or --rows")
    if path:
        return read_change_rows(spark, path)
    return create_batch_from_values(spark, [row.split(",") for row in rows], columns)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.printSchema()
        rows.show(truncate=False)


def _preview(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(truncate=False)


def _print_commit_summary(result: Receipt) -> None:
    print(
        result.commit_time or _NO_COMMIT,
        f"written={result.written} rejected={result.rejected}",
    )


def convert(
    spark: SparkSession,
    csv: str,
    typed: str,
    months: list[str] | None = None,
    multiline: bool = False,
):
    """Convert monthly CSV files to typed Parquet batches."""
    print(convert_csv(spark, csv, typed, months, multiline).treeString())


def load(
    spark: SparkSession,
    typed: str,
    table: str,
    quarantine: str,
    name: str = "store_weeks",
):
    """Load all typed batches in a single commit, creating and registering the table if needed."""
    target = KeyedTable.create(spark, table, STORE_WEEKS)
    load_result = load_batches(target, typed, Quarantine(quarantine))
    target.register(name)
    print(
        load_result.commit_time or _NO_COMMIT, load_result.schema.treeString(), sep="\n"
    )


def ingest(
    spark: SparkSession,
    csv: str,
    typed: str,
    table: str,
    quarantine: str,
    run_id: str,
    name: str = "store_weeks",
    multiline: bool = False,
):
    """Convert CSV files and load them into the table as a single resumable run."""
    print(
        run_ingest(
            spark,
            Locations(csv, typed, table, quarantine, name),
            run_id,
            multiline=multiline,
        )
    )


def upsert(
    spark: SparkSession,
    table: str,
    quarantine: str,
    batch: str | None = None,
    rows: list[str] | None = None,
    table_wide: bool = False,
    preview: bool = False,
):
    """Insert or replace whole rows. Inline rows contain store, date, the six measures and month."""
    change_args = (
        KeyedTable(spark, table),
        _batch(spark, batch, rows, STORE_WEEKS.columns),
        Quarantine(quarantine),
    )
    _print_commit_summary(
        apply_change("upsert", *change_args, table_wide, _preview if preview else None)
    )


def delete(
    spark: SparkSession,
    table: str,
    quarantine: str,
    batch: str | None = None,
    rows: list[str] | None = None,
    table_wide: bool = False,
    preview: bool = False,
):
    """Delete rows by key. Inline keys contain store, date and, unless the delete is table-wide, month."""
    keys_df = _batch(
        spark, batch, rows, STORE_WEEKS.record_key if table_wide else STORE_WEEKS.key
    )
    change_args = KeyedTable(spark, table), keys_df, Quarantine(quarantine)
    _print_commit_summary(
        apply_change("delete", *change_args, table_wide, _preview if preview else None)
    )


def change(
    spark: SparkSession,
    table: str,
    upserts: str,
    deletes: str,
    quarantine: str,
    run_id: str,
):
    """Apply upserts and then deletes as a single resumable run."""
    print(
        *run_changes(
            table,
            read_change_rows(spark, upserts),
            read_change_rows(spark, deletes),
            quarantine,
            run_id,
        )
    )


def backlog(
    spark: SparkSession, table: str, upserts: str, deletes: str, quarantine: str
):
    """Apply pending batches to the table, with one commit per batch_id."""
    change_dfs = read_change_rows(spark, upserts), read_change_rows(spark, deletes)
    for batch_id, commit_time in apply_backlog(
        KeyedTable(spark, table), *change_dfs, Quarantine(quarantine)
    ).items():
        print(batch_id, commit_time)


def sync(
    spark: SparkSession, csv: str, table: str, quarantine: str, multiline: bool = False
):
    """Sync the month partitions covered by a full CSV export, deleting rows that are missing from the export."""
    csv_export = read_csv_batches(spark, list_csv_batches(spark, csv), multiline)
    print(
        sync_with_export(
            KeyedTable(spark, table), csv_export, Quarantine(quarantine)
        ).commit_time
        or _NO_COMMIT
    )


def repair(spark: SparkSession, table: str, output: str | None = None):
    """Move or drop rows whose month partition does not match their sale date, and report them."""
    _write_or_show(
        corrections.fix_misplaced_records(
            KeyedTable(spark, table), to_year_month(col("sale_date"))
        ).report,
        output,
    )


def read(
    spark: SparkSession,
    table: str,
    as_of: str | None = None,
    since: str | None = None,
    output: str | None = None,
):
    """Preview or export the current snapshot, a point-in-time snapshot, or the rows written since an instant."""
    source = KeyedTable(spark, table)
    df = source.snapshot(as_of) if since is None else source.changes_since(since, as_of)
    _write_or_show(df if output else get_preview_rows(df, source.spec), output)


def sql(
    spark: SparkSession,
    table: str,
    statement: str,
    name: str = "store_weeks",
    output: str | None = None,
):
    """Register the table in the catalog and run a SQL query."""
    KeyedTable(spark, table).register(name)
    _write_or_show(spark.sql(statement), output)


def commits(spark: SparkSession, table: str, output: str | None = None):
    """List the commits since the last compaction, newest first, with their insert, update and delete counts."""
    source = KeyedTable(spark, table)
    commit_stats_df = compute_commit_statistics(source.history(), source.spec).where(
        f"commit_time > '{source.manifest().floor}'"
    )
    _write_or_show(commit_stats_df.orderBy("commit_time", ascending=False), output)


def restore(spark: SparkSession, table: str, as_of: str):
    """Restore the table to its state at a past instant in a single new commit."""
    print(corrections.restore(KeyedTable(spark, table), as_of) or _NO_COMMIT)


def retain(spark: SparkSession, table: str, keep: int = maintenance.RETAINED_COMMITS):
    """Expire all snapshots except those of the latest commits."""
    print(maintenance.retain_commits(KeyedTable(spark, table), keep))


def compact(
    spark: SparkSession,
    table: str,
    as_of: str | None = None,
    rows_per_file: int = maintenance.ROWS_PER_FILE,
):
    """Compact the history up to an instant (by default, all of it) into a small number of files."""
    print(maintenance.compact(KeyedTable(spark, table), as_of, rows_per_file))


def unused(spark: SparkSession, table: str):
    """List the folders that the table no longer needs."""
    for folder in maintenance.find_unused_folders(KeyedTable(spark, table)):
        print(folder)


def cluster(
    spark: SparkSession,
    table: str,
    output: str,
    columns: list[str] | None = None,
    rows_per_file: int = maintenance.ROWS_PER_FILE,
):
    """Write the current snapshot in a clustered layout optimized for data skipping."""
    source = KeyedTable(spark, table)
    if columns:
        layout.write_tiled(
            source.history(), source.spec, columns, output, rows_per_file
        )
    else:
        layout.write_sorted_by_key(source.history(), source.spec, output, rows_per_file)


def publish(spark: SparkSession, table: str, name: str, output: str):
    """Publish the current snapshot as a plain partitioned catalog table for other query engines."""
    source = KeyedTable(spark, table)
    publish_current_rows(source.history(), source.spec, name, output)


def totals(spark: SparkSession, table: str, summary: str):
    """Refresh the summary table of sales totals per store and month."""
    print(
        refresh_totals(
            KeyedTable(spark, table),
            KeyedTable.create(spark, summary, STORE_MONTH_TOTALS),
        )
    )


def watch(
    spark: SparkSession,
    csv: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    multiline: bool = False,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
):
    """Load CSV files into the table as they arrive."""
    target = KeyedTable.create(spark, table, STORE_WEEKS)
    options = StreamOptions(checkpoint, interval, batch_bytes)
    streams.ingest_csv_stream(
        csv, target, Quarantine(quarantine), options, multiline
    ).awaitTermination()


def live(
    spark: SparkSession,
    feed: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    brokers: str | None = None,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
):
    """Stream upserts and deletes from the stores' change feed into the table."""
    target = KeyedTable.create(spark, table, STORE_WEEKS)
    options = StreamOptions(checkpoint, interval, batch_bytes)
    if brokers:
        messages_df = stream_feed_topic(spark, brokers, feed, options.max_batch_bytes)
    else:
        messages_df = stream_feed_files(spark, feed, options.max_batch_bytes)
    streams.apply_feed(
        messages_df, target, Quarantine(quarantine), options
    ).awaitTermination()


def follow(
    spark: SparkSession,
    table: str,
    replica: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Stream the table's commits to a replica to keep it in sync."""
    source = KeyedTable(spark, table)
    target = KeyedTable.create(
        spark, replica, source.spec.limited_to(source.spec.version_columns)
    )
    streams.replicate_table(
        source, target, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def run(spark: SparkSession, query: str, data: str, output: str | None = None):
    """Run a built-in job or report on a folder of source tables."""
    _write_or_show(discover_queries()[query](spark, data), output)


_COMMANDS: tuple[Callable[..., None], ...] = (
    *(convert, load, ingest, upsert, delete, change, backlog, sync, repair),
    *(read, sql, commits),
    *(restore, retain, compact, unused, cluster, publish, totals),
    *(watch, live, follow, run),
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weekledger", description=__doc__)
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS[name], **required_or_default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    ui_enabled = options.pop("ui")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weekledger").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"weekledger {command.__name__}").config(
        "spark.ui.enabled", ui_enabled
    )
    try:
        command(builder.getOrCreate(), **options)
    except (ValueError, FileNotFoundError, HistoryExpired, ConflictingCommit) as exc:
        raise SystemExit(f"weekledger {command.__name__}: {exc}") from exc
