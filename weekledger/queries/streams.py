"""Streaming jobs, run by replaying the stored source tables.

Input is replayed in several batches. The stream stops after each batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from weekledger.operators.history import get_current_rows
from weekledger.queries.workspace import Workspace
from weekledger.spec import COMMIT_TIME, OP
from weekledger.store_weeks import CSV_WEEKS, STORE_WEEKS
from weekledger.streaming import ingest, monitors
from weekledger.streaming.replay import StreamJob, replay_csv, replay_rows


def _replay_feed(workspace: Workspace, job: StreamJob) -> None:
    replay_rows(
        workspace.source("feed_messages"),
        unix_seconds(col("arrived_at").cast("timestamp")),
        job,
    )


def stream_land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deduplicated feed into a landing table and return the union of landed and quarantined messages."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.empty_table(ingest.LANDED_MESSAGES, "landing")
    quarantine = workspace.empty_table(ingest.BAD_MESSAGES, "message_quarantine")
    _replay_feed(
        workspace,
        lambda messages, options: ingest.land_feed(
            messages, landing, quarantine, options
        ),
    )
    landed = landing.history().select(
        "message_id",
        lit("ok").alias("status"),
        "sent_at",
        col("message_op").alias(OP),
        *STORE_WEEKS.columns,
    )
    quarantined = quarantine.history().select(
        "message_id", "status", "sent_at", "store"
    )
    return landed.unionByName(quarantined, allowMissingColumns=True)


def stream_apply_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the live feed to the stored table and return each row with the ID of the message that last wrote it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_table()
    _replay_feed(
        workspace,
        lambda messages, options: ingest.apply_feed(
            messages, table, workspace.quarantine, options
        ),
    )
    return table.snapshot().select(*STORE_WEEKS.columns, "message_id")


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly CSV files as they arrive in a directory and return the table's rows with their source files."""
    workspace = Workspace(spark, data_dir)
    table = workspace.empty_table(CSV_WEEKS)
    replay_csv(
        workspace.source("export_rows"),
        lambda input_dir, options: ingest.ingest_csv_stream(
            input_dir, table, workspace.quarantine, options, multiline=True
        ),
    )
    return table.snapshot().drop(COMMIT_TIME)


def stream_follow_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the table's commits and return the replica's rows with their source commit times."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.empty_table(STORE_WEEKS, "replica")
    replay_rows(
        workspace.source("week_history"),
        col(COMMIT_TIME).cast("bigint"),
        lambda history, options: ingest.replicate(history, replica, options),
    )
    return replica.snapshot().select(
        *STORE_WEEKS.columns, col(ingest.SOURCE_COMMIT_TIME).alias(COMMIT_TIME)
    )


def stream_store_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sales totals per store and month after applying all updates and deletes in the feed."""
    workspace = Workspace(spark, data_dir)
    totals = workspace.empty_table(monitors.LIVE_TOTALS, "live_totals")
    _replay_feed(
        workspace,
        lambda messages, options: monitors.track_totals(messages, totals, options),
    )
    return totals.snapshot().drop(COMMIT_TIME)


def stream_hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's volume, redelivery, sender and latency metrics per event-time hour."""
    workspace = Workspace(spark, data_dir)
    health = workspace.empty_table(monitors.HOURLY_HEALTH, "hourly_health")
    _replay_feed(
        workspace,
        lambda messages, options: monitors.track_health(messages, health, options),
    )
    return health.snapshot().drop("sent_month", COMMIT_TIME)


def stream_silent_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactivity gaps in which a store sent no messages for more than ten days."""
    workspace = Workspace(spark, data_dir)
    spans = workspace.empty_table(monitors.REPORTING_SPANS, "reporting_spans")
    _replay_feed(
        workspace,
        lambda messages, options: monitors.track_reporting(messages, spans, options),
    )
    return monitors.find_inactivity_gaps(spans.snapshot())


def stream_large_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on feed messages that would delete a stored week, clear its sales amount or change it by more than 20%."""
    workspace = Workspace(spark, data_dir)
    alerts = workspace.empty_table(monitors.REVISION_ALERTS, "alerts")
    baseline = monitors.materialize_sales_baseline(
        get_current_rows(workspace.source("week_history"), STORE_WEEKS)
    )
    _replay_feed(
        workspace,
        lambda messages, options: monitors.alert_on_revisions(
            messages, baseline, alerts, options
        ),
    )
    return alerts.history().select(*monitors.REVISION_ALERTS.columns)
