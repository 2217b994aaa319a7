"""Streaming monitors for the live feed: running totals, hourly health, inactive stores and large revisions.

The aggregations run in update mode, so each micro-batch processes only the affected keys and commits only changed rows.
State entries have a fixed size and do not grow with a store's message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    floor,
    hour,
    lead,
    lit,
    make_timestamp_ntz,
    month,
    size,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from weekledger.functions.instants import duration_seconds
from weekledger.functions.values import finite_or_null, is_finite, to_year_month
from weekledger.functions.vectors import vector_sum
from weekledger.operators.feed import decode_messages, is_valid_message
from weekledger.operators.history import is_upsert
from weekledger.operators.keyed import (
    as_upserts,
    prune_to_batch_partitions,
    count_rows_per_partition,
)
from weekledger.operators.skew import join_spread
from weekledger.session import cached, materialize
from weekledger.spec import DELETE, OP, UPSERT, TableSpec, schema_of
from weekledger.store_weeks import STORE_WEEKS
from weekledger.streaming.runner import StreamOptions, start_stream
from weekledger.streaming.sinks import append_new_records, commit_batch
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.manifest import Mark

INACTIVITY_THRESHOLD_DAYS = 10
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

LIVE_TOTALS = TableSpec(
    schema=schema_of(
        store=LongType(),
        sale_month=IntegerType(),
        day_count=LongType(),
        sales_total=DoubleType(),
    ),
    record_key=("store",),
    partition="sale_month",
)

HOURLY_HEALTH = TableSpec(
    schema=schema_of(
        hour_start=TimestampNTZType(),
        delivery_count=LongType(),
        message_count=LongType(),
        store_count=LongType(),
        late_count=LongType(),
        max_delay_seconds=DoubleType(),
        sent_month=IntegerType(),
    ),
    record_key=("hour_start",),
    partition="sent_month",
)

REPORTING_SPANS = TableSpec(
    schema=schema_of(
        store=LongType(),
        period=LongType(),
        first_sent=TimestampNTZType(),
        last_sent=TimestampNTZType(),
    ),
    record_key=("store",),
    partition="period",
)

REVISION_ALERTS = TableSpec(
    schema=schema_of(
        message_id=LongType(),
        sale_month=IntegerType(),
        store=LongType(),
        sale_date=DateType(),
        reason=StringType(),
        stored_sales_amount=DoubleType(),
        new_sales_amount=DoubleType(),
    ),
    record_key=("message_id",),
    partition="sale_month",
)


def _decode_sales_messages(messages: DataFrame) -> DataFrame:
    return (
        decode_messages(messages, measures=("sales_amount",))
        .where(is_valid_message())
        .drop("payload")
    )


def _start_update_stream(
    changes: DataFrame, table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    return start_stream(
        changes,
        lambda batch, mark: commit_batch(table, batch, mark),
        options,
        output_mode="update",
    )


def track_totals(
    messages: DataFrame, totals_table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain a ``LIVE_TOTALS`` table, where corrections replace earlier amounts and deletes retract them.

    The state for each store and month holds the latest message for each day. This combines deduplication by day
    and the monthly sum into a single aggregation.
    """
    sales = finite_or_null(col("sales_amount")).alias("sales")
    version = struct("sent_at", "message_id", is_upsert().alias("counts"), sales).alias(
        "version"
    )
    versions = _decode_sales_messages(messages).select(
        *LIVE_TOTALS.key, F.day("sale_date").alias("day"), version
    )
    latest_per_day = [
        F.max(when(col("day") == day, col("version"))) for day in range(1, 32)
    ]
    daily_upserts = F.filter(array(*latest_per_day), lambda latest: latest["counts"])
    monthly_amounts = versions.groupBy(*LIVE_TOTALS.key).agg(
        daily_upserts["sales"].alias("amounts")
    )

    non_null_amounts = array_compact("amounts")
    changes = monthly_amounts.select(
        *LIVE_TOTALS.key,
        size("amounts").alias("day_count"),
        when(size(non_null_amounts) > 0, vector_sum(non_null_amounts)).alias(
            "sales_total"
        ),
        when(size("amounts") > 0, UPSERT).otherwise(DELETE).alias(OP),
    )
    return _start_update_stream(changes, totals_table, options)


def _start_of_hour(ts: Column) -> Column:
    return make_timestamp_ntz(year(ts), month(ts), F.day(ts), hour(ts), lit(0), lit(0))


def _aggregate_delivery_state(messages: DataFrame) -> DataFrame:
    """Aggregate running delivery statistics per hour, and per message and sender within each hour.

    ``is_new`` is true in the batch where a key first appears. Unlike streaming ``dropDuplicates``, an aggregation
    combines duplicates before the shuffle, so a hot sender or message key does not cause task skew.
    """
    subjects_expr = "stack(3, 'hour', 0L, 'message', message_id, 'sender', store) AS (subject, subject_id)"
    deliveries = messages.where(col("sent_at").isNotNull()).select(
        _start_of_hour(col("sent_at")).alias("hour_start"),
        (col("arrived_at") - col("sent_at")).alias("delay"),
        current_timestamp().alias("batch_time"),
        expr(subjects_expr),
    )
    return (
        deliveries.dropna(subset="subject_id")
        .groupBy("hour_start", "subject", "subject_id")
        .agg(
            count("*").alias("deliveries"),
            F.max("delay").alias("delay"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def _compute_health_updates(delivery_state: DataFrame) -> DataFrame:
    """Compute running deliveries and maximum delay, plus new message and sender counts, for each hour in a batch."""
    is_new_message = col("is_new") & (col("subject") == "message")
    return delivery_state.groupBy(
        "hour_start", to_year_month(col("hour_start")).alias("sent_month")
    ).agg(
        F.max("deliveries").alias("delivery_count"),
        count_if(is_new_message).alias("message_count"),
        count_if(col("is_new") & (col("subject") == "sender")).alias("store_count"),
        count_if(is_new_message & (col("delay") > expr(LATENESS_THRESHOLD))).alias(
            "late_count"
        ),
        duration_seconds(F.max("delay")).alias("max_delay_seconds"),
    )


def track_health(
    messages: DataFrame, health_table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain an ``HOURLY_HEALTH`` table of deliveries, messages, senders and lateness by ``sent_at`` hour.

    Distinct counts are exact: each message and sender is counted when it first appears in an hour. This ties the
    table to the stream's checkpoint, so a new checkpoint requires a new table.
    """
    key = HOURLY_HEALTH.key
    count_columns = ("message_count", "store_count", "late_count")
    cumulative_counts = {
        name: col(name) + zeroifnull(col("stored")[name]) for name in count_columns
    }

    def upsert_hourly_health(batch: DataFrame, mark: Mark) -> None:
        with cached(_compute_health_updates(batch)) as updates:
            existing = health_table.snapshot(
                partitions=count_rows_per_partition(updates, HOURLY_HEALTH)
            )
            joined = updates.join(
                existing.select(*key, struct(*count_columns).alias("stored")),
                key,
                "left",
            )
            commit_batch(
                health_table,
                as_upserts(joined.withColumns(cumulative_counts), HOURLY_HEALTH),
                mark,
            )

    return start_stream(
        _aggregate_delivery_state(messages),
        upsert_hourly_health,
        options,
        output_mode="update",
    )


def track_reporting(
    messages: DataFrame, spans_table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain a ``REPORTING_SPANS`` table of each store's first and last send time per ten-day period.

    A gap of more than ten days cannot fit within one period, so :func:`find_inactivity_gaps` needs only these two
    timestamps, regardless of message volume or arrival order.
    """
    period = floor(
        unix_date(col("sent_at").cast("date")) / INACTIVITY_THRESHOLD_DAYS
    ).alias("period")
    spans = (
        messages.dropna(subset=["store", "sent_at"])
        .groupBy("store", period)
        .agg(F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    )
    return _start_update_stream(
        as_upserts(spans, REPORTING_SPANS), spans_table, options
    )


def find_inactivity_gaps(spans: DataFrame) -> DataFrame:
    """Return reporting gaps longer than ten days. Ongoing gaps are measured up to the feed's latest message."""
    next_sent = lead("first_sent").over(Window.partitionBy("store").orderBy("period"))
    gaps = spans.select(
        "store", col("last_sent").alias("silent_from"), next_sent.alias("silent_until")
    )
    duration = coalesce("silent_until", spans.agg(F.max("last_sent")).scalar()) - col(
        "silent_from"
    )
    long_gaps = gaps.withColumn("length", duration).where(
        f"length > INTERVAL {INACTIVITY_THRESHOLD_DAYS} DAYS"
    )
    return long_gaps.withColumn(
        "silent_hours", duration_seconds(col("length")) / 3600
    ).drop("length")


def find_large_revisions(
    messages: DataFrame, stored_sales: DataFrame, tolerance: float
) -> DataFrame:
    """The decoded messages that delete or blank a ``stored_sales_amount``, or move it by more than a share of it."""
    stored_amount = col("stored_sales_amount")
    new_amount = finite_or_null(col("sales_amount"))
    reason = (
        when(~is_upsert(), "deleted")
        .when(new_amount.isNull(), "blanked")
        .when(
            F.abs(new_amount - stored_amount) > tolerance * F.abs(stored_amount),
            "moved",
        )
    )
    joined = join_spread(
        messages, stored_sales, STORE_WEEKS.key, spread_by="message_id"
    )
    classified = joined.withColumns({"reason": reason, "new_sales_amount": new_amount})
    return classified.where(col("reason").isNotNull()).select(*REVISION_ALERTS.columns)


def materialize_sales_baseline(snapshot: DataFrame) -> DataFrame:
    """Materialize the finite sales amounts, partitioned by month so each batch reads only the months it needs."""
    sales = snapshot.select(
        *STORE_WEEKS.key, col("sales_amount").alias("stored_sales_amount")
    )
    return materialize(
        sales.where(is_finite(col("stored_sales_amount"))),
        "baseline",
        STORE_WEEKS.partition,
    )


def alert_on_revisions(
    messages: DataFrame,
    baseline: DataFrame,
    alerts_table: KeyedTable,
    options: StreamOptions,
    tolerance: float = 0.2,
) -> StreamingQuery:
    """Append large revisions of the baseline to a ``REVISION_ALERTS`` table, once per message.

    ``baseline`` comes from :func:`materialize_sales_baseline`. Redeliveries are deduplicated against the existing
    alerts, which are far fewer than the messages.
    """

    def append_alerts(batch: DataFrame, mark: Mark) -> None:
        with cached(batch):
            revisions = find_large_revisions(
                batch,
                prune_to_batch_partitions(baseline, batch, STORE_WEEKS),
                tolerance,
            )
            with cached(revisions):
                append_new_records(alerts_table, revisions, mark, rising="message_id")

    return start_stream(_decode_sales_messages(messages), append_alerts, options)
