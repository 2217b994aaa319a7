"""A summary table of sales totals per store and month, refreshed incrementally from the keyed table."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import DoubleType, IntegerType, LongType

from weekledger.functions.instants import validate_instant
from weekledger.functions.values import finite_or_null
from weekledger.operators.history import is_upsert, get_latest_versions
from weekledger.operators.keyed import semi_join
from weekledger.spec import DELETE, OP, UPSERT, TableSpec, schema_of
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.manifest import Mark

STORE_MONTH_TOTALS = TableSpec(
    schema=schema_of(
        sale_month=IntegerType(),
        store=LongType(),
        row_count=LongType(),
        sales_total=DoubleType(),
    ),
    record_key=("store",),
    partition="sale_month",
)

_SOURCE_INSTANT = "source_instant"


def get_refresh_watermark(summary: KeyedTable) -> str | None:
    """Return the source instant that the summary was last refreshed to."""
    return summary.position(_SOURCE_INSTANT)


def refresh_totals(
    source: KeyedTable, summary: KeyedTable, up_to: str | None = None
) -> str:
    """Refresh the summary up to a source instant (the latest by default) and return the summary's commit time.

    Only groups changed since the last refresh are aggregated, and only their month partitions are read. Each is
    recomputed in full, so errors do not accumulate. The new watermark is stored in the same commit as the rows.
    """
    base_commit = summary.last_commit()
    since = get_refresh_watermark(summary)
    until = (
        source.last_commit()
        if up_to is None
        else min(validate_instant(up_to), source.last_commit())
    )
    watermark = Mark(_SOURCE_INSTANT, until)
    if commit_time := summary.resume(watermark):
        return commit_time

    group_cols = STORE_MONTH_TOTALS.key
    history_df = source.history(
        up_to=until, partitions=source.partitions_changed(since, until)
    )
    if since is not None:
        history_df = semi_join(history_df, source.history(since, until), group_cols)
    totals_df = (
        get_latest_versions(history_df, source.spec)
        .groupBy(*group_cols)
        .agg(
            count_if(is_upsert()).alias("row_count"),
            F.sum(when(is_upsert(), finite_or_null(col("sales_amount")))).alias(
                "sales_total"
            ),
        )
    )
    changes_df = totals_df.withColumn(
        OP, when(col("row_count") > 0, UPSERT).otherwise(DELETE)
    )
    return summary.commit(changes_df, watermark, based_on=base_commit)
