"""Completeness and latency reports for each store's weekly data. These reports scan the full table history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lit,
    lpad,
    max_by,
    median,
    min_by,
    next_day,
    row_number,
    to_date,
    when,
)

from weekledger.functions.values import finite_or_null
from weekledger.operators.history import is_upsert, commit_time_as_number
from weekledger.store_weeks import STORE_WEEKS


def find_week_gaps(history_df: DataFrame) -> DataFrame:
    """Return each range of consecutive weeks with no current row between two covered weeks of a store.

    Weeks run from Saturday to Friday and are identified by their Friday. ``deleted_weeks`` counts the weeks in the
    gap that previously had a row. Gaps are detected by comparing adjacent covered weeks, so missing weeks are never
    generated as rows.
    """
    last_upsert_time = F.max(when(is_upsert(), col("stamp")))
    versions_df = history_df.withColumn("stamp", commit_time_as_number())
    keys_df = versions_df.groupBy(*STORE_WEEKS.key).agg(
        (last_upsert_time == F.max("stamp")).alias("live")
    )
    week_ending = next_day(date_sub("sale_date", 1), "Fri").alias("week")
    weeks_df = (
        keys_df.where(col("live").isNotNull())
        .groupBy("store", week_ending)
        .agg(bool_or("live").alias("covered"))
    )

    store_window = Window.partitionBy("store").orderBy("week")
    covered_df = weeks_df.withColumn("position", row_number().over(store_window)).where(
        "covered"
    )
    previous_week = lag("week").over(store_window)
    gaps_df = covered_df.select(
        "store",
        date_add(previous_week, 7).alias("first_week"),
        date_sub("week", 7).alias("last_week"),
        (datediff("week", previous_week) / 7 - 1).cast("int").alias("week_count"),
        (col("position") - lag("position").over(store_window) - 1).alias(
            "deleted_weeks"
        ),
    )
    return gaps_df.where("week_count > 0")


def summarize_lateness_and_revisions(history_df: DataFrame) -> DataFrame:
    """Return each store's median days to a week's first write, revised week count and total absolute revision."""
    keys_df = (
        history_df.withColumn("stamp", commit_time_as_number())
        .where(is_upsert())
        .groupBy(*STORE_WEEKS.key)
        .agg(
            F.min("stamp").alias("first_stamp"),
            min_by("sales_amount", "stamp").alias("first_sales"),
            max_by("sales_amount", "stamp").alias("last_sales"),
        )
    )
    first_commit_date = to_date(
        lpad(expr("first_stamp DIV 1000000000").cast("string"), 8, "0"), "yyyyMMdd"
    )
    first_sales = col("first_sales")
    last_sales = col("last_sales")
    return keys_df.groupBy("store").agg(
        count("*").alias("key_count"),
        median(datediff(first_commit_date, "sale_date")).alias("median_delay_days"),
        count_if(~first_sales.eqNullSafe(last_sales)).alias("revised_keys"),
        coalesce(
            F.sum(F.abs(finite_or_null(last_sales) - finite_or_null(first_sales))),
            lit(0.0),
        ).alias("revised_amount"),
    )
