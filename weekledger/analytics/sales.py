"""Totals, rankings and distributions of weekly sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    grouping,
    lag,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    try_divide,
    unix_date,
    when,
    year,
)

from weekledger.functions.values import is_finite, to_year_month

_GRAINS = {
    "store_month": ["store", "sale_year", "sale_month"],
    "store_year": ["store", "sale_year"],
    "store": ["store"],
    "month": ["sale_year", "sale_month"],
    "year": ["sale_year"],
    "all": [],
}
DAYS_IN_52_WEEKS = 364


def filter_valid_sales(snapshot_df: DataFrame) -> DataFrame:
    """Return the current rows whose month partition matches their sale date and whose sales amount is finite."""
    return snapshot_df.where(
        (col("sale_month") == to_year_month(col("sale_date")))
        & is_finite(col("sales_amount"))
    )


def rollup_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by store, year and month, computing all subtotals from pre-aggregated store-month totals."""
    group_columns = _GRAINS["store_month"]
    store_months_df = sales_df.groupBy("store", "sale_month").agg(
        count("*").alias("row_count"), F.sum("sales_amount").alias("sales_total")
    )
    grain = concat_ws(
        "_",
        when(grouping("store") == 0, "store"),
        when(grouping("sale_month") == 0, "month").when(
            grouping("sale_year") == 0, "year"
        ),
    )
    totals_df = (
        store_months_df.withColumn(
            "sale_year", floor(col("sale_month") / 100).cast("int")
        )
        .groupingSets(list(_GRAINS.values()), *group_columns)
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.sum("sales_total").alias("sales_total"),
        )
    )
    sales_mean = col("sales_total") / col("row_count")
    return totals_df.replace("", "all", "grain").select(
        "grain",
        *group_columns,
        "row_count",
        "sales_total",
        sales_mean.alias("sales_mean"),
    )


def rank_top_stores(sales_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top stores with their share of chain sales. Ties to the cent go to the lower store ID.

    Each task applies the ``top_n`` limit before the ranking shuffle, so no task receives all stores for a month.
    """
    store_totals_df = sales_df.groupBy("sale_month", "store").agg(
        F.sum("sales_amount").alias("sales_total")
    )
    month_totals_df = store_totals_df.groupBy("sale_month").agg(
        F.sum("sales_total").alias("month_total")
    )
    rank_window = Window.partitionBy("sale_month").orderBy(
        F.round("sales_total", 2).desc(), "store"
    )
    top_stores_df = store_totals_df.withColumn(
        "place", row_number().over(rank_window)
    ).where(col("place") <= top_n)
    return top_stores_df.join(month_totals_df, "sale_month").select(
        "sale_month",
        "place",
        "store",
        "sales_total",
        try_divide("sales_total", "month_total").alias("sales_share"),
    )


def compare_holiday_sales(sales_df: DataFrame) -> DataFrame:
    """Compare mean holiday and non-holiday sales per store and year. Rows not flagged 0 or 1 are excluded."""
    holiday_sales = when(col("holiday_flag") == 1, col("sales_amount"))
    non_holiday_sales = when(col("holiday_flag") == 0, col("sales_amount"))
    valid_df = sales_df.where(col("holiday_flag").isin(0, 1))
    return valid_df.groupBy("store", year("sale_date").alias("sale_year")).agg(
        count(holiday_sales).alias("holiday_weeks"),
        count(non_holiday_sales).alias("ordinary_weeks"),
        avg(holiday_sales).alias("holiday_mean"),
        avg(non_holiday_sales).alias("ordinary_mean"),
        try_divide(avg(holiday_sales), avg(non_holiday_sales)).alias("uplift_ratio"),
    )


def compute_same_store_growth(sales_df: DataFrame) -> DataFrame:
    """Compute monthly same-store growth against 52 weeks earlier, so openings and closures do not distort it.

    Partitioning by store and epoch day modulo 364 gives small window partitions in which a row's prior-year match
    can only be the preceding row. This needs one shuffle and no self-join.
    """
    day = unix_date("sale_date")
    same_week_window = Window.partitionBy(
        "store", pmod(day, lit(DAYS_IN_52_WEEKS))
    ).orderBy("sale_date")
    prior_year_sales = when(
        day - lag(day).over(same_week_window) == DAYS_IN_52_WEEKS,
        lag("sales_amount").over(same_week_window),
    )
    is_matched = col("prior_sales").isNotNull()
    monthly_df = (
        sales_df.withColumn("prior_sales", prior_year_sales)
        .groupBy("sale_month")
        .agg(
            count_if(is_matched).alias("matched_weeks"),
            count_if(~is_matched).alias("unmatched_weeks"),
            count_distinct(when(is_matched, col("store"))).alias("matched_stores"),
            F.sum(when(is_matched, col("sales_amount"))).alias("sales_total"),
            F.sum("prior_sales").alias("prior_total"),
        )
    )
    return monthly_df.withColumn(
        "growth_ratio", try_divide("sales_total", "prior_total")
    )


def estimate_monthly_quantiles(
    sales_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate sales quantiles per month, using bounded-size sketches that are merged across tasks."""
    estimates = percentile_approx(
        "sales_amount",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    monthly_df = sales_df.groupBy("sale_month").agg(
        count("*").alias("row_count"), estimates.alias("estimates")
    )
    exploded_df = monthly_df.select(
        "*", posexplode("estimates").alias("position", "sales_amount")
    )
    percentile = lit(list(percentiles))[col("position")]
    return exploded_df.select(
        "sale_month", percentile.alias("percent"), "row_count", "sales_amount"
    )
