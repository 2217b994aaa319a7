"""Time series metrics for each store's sales. All windows within a function share one shuffle by store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    floor,
    lag,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from weekledger.analytics.sales import DAYS_IN_52_WEEKS

DAYS_IN_4_WEEKS = 28
# Lower bound on the decay weights within a smoothing block, well above the underflow threshold for doubles.
_MIN_WEIGHT = 1e-60


def _store_day_window() -> WindowSpec:
    return Window.partitionBy("store").orderBy("day")


def _select_time_series(sales_df: DataFrame) -> DataFrame:
    return sales_df.select(
        "store", "sale_date", "sales_amount", unix_date("sale_date").alias("day")
    )


def compute_rolling_metrics(sales_df: DataFrame) -> DataFrame:
    """Compute each row's four-week mean, 52-week total and year-to-date total. Window frames span days, not rows."""
    four_week_window = _store_day_window().rangeBetween(1 - DAYS_IN_4_WEEKS, 0)
    trailing_year_window = _store_day_window().rangeBetween(1 - DAYS_IN_52_WEEKS, 0)
    ytd_window = Window.partitionBy("store", year("sale_date")).orderBy("day")
    return _select_time_series(sales_df).select(
        "store",
        "sale_date",
        "sales_amount",
        F.count("*").over(four_week_window).alias("weeks_in_4"),
        avg("sales_amount").over(four_week_window).alias("mean_4_weeks"),
        F.sum("sales_amount").over(trailing_year_window).alias("total_52_weeks"),
        F.sum("sales_amount").over(ytd_window).alias("year_to_date"),
    )


def find_outliers(
    sales_df: DataFrame, factor: float = 2.0, min_neighbours: int = 5
) -> DataFrame:
    """Return rows more than ``factor`` times above or below the store's rolling median over four weeks each side."""
    window_amounts = collect_list("sales_amount").over(
        _store_day_window().rangeBetween(-DAYS_IN_4_WEEKS, DAYS_IN_4_WEEKS)
    )
    amounts = col("amounts")
    count = size("amounts")
    median_expr = (
        amounts[shiftright(count - 1, 1)] / 2 + amounts[shiftright(count, 1)] / 2
    )
    window_stats = {
        "neighbour_count": count.cast("bigint"),
        "local_median": median_expr,
    }
    stats_df = (
        _select_time_series(sales_df)
        .withColumn("amounts", sort_array(window_amounts))
        .withColumns(window_stats)
        .drop("amounts", "day")
    )
    amount = col("sales_amount")
    median = col("local_median")
    is_outlier = (amount > median * factor) | (amount < median / factor)
    outliers_df = stats_df.where(
        (col("neighbour_count") >= min_neighbours) & (median > 0) & is_outlier
    )
    return outliers_df.withColumn("median_ratio", amount / median)


def apply_exponential_smoothing(sales_df: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Apply exponential smoothing per store: ``level = alpha * sales + (1 - alpha) * prior_level``.

    The recurrence expands to a cumulative sum of exponentially decayed inputs. The decay factors would underflow on
    a long series, so the sum restarts every few hundred rows and the level is carried from block to block. No
    history is truncated, and all computation stays in the JVM.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie between 0 and 1")
    decay = 1 - alpha
    block_length = int(math.log(_MIN_WEIGHT) / math.log(decay))
    cumulative_window = _store_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    row_index = row_number().over(_store_day_window()) - 1
    indexed_df = _select_time_series(sales_df).withColumns(
        {
            "block": floor(row_index / block_length),
            "step": row_index % block_length + 1,
            "input": col("sales_amount") * when(row_index == 0, 1.0).otherwise(alpha),
        }
    )
    decay_to_block_end = F.pow(lit(decay), block_length - col("step"))
    block_window = Window.partitionBy("store", "block").orderBy("day")
    block_levels_df = indexed_df.withColumn(
        "own_level",
        F.sum(col("input") * decay_to_block_end).over(block_window)
        / decay_to_block_end,
    )

    block_ends = collect_list(
        when(col("step") == block_length, struct("block", "own_level"))
    ).over(cumulative_window)
    prior_block_ends = F.slice(sort_array("block_ends"), 1, col("block").cast("int"))
    carried_level = aggregate(
        prior_block_ends,
        lit(0.0),
        lambda acc, block_end: acc * decay**block_length + block_end["own_level"],
    )
    level = col("own_level") + carried_level * F.pow(lit(decay), col("step"))
    smoothed_df = block_levels_df.withColumn("block_ends", block_ends).withColumn(
        "sales_level", level
    )
    prior_level = lag("sales_level").over(_store_day_window())
    return smoothed_df.select(
        "store",
        "sale_date",
        "sales_amount",
        prior_level.alias("prior_level"),
        "sales_level",
    )
