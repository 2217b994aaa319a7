"""Two-way fixed effects model of log sales, with store and date effects fitted jointly by least squares.

Given the date effects, a store's optimal effect is its mean residual. Substituting that leaves a linear system in
the date effects alone, with one unknown per date regardless of the number of stores. It is solved by the conjugate
gradient method: each iteration makes one pass over the per-store date arrays and collects one value per date.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    explode,
    inline,
    lit,
    log,
    pmod,
    size,
    struct,
    unix_date,
)

from weekledger.functions.vectors import vector_literal
from weekledger.session import materialize

# The fit has converged when every date's mean residual, on the log scale, is within this tolerance of zero.
TOLERANCE = 1e-11


class _DateIndex:
    """Index of distinct dates, as epoch days, for constant-time lookup of per-date values in Spark expressions."""

    def __init__(self, days: np.ndarray) -> None:
        self.days = days
        self._slots = len(days) + 1
        while len(np.unique(days % self._slots)) < len(days):
            self._slots = 2 * self._slots + 1

    def lookup(self, values: np.ndarray) -> Callable[[Column], Column]:
        hash_table = np.zeros(self._slots)
        hash_table[self.days % self._slots] = values
        table_literal = vector_literal(hash_table)
        return lambda day: table_literal[pmod(day, lit(self._slots))]

    def mean_over_store(self, values: np.ndarray) -> Column:
        get_value = self.lookup(values)
        return aggregate(
            "days", lit(0.0), lambda acc, day: acc + get_value(day)
        ) / size("days")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve a consistent, positive semi-definite system, preconditioned by the row counts ``weights``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / weights
    for _ in range(10 * len(rhs) + 1):
        if np.abs(residual / weights).max(initial=0.0) < TOLERANCE:
            return solution
        weighted_norm_sq = residual @ (residual / weights)
        matvec_product = matvec(direction)
        step_size = weighted_norm_sq / (direction @ matvec_product)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_product
        direction = (
            residual / weights
            + (residual @ (residual / weights)) / weighted_norm_sq * direction
        )
    raise ArithmeticError("the store and date effects did not converge")


def fit_store_and_date_effects(sales_df: DataFrame) -> DataFrame:
    """Fit both effects and return each row with positive sales, its expected sales and actual-to-expected ratio."""
    weekly_sales = collect_list(
        struct(unix_date("sale_date").alias("day"), "sales_amount")
    )
    per_store_df = (
        sales_df.where("sales_amount > 0")
        .groupBy("store")
        .agg(
            weekly_sales["day"].alias("days"),
            weekly_sales["sales_amount"].alias("amounts"),
            avg(log("sales_amount")).alias("mean_log_sales"),
        )
    )
    store_series_df = materialize(per_store_df, "store_series")

    def explode_store_series(**store_columns: Column) -> DataFrame:
        week_columns = inline(arrays_zip("days", "amounts")).alias(
            "day", "sales_amount"
        )
        return store_series_df.withColumns(store_columns).select(
            "store", *store_columns, week_columns
        )

    deviations_df = (
        explode_store_series(level=col("mean_log_sales"))
        .groupBy("day")
        .agg(count("*"), F.sum(log("sales_amount") - col("level")))
    )
    days, row_counts, rhs = (
        np.array(sorted(deviations_df.collect()), dtype=float).reshape(-1, 3).T
    )
    date_index = _DateIndex(days.astype(int))

    def matvec(effects: np.ndarray) -> np.ndarray:
        store_means_df = store_series_df.select(
            "days", date_index.mean_over_store(effects).alias("mean")
        )
        mean_sums_by_day = dict(
            store_means_df.select(explode("days").alias("day"), "mean")
            .groupBy("day")
            .sum("mean")
            .collect()
        )
        return row_counts * effects - np.array(
            [mean_sums_by_day[day] for day in date_index.days]
        )

    date_effects = _solve_conjugate_gradient(matvec, rhs, row_counts)
    fitted_df = explode_store_series(
        store_effect=col("mean_log_sales") - date_index.mean_over_store(date_effects)
    )
    expected_sales = exp(
        col("store_effect") + date_index.lookup(date_effects)(col("day"))
    )
    return fitted_df.select(
        "store",
        date_from_unix_date("day").alias("sale_date"),
        "sales_amount",
        expected_sales.alias("expected_sales"),
        (col("sales_amount") / expected_sales).alias("performance_ratio"),
    )
