"""Correlation and regression analysis of sales against holidays, weather and economic indicators."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from weekledger.functions.values import finite_or_null, is_finite

COVARIATES = ("temperature", "fuel_price", "cpi", "unemployment")
REGRESSORS = ("holiday_flag", *COVARIATES)

# Variance below these fractions of a column's magnitude, or of the other columns' variance, is floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-11


def _safe_correlation(covariate: str) -> Column:
    """Compute the correlation with sales by guarded division, as ``corr`` fails on a constant series in ANSI mode."""
    x = finite_or_null(col(covariate))
    y = when(x.isNotNull(), col("sales_amount"))
    is_defined = (count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    correlation = when(is_defined, finite_or_null(pearson))
    return struct(
        lit(covariate).alias("driver"),
        count(x).alias("pair_count"),
        correlation.alias("correlation"),
    )


def compute_store_correlations(sales_df: DataFrame) -> DataFrame:
    """Return each covariate's Pearson correlation with sales per store, using rows where the covariate is finite."""
    per_store_df = sales_df.groupBy("store").agg(
        array(*[_safe_correlation(covariate) for covariate in COVARIATES]).alias(
            "results"
        )
    )
    return per_store_df.select("store", inline("results"))


def _compute_within_store_cross_products(
    df: DataFrame, columns: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, the cross-product matrix of the store-demeaned columns, and the raw sums of squares."""
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    per_store_df = df.groupBy("store").agg(
        count("*").alias("rows"),
        *[
            (covar_pop(columns[i], columns[j]) * count("*")).alias(f"product_{i}_{j}")
            for i, j in index_pairs
        ],
        *[
            F.sum(col(col_name) * col(col_name)).alias(f"square_{col_name}")
            for col_name in columns
        ],
    )
    sums = per_store_df.agg(
        *[coalesce(F.sum(col_name), lit(0)) for col_name in per_store_df.columns[1:]]
    ).first()
    cross_products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, sums[1:]):
        cross_products[i, j] = cross_products[j, i] = value
    return sums[0], cross_products, np.array(sums[-len(columns) :], dtype=float)


def _solve_normal_equations(
    cross_products: np.ndarray, sums_of_squares: np.ndarray
) -> np.ndarray | None:
    """Return the least-squares slopes of the last column regressed on the others, or None if they are not unique."""
    gram = cross_products[:-1, :-1]
    centered_squares = np.diag(cross_products)[:-1]
    if (
        not np.isfinite(cross_products).all()
        or (centered_squares <= _ZERO_VARIANCE_TOLERANCE * sums_of_squares[:-1]).any()
    ):
        return None
    scale = np.sqrt(centered_squares)
    correlations = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] <= _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, cross_products[:-1, -1] / scale) / scale


def fit_fixed_effects_regression(sales_df: DataFrame) -> DataFrame:
    """Fit log sales with one intercept per store and shared slopes; return one row for each slope.

    Demeaning within each store eliminates the intercepts exactly. A single pass then yields a 6x6 matrix, which is
    all that is collected to the driver, regardless of the number of stores.
    """
    valid_df = sales_df.where(
        (col("sales_amount") > 0) & col("holiday_flag").isin(0, 1)
    )
    for covariate in COVARIATES:
        valid_df = valid_df.where(is_finite(col(covariate)))
    row_count, cross_products, sums_of_squares = _compute_within_store_cross_products(
        valid_df.withColumn("log_sales", log("sales_amount")),
        [*REGRESSORS, "log_sales"],
    )

    slopes, rmse = [None] * len(REGRESSORS), None
    if (
        solution := _solve_normal_equations(cross_products, sums_of_squares)
    ) is not None:
        slopes = solution.tolist()
        rmse = math.sqrt(
            max(cross_products[-1, -1] - solution @ cross_products[:-1, -1], 0.0)
            / row_count
        )
    slope_structs = [
        struct(lit(regressor).alias("driver"), lit(slope).cast("double").alias("slope"))
        for regressor, slope in zip(REGRESSORS, slopes)
    ]
    return sales_df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*slope_structs)),
        lit(row_count).cast("bigint").alias("row_count"),
        lit(rmse).cast("double").alias("rmse"),
    )
