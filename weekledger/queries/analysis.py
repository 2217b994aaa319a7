"""Sales reports and models on the table's current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekledger.analytics import (
    coverage,
    effects,
    forecast,
    influences,
    sales,
    segments,
    trends,
)
from weekledger.operators.history import get_current_rows
from weekledger.sources.datasets import read_dataset
from weekledger.store_weeks import STORE_WEEKS


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "week_history")


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.filter_valid_sales(
        get_current_rows(_history(spark, data_dir), STORE_WEEKS)
    )


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each store's weekly data and count the deleted weeks in each gap."""
    return coverage.find_week_gaps(_history(spark, data_dir))


def store_lateness_and_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion delay and the size of later revisions per store."""
    return coverage.summarize_lateness_and_revisions(_history(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, month and year, with all subtotals."""
    return sales.rollup_sales(_load_sales(spark, data_dir))


def top_stores_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten stores by sales, with their share of chain-wide sales."""
    return sales.rank_top_stores(_load_sales(spark, data_dir))


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in holiday and non-holiday weeks per store and year."""
    return sales.compare_holiday_sales(_load_sales(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per month, using only store weeks present in both years."""
    return sales.compute_same_store_growth(_load_sales(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of weekly store sales per month."""
    return sales.estimate_monthly_quantiles(_load_sales(spark, data_dir))


def trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling four-week mean, rolling 52-week total and year-to-date total for each store week."""
    return trends.compute_rolling_metrics(_load_sales(spark, data_dir))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks with sales above twice or below half the store's centred rolling median."""
    return trends.find_outliers(_load_sales(spark, data_dir))


def smoothed_sales_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed sales level per store and week."""
    return trends.apply_exponential_smoothing(_load_sales(spark, data_dir))


def sales_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each store's sales with temperature, fuel price, CPI and unemployment."""
    return influences.compute_store_correlations(_load_sales(spark, data_dir))


def sales_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on holiday, weather and economic features across the chain, with store fixed effects."""
    return influences.fit_fixed_effects_regression(_load_sales(spark, data_dir))


def store_and_week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly sales with the values fitted from store effects and chain-wide week effects."""
    return effects.fit_store_and_date_effects(_load_sales(spark, data_dir))


def forecast_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last thirteen weeks with a model trained on the preceding weeks."""
    return forecast.backtest(_load_sales(spark, data_dir))


def seasonal_store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by sales seasonality, independent of store size."""
    return segments.cluster_stores_by_seasonality(_load_sales(spark, data_dir))
