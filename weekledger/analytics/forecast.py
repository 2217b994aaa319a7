"""Weekly store sales forecasting.

Log sales are modelled as the sum of a store level, a chain-wide effect for the week of the year and its holiday
flag, a per-store calendar month effect, and a per-store linear trend. Every term is an aggregate, so training
takes a few group-bys and the model is a set of DataFrames that scales with the number of stores.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    dayofyear,
    exp,
    first,
    floor,
    least,
    lit,
    map_from_arrays,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from weekledger.session import materialize, temp_scratch_dir, store

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 91
# Sales this many times above or below the store's level are treated as data entry errors and excluded when
# fitting the seasonal effects and trend.
_ERROR_FACTOR = 5
# Regularization terms added to the denominators to shrink effects estimated from few rows towards zero.
_WEEK_SHRINKAGE = 1.0
_TREND_SHRINKAGE = 1.0


def _with_calendar_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "week": least(floor((dayofyear("sale_date") - 1) / 7), lit(51)),
            "holiday": col("holiday_flag").eqNullSafe(1),
            "month": F.month("sale_date"),
            "time": unix_date("sale_date") / 365.25,
        }
    )


@dataclass(frozen=True)
class SalesModel:
    """A fitted model with at most 104 rows in ``week_effects`` and one row per store in ``store_terms``."""

    week_effects: DataFrame
    store_terms: DataFrame

    def predict(self, weeks_df: DataFrame) -> DataFrame:
        """Add ``baseline_sales`` (the store's mean) and ``predicted_sales``, dropping stores not seen in training.

        Only ``store``, ``sale_date`` and ``holiday_flag`` are used. The trend is extrapolated at most a year beyond
        the store's last training week. Predictions are rounded to cents to mask differences caused by
        floating-point summation order.
        """
        known_stores_df = _with_calendar_features(weeks_df).join(
            self.store_terms, "store"
        )
        features_df = known_stores_df.join(
            self.week_effects, ["week", "holiday"], "left"
        )
        deviation = (
            coalesce("week_effect", lit(0.0))
            + coalesce(
                try_element_at("month_effects", col("month")),
                "mean_month_effect",
                lit(0.0),
            )
            + col("trend") * least("time", col("last_time") + 1)
        )
        predicted_sales = F.round(exp(col("level") + deviation), 2)
        return features_df.select(
            *weeks_df.columns,
            "baseline_sales",
            predicted_sales.alias("predicted_sales"),
        )


def fit_sales_model(train_df: DataFrame) -> SalesModel:
    """Fit the model to rows with positive sales."""
    log_sales = F.log("sales_amount")
    features_df = _with_calendar_features(train_df).withColumn(
        "level", avg(log_sales).over(Window.partitionBy("store"))
    )
    deviation = log_sales - col("level")
    deviations_df = features_df.withColumn(
        "deviation", when(F.abs(deviation) < math.log(_ERROR_FACTOR), deviation)
    )
    week_effects_df = deviations_df.groupBy("week", "holiday").agg(
        (F.sum("deviation") / (count("deviation") + _WEEK_SHRINKAGE)).alias(
            "week_effect"
        )
    )

    residual = col("deviation") - col("week_effect")
    time = col("time")
    store_months_df = (
        deviations_df.join(broadcast(week_effects_df), ["week", "holiday"])
        .groupBy("store", "month")
        .agg(
            first("level").alias("level"),
            count("*").alias("row_count"),
            F.sum("sales_amount").alias("sales_total"),
            F.max(time).alias("last_time"),
            regr_avgx(residual, time).alias("mean_time"),
            regr_avgy(residual, time).alias("mean_residual"),
            regr_sxx(residual, time).alias("time_variation"),
            regr_sxy(residual, time).alias("joint_variation"),
        )
    )

    # Estimate the trend year over year within each calendar month so that seasonality cannot bias it.
    trend = coalesce(
        F.sum("joint_variation") / (F.sum("time_variation") + _TREND_SHRINKAGE),
        lit(0.0),
    )
    monthly_stats = collect_list(struct("month", "mean_time", "mean_residual"))
    store_stats_df = store_months_df.groupBy("store").agg(
        first("level").alias("level"),
        (F.sum("sales_total") / F.sum("row_count")).alias("baseline_sales"),
        F.max("last_time").alias("last_time"),
        trend.alias("trend"),
        (avg("mean_residual") - trend * avg("mean_time")).alias("mean_month_effect"),
        monthly_stats.alias("months"),
    )
    month_effects = transform(
        "months",
        lambda month: month["mean_residual"] - col("trend") * month["mean_time"],
    )
    store_terms_df = store_stats_df.withColumn(
        "month_effects", map_from_arrays("months.month", month_effects)
    ).drop("months")
    return SalesModel(broadcast(week_effects_df), store_terms_df)


def compute_forecast_errors(
    predictions_df: DataFrame,
) -> tuple[float | None, float | None]:
    """Return the mean absolute errors of the model and the baseline, normalized by each store's mean sales."""
    error_exprs = [
        avg(F.abs(col(col_name) - col("sales_amount")) / col("baseline_sales"))
        for col_name in ("predicted_sales", "baseline_sales")
    ]
    return tuple(predictions_df.agg(*error_exprs).first())


def backtest(sales_df: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Train on all but the last ``holdout_days``, predict the holdout, and log the model and baseline errors."""
    positive_sales_df = sales_df.where("sales_amount > 0").select(
        "store", "sale_date", "sales_amount", "holiday_flag"
    )
    with temp_scratch_dir(sales_df.sparkSession, "backtest") as scratch_dir:
        staged_df = store(positive_sales_df, f"{scratch_dir}/sales")
        last_day = staged_df.agg(F.max(unix_date("sale_date"))).first()[0] or 0
        is_holdout = col("sale_date") > date_from_unix_date(
            lit(last_day - holdout_days)
        )
        model = fit_sales_model(staged_df.where(~is_holdout))
        predictions_df = materialize(
            model.predict(staged_df.where(is_holdout)).drop("holiday_flag"), "forecast"
        )
    log.info(
        "mean test error: model %s, baseline %s",
        *compute_forecast_errors(predictions_df),
    )
    return predictions_df
