"""Validate fitted models against dense least squares, reference implementations and holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, floor, lit, make_date, pmod, when, xxhash64

from tests.compare import assert_same_rows, run_sql
from tests.weeks import JANUARY, history, make_weeks_df
from weekledger import STORE_WEEKS
from weekledger.analytics import effects, forecast, influences, segments, trends
from weekledger.operators.timeline import compute_totals_by_commit
from weekledger.queries import analysis
from weekledger.queries.analysis_sql import USABLE_SALES


def load_positive_sales(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"{USABLE_SALES} WHERE sales_amount > 0 ORDER BY store, sale_date", data_dir
    ).to_pandas()


def nth_friday(n: int) -> str:
    return str(date(2021, 1, 1) + timedelta(weeks=n))


def fit_least_squares(
    design: pd.DataFrame, target: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    matrix = design.to_numpy(dtype=float)
    coefficients = np.linalg.lstsq(matrix, target.to_numpy())[0]
    return coefficients, matrix @ coefficients


def assert_effects_are_least_squares(fitted_pdf: pd.DataFrame) -> None:
    design = pd.get_dummies(fitted_pdf[["store", "sale_date"]].astype(str))
    expected = np.exp(fit_least_squares(design, np.log(fitted_pdf.sales_amount))[1])
    np.testing.assert_allclose(fitted_pdf.expected_sales, expected, rtol=1e-8)
    np.testing.assert_allclose(
        fitted_pdf.performance_ratio, fitted_pdf.sales_amount / expected, rtol=1e-8
    )


def test_store_and_week_effects_match_dense_least_squares(spark, data_dir):
    fitted_pdf = (
        analysis.store_and_week_effects(spark, data_dir)
        .orderBy("store", "sale_date")
        .toArrow()
        .to_pandas()
    )
    assert list(fitted_pdf.sales_amount) == list(
        load_positive_sales(data_dir).sales_amount
    )
    assert_effects_are_least_squares(fitted_pdf)


def test_fits_effects_for_stores_with_little_or_no_date_overlap(spark):
    rng = np.random.default_rng(1)
    overlapping_rows = [
        (store, nth_friday(2 * store + n), rng.uniform(1, 1e6))
        for store in range(30)
        for n in range(4)
    ]
    sales_df = make_weeks_df(
        spark, *overlapping_rows, (100, nth_friday(900), 5.0), (101, nth_friday(1), 7.0)
    )
    assert_effects_are_least_squares(
        effects.fit_store_and_date_effects(sales_df).toArrow().to_pandas()
    )


def test_regression_matches_dense_least_squares(spark, data_dir):
    sales_pdf = load_positive_sales(data_dir)
    sales_pdf = sales_pdf[
        sales_pdf.holiday_flag.isin([0, 1])
        & np.isfinite(sales_pdf[list(influences.COVARIATES)]).all(axis=1)
    ]
    design = pd.concat(
        [sales_pdf[list(influences.REGRESSORS)], pd.get_dummies(sales_pdf.store)],
        axis=1,
    )
    slopes, fitted = fit_least_squares(design, np.log(sales_pdf.sales_amount))
    rmse = np.sqrt(np.mean((np.log(sales_pdf.sales_amount) - fitted) ** 2))

    result = {
        row[0]: row[1:]
        for row in analysis.sales_driver_regression(spark, data_dir).collect()
    }
    for regressor, slope in zip(influences.REGRESSORS, slopes):
        assert result[regressor] == pytest.approx(
            (slope, len(sales_pdf), rmse), rel=1e-7
        )


@pytest.mark.parametrize("cpi", ["store * 0.1", "2 * temperature - fuel_price + store"])
def test_regression_returns_null_slopes_for_collinear_regressors(
    spark, sample_dir, cpi
):
    sales_df = spark.createDataFrame(run_sql(USABLE_SALES, sample_dir)).withColumn(
        "cpi", expr(cpi).cast("double")
    )
    assert {
        (row.slope, row.rmse)
        for row in influences.fit_fixed_effects_regression(sales_df).collect()
    } == {(None, None)}


def test_forecast_outperforms_store_mean_baseline(spark, larger_sample_dir):
    sales_pdf = load_positive_sales(larger_sample_dir)
    is_holdout = sales_pdf.sale_date > sales_pdf.sale_date.max() - timedelta(days=91)
    store_means = sales_pdf[~is_holdout].groupby("store").sales_amount.mean()
    expected_pdf = sales_pdf[is_holdout & sales_pdf.store.isin(store_means.index)]

    forecast_df = analysis.forecast_weekly_sales(spark, larger_sample_dir)
    forecast_pdf = forecast_df.orderBy("store", "sale_date").toArrow().to_pandas()
    assert list(forecast_pdf.sales_amount) == list(expected_pdf.sales_amount)
    np.testing.assert_allclose(
        forecast_pdf.baseline_sales, store_means[forecast_pdf.store]
    )
    model_error, baseline_error = (
        (
            abs(forecast_pdf[column] - forecast_pdf.sales_amount)
            / forecast_pdf.baseline_sales
        ).mean(skipna=False)
        for column in ("predicted_sales", "baseline_sales")
    )
    assert model_error <= 0.8 * baseline_error
    assert forecast.compute_forecast_errors(forecast_df) == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecasts_are_independent_of_holdout_sales_and_partitioning(spark, data_dir):
    sales_df = spark.createDataFrame(run_sql(USABLE_SALES, data_dir))
    is_holdout = col("sale_date") > load_positive_sales(
        data_dir
    ).sale_date.max() - timedelta(days=91)
    perturbed_df = sales_df.withColumn(
        "sales_amount", col("sales_amount") * when(is_holdout, 50).otherwise(1)
    )
    first_df, second_df = (
        forecast.backtest(df).drop("sales_amount")
        for df in (sales_df, perturbed_df.repartition(5))
    )
    assert_same_rows(first_df, second_df)
    assert (
        first_df.count()
        == first_df.where(col("predicted_sales").between(0, 1e300)).count()
        > 0
    )


def assert_segments_converged(stores_pdf: pd.DataFrame) -> float:
    """Check centroid distances and assignments, and return the ratio of within-cluster to total sum of squares."""
    profiles = np.stack(stores_pdf.profile)
    assert set(stores_pdf.segment) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[stores_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        stores_pdf.distance,
        distances[np.arange(len(stores_pdf)), stores_pdf.segment],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == stores_pdf.segment).mean() >= 0.99
    return (stores_pdf.distance**2).sum() / (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segments_explain_most_seasonal_variance(spark, larger_sample_dir):
    sales_pdf = load_positive_sales(larger_sample_dir)
    monthly_means = sales_pdf.pivot_table(
        "sales_amount", "store", pd.to_datetime(sales_pdf.sale_date).dt.month
    ).dropna()
    stores_pdf = (
        analysis.seasonal_store_segments(spark, larger_sample_dir)
        .orderBy("store")
        .toArrow()
        .to_pandas()
    )
    assert list(stores_pdf.store) == list(monthly_means.index)
    np.testing.assert_allclose(
        np.stack(stores_pdf.profile),
        monthly_means.div(monthly_means.mean(axis=1), axis=0),
    )
    assert assert_segments_converged(stores_pdf) <= 0.5


def test_clustering_isolates_rare_outlier_stores_deterministically(spark):
    store = floor(col("id") / 12)
    month = (col("id") % 12 + 1).cast("int")
    amount = (
        1000
        + pmod(xxhash64("id"), lit(10))
        + when((store == month) & (store <= 3), 50_000).otherwise(0)
    )
    sale_date = make_date(lit(2024), month, lit(1))
    sales_df = (
        spark.range(60_000)
        .select(store, sale_date, amount.cast("double"))
        .toDF("store", "sale_date", "sales_amount")
    )
    result_df = segments.cluster_stores_by_seasonality(sales_df)
    assert assert_segments_converged(result_df.toArrow().to_pandas()) < 0.05
    assert_same_rows(
        segments.cluster_stores_by_seasonality(sales_df.repartition(3)), result_df
    )


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_stores_with_same_seasonal_profile_share_segment_regardless_of_scale(
    spark, shapes
):
    rows = [
        (
            10 * shape + scale,
            f"2024-{month:02d}-01",
            scale * (0.7 if month == shape + 1 else 0.1),
        )
        for shape in range(shapes)
        for scale in (1, 3, 7)
        for month in range(1, 13)
    ]
    stores = segments.cluster_stores_by_seasonality(
        make_weeks_df(spark, *rows)
    ).collect()
    assert {row.segment for row in stores} == set(range(shapes))
    assert len({(row.store // 10, row.segment) for row in stores}) == shapes
    assert max(row.distance for row in stores) < 1e-12


def test_segments_exclude_stores_without_full_year(spark, awkward_dir):
    assert analysis.seasonal_store_segments(spark, awkward_dir).isEmpty()


@pytest.mark.parametrize("weight", [0.3, 0.99])
def test_exponential_smoothing_matches_reference_loop_on_long_series(spark, weight):
    amounts = [1e200, *np.random.default_rng(2).uniform(1, 1000, 3000).tolist()]
    levels = amounts[:1]
    for amount in amounts[1:]:
        levels.append(weight * amount + (1 - weight) * levels[-1])
    sales_df = make_weeks_df(
        spark, *((1, nth_friday(week), amount) for week, amount in enumerate(amounts))
    )
    smoothed = (
        trends.apply_exponential_smoothing(sales_df, weight)
        .orderBy("sale_date")
        .collect()
    )
    np.testing.assert_allclose([row.sales_level for row in smoothed], levels, rtol=1e-9)


def test_totals_retain_precision_after_extreme_amount_is_corrected(spark):
    history_df = history(
        spark,
        (1, "U", 1, JANUARY, 0.25),
        (2, "U", 2, JANUARY, 1e300),
        (3, "U", 2, JANUARY, 0.5),
    )
    totals = (
        compute_totals_by_commit(history_df, STORE_WEEKS, "sales_amount")
        .orderBy("revision_no")
        .collect()
    )
    assert [row.total for row in totals] == [0.25, 1e300, 0.75]
