"""Test approximate queries against exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, count_if, lit, when

from tests.compare import run_sql
from tests.weeks import make_instant
from weekledger import STORE_WEEKS
from weekledger.operators.export_profile import find_frequent_stores
from weekledger.operators.key_filter import build_key_filters, probe_key_filters
from weekledger.queries import analysis, ingest, pending
from weekledger.queries.analysis_sql import USABLE_SALES
from weekledger.queries.common_sql import BASE_CTE, KEY


def run_reference_query(statement: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"{BASE_CTE} {statement}", data_dir).to_pylist()
    ]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    count_exprs = "count(*) AS rows, count(DISTINCT store) AS stores, count(DISTINCT (store, sale_date)) AS keys"
    exact_counts = run_reference_query(
        f"SELECT file_name, {count_exprs} FROM keyed_exports GROUP BY ROLLUP (file_name)",
        data_dir,
    )
    estimates = {
        row.file_name: row
        for row in ingest.approx_export_cardinality(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for file_name, row_count, store_count, key_count in exact_counts:
        estimate = estimates[file_name]
        assert (estimate.scope, estimate.row_count) == (
            "all" if file_name is None else "file",
            row_count,
        )
        assert abs(estimate.store_estimate - store_count) <= max(2, 0.05 * store_count)
        assert abs(estimate.key_estimate - key_count) <= max(2, 0.05 * key_count)


def test_finds_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    exact_counts = dict(
        run_reference_query(
            "SELECT store, count(*) FROM typed_exports WHERE store IS NOT NULL GROUP BY store",
            data_dir,
        )
    )
    total = sum(exact_counts.values())
    results = ingest.approx_heavy_senders(spark, data_dir).collect()
    assert {
        store for store, count in exact_counts.items() if count >= 0.01 * total
    } <= {row.store for row in results}
    for store, estimate, total_rows in results:
        assert total_rows == total
        assert exact_counts[store] >= 0.005 * total
        assert abs(estimate - exact_counts[store]) <= 0.002 * total + 1


def test_finds_heavy_hitters_when_cardinality_exceeds_tracking_capacity(spark):
    bucket = col("id") % 1000
    store = (
        when(bucket < 333, -1)
        .when(bucket < 343, -2)
        .when(bucket < 347, -3)
        .otherwise(col("id"))
    )
    result_df = find_frequent_stores(
        spark.range(1_000_000, numPartitions=20).select(
            store.cast("int").alias("store")
        )
    )
    estimates = {row.store: row.row_estimate for row in result_df.collect()}
    assert estimates.keys() == {-1, -2}
    assert abs(estimates[-1] - 333_000) <= 2000
    assert abs(estimates[-2] - 10_000) <= 2000


def test_key_filters_have_no_false_negatives(spark, data_dir):
    stored_keys = set(run_reference_query(f"SELECT {KEY} FROM current_rows", data_dir))
    results = pending.approx_key_membership(spark, data_dir).collect()
    probed_keys = sorted(row[:3] for row in results)
    assert probed_keys == sorted(
        run_reference_query(f"SELECT {KEY} FROM upsert_winners", data_dir)
    )

    positive_keys = {row[:3] for row in results if row.maybe_stored}
    assert all(row.maybe_stored is not None for row in results)
    assert stored_keys.intersection(probed_keys) <= positive_keys
    assert {key[0] for key in positive_keys} <= {key[0] for key in stored_keys}
    assert (
        len(positive_keys - stored_keys)
        <= 0.02 * len(set(probed_keys) - stored_keys) + 3
    )


def test_key_filters_are_small_with_low_false_positive_rate(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id AS store", "DATE '2025-01-03' AS sale_date", "202501 AS sale_month"
    )
    history_df = keys_df.where("store < 100000").withColumns(
        {"commit_time": lit(make_instant(1)), "op": lit("U")}
    )
    filters_df = build_key_filters(history_df, STORE_WEEKS)
    result_df = probe_key_filters(keys_df, filters_df, STORE_WEEKS)
    positives = dict(
        result_df.groupBy(col("store") < 100_000)
        .agg(count_if("maybe_stored"))
        .collect()
    )
    assert filters_df.count() <= 25_000
    assert positives[True] == 100_000
    assert positives[False] < 1000


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = (
        run_sql(USABLE_SALES, data_dir)
        .to_pandas()
        .groupby("sale_month")
        .sales_amount.apply(sorted)
    )
    rows = sorted(analysis.approx_sales_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (month, p) for month in amounts.index for p in (5, 25, 50, 75, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row.sale_month, row.sales_amount))
    for month, percentile, count, amount in rows:
        assert count == len(amounts[month])
        assert amount in amounts[month]
        assert (
            bisect_left(amounts[month], amount)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(amounts[month], amount)
            >= (percentile / 100 - 0.005) * count - 1
        )
