"""Test that clustered layouts preserve all rows and produce files with narrow min/max ranges."""

from itertools import pairwise

import pyarrow.parquet as pq

from tests.compare import assert_matches_sql
from tests.weeks import history, collect_sales
from weekledger import STORE_WEEKS
from weekledger.queries import upkeep
from weekledger.queries.reads_sql import CURRENT_ROWS
from weekledger.sources.datasets import read_dataset
from weekledger.table.layout import write_sorted_by_key, write_tiled


def test_both_layouts_keep_exactly_the_current_rows(spark, data_dir):
    for query in (upkeep.cluster_by_key, upkeep.cluster_by_several_columns):
        assert_matches_sql(
            query(spark, data_dir).drop("file_no"), CURRENT_ROWS, data_dir
        )


def test_partition_files_are_sorted_bounded_and_disjoint(spark, awkward_dir, tmp_path):
    history_df = read_dataset(spark, awkward_dir, "week_history")
    write_sorted_by_key(history_df, STORE_WEEKS, str(tmp_path / "new"), rows_per_file=5)
    partition_dirs = list((tmp_path / "new").glob("sale_month=*"))
    assert len(list(tmp_path.rglob("*.parquet"))) > len(partition_dirs)
    for partition_dir in partition_dirs:
        tables = (
            pq.ParquetFile(path).read(["store", "sale_date"])
            for path in partition_dir.glob("*.parquet")
        )
        keys_per_file = sorted(
            [tuple(row.values()) for row in table.to_pylist()] for table in tables
        )
        assert all(keys == sorted(keys) and len(keys) <= 5 for keys in keys_per_file)
        assert all(
            prev_keys[-1] < next_keys[0]
            for prev_keys, next_keys in pairwise(keys_per_file)
        )


def test_write_tiled_handles_ancient_dates_and_all_null_column(spark, tmp_path):
    history_df = history(spark, (1, "U", 1, "0025-01-03", 10))
    location = str(tmp_path / "new")
    write_tiled(
        history_df,
        STORE_WEEKS,
        ["sale_date", "cpi", "store"],
        location,
        rows_per_file=5,
    )
    assert collect_sales(spark.read.parquet(location)) == [(1, "0025-01-03", 10)]


def test_selective_filter_on_any_clustering_column_skips_most_files(
    spark, larger_sample_dir
):
    clustered_pdf = (
        upkeep.cluster_by_several_columns(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
    )
    for column in ("store", "sale_date", "sales_amount"):
        values = sorted(clustered_pdf[column].dropna())
        file_stats = clustered_pdf.groupby("file_no")[column].agg(["min", "max"])
        quantiles = values[:: len(values) // 200]
        for low, high in zip(quantiles, quantiles[10:]):
            assert (
                (file_stats["min"] <= high) & (file_stats["max"] >= low)
            ).mean() < 0.5
