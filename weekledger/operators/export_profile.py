"""Profile monthly files before loading: late-arriving rows, duplicates, cardinality and skew.

All functions take typed rows with a ``file_name`` column. Each starts with a map-side partial aggregation, so a
store with many rows for a few keys costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    posexplode_outer,
    size,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
    year,
)

from weekledger.functions.casts import lenient_date
from weekledger.functions.values import finite_or_null, to_year_month
from weekledger.store_weeks import MEASURES, file_month

# An HLL sketch with 2**14 registers has a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# Tracking this many stores keeps each count's error below _COUNT_ERROR_BOUND, as a fraction of all rows.
_MAX_TRACKED_STORES = 6000
_COUNT_ERROR_BOUND = 0.0005
# Number of per-task sketches combined in each intermediate merge, ahead of the final merge.
_TASKS_PER_MERGE = 512


def compute_lateness_by_file(df: DataFrame) -> DataFrame:
    """Compute, per file and month partition, how late the rows are and how many keys appear only in that file."""
    file_key_counts = df.groupBy("store", "sale_date", "file_name").count()
    file_count = count("*").over(Window.partitionBy("store", "sale_date"))
    monthly_counts = (
        file_key_counts.withColumn("only_here", file_count == 1)
        .groupBy("file_name", trunc("sale_date", "month").alias("month_start"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("key_count"),
            count_if("only_here").alias("only_here_count"),
        )
    )
    file_date = lenient_date(file_month(col("file_name")))
    month_start = col("month_start")
    months_late = (
        (year(file_date) - year(month_start)) * 12
        + month(file_date)
        - month(month_start)
    )
    return monthly_counts.select(
        "file_name",
        to_year_month(month_start).alias("sale_month"),
        months_late.alias("months_late"),
        "row_count",
        "key_count",
        "only_here_count",
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate keys with their row, version and file counts and their range of sales amounts.

    The input is scanned once and grouped into distinct versions, each with its set of files. The version and file
    counts are both derived from that aggregation.
    """
    key_cols = ["store", "sale_date"]
    sales = finite_or_null(col("sales_amount"))
    is_first = col("position") == 0
    versions = df.groupBy(*key_cols, *MEASURES).agg(
        count("*").alias("copies"), collect_set("file_name").alias("files")
    )
    key_stats = (
        versions.select("*", posexplode_outer("files").alias("position", "file_name"))
        .groupBy(*key_cols)
        .agg(
            F.sum(when(is_first, col("copies"))).alias("row_count"),
            count_if(is_first).alias("version_count"),
            size(collect_set("file_name")).cast("bigint").alias("file_count"),
            F.min(sales).alias("min_sales"),
            F.max(sales).alias("max_sales"),
        )
    )
    return key_stats.where("row_count > 1")


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Estimate distinct stores and keys per file and overall. The overall row merges the per-file HLL sketches."""
    sketches = df.groupBy("file_name").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("store", _HLL_LG_CONFIG_K).alias("stores"),
        hll_sketch_agg(xxhash64("store", "sale_date"), _HLL_LG_CONFIG_K).alias("keys"),
    )
    overall = sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("stores").alias("stores"),
        hll_union_agg("keys").alias("keys"),
        lit("all").alias("scope"),
    )
    return (
        sketches.withColumn("scope", lit("file"))
        .unionByName(overall, allowMissingColumns=True)
        .select(
            "scope",
            "file_name",
            "row_count",
            hll_sketch_estimate("stores").alias("store_estimate"),
            hll_sketch_estimate("keys").alias("key_estimate"),
        )
    )


def find_frequent_stores(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find stores with at least ``min_share`` of the rows that have a store, using a mergeable frequent-items sketch.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but stores just below
    ``min_share`` may be included.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("the share must lie between 0.002 and 1")
    threshold = min_share - _COUNT_ERROR_BOUND
    stores = df.select(
        "store", floor(spark_partition_id() / _TASKS_PER_MERGE).alias("task_group")
    )
    sketches = stores.groupBy("task_group").agg(
        expr(
            f"approx_top_k_accumulate(store, {_MAX_TRACKED_STORES}) FILTER (WHERE store IS NOT NULL)"
        ).alias("sketch"),
        count("store").alias("row_count"),
    )
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_STORES})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    top_k = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))", "total_rows"
    )
    return top_k.where(col("count") >= threshold * col("total_rows")).toDF(
        "store", "row_estimate", "total_rows"
    )
