"""End-to-end pipeline from monthly CSV files and change batches to a table that can be queried in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekledger.plans.changes import run_changes
from weekledger.plans.ingest import run_ingest
from weekledger.plans.locations import Locations

_MONTHLY_CONTROL_TOTALS_SQL = """
    SELECT reading, sale_month, count(*) AS row_count, count(DISTINCT store) AS store_count,
           sum(sales_amount) FILTER (WHERE abs(sales_amount) < double('inf')) AS sales_total
    FROM (
        SELECT 'as_of_load' AS reading, * FROM {name}_as_of('{loaded}')
        UNION ALL SELECT 'as_of_upsert', * FROM {name}_as_of('{upserted}')
        UNION ALL SELECT 'current', * FROM {name}
        UNION ALL SELECT 'since_load', * FROM {name}_since('{loaded}')
    )
    GROUP BY reading, sale_month"""


def run_full_pipeline(
    spark: SparkSession,
    locations: Locations,
    upserts: DataFrame,
    deletes: DataFrame,
    run_id: str,
    multiline: bool = False,
) -> DataFrame:
    """Convert, load, upsert and delete in three commits, and return control totals showing each step's effect.

    Totals are computed per month for four views of the final table: as of the load, as of the upsert, the current
    rows, and the current rows written since the load.
    """
    load_time = run_ingest(spark, locations, run_id, multiline=multiline)
    commits = run_changes(
        locations.table, upserts, deletes, locations.quarantine, run_id
    )
    return spark.sql(
        _MONTHLY_CONTROL_TOTALS_SQL.format(
            name=locations.catalog_name, loaded=load_time, upserted=commits.upsert
        )
    )
