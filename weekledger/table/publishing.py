"""Publish rows as a standard partitioned catalog table, for engines that read only plain Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from weekledger.operators.history import is_upsert, get_latest_versions_sorted
from weekledger.session import generate_unique_name
from weekledger.sources.storage import Folder
from weekledger.spec import OP, TableSpec
from weekledger.table.catalog import (
    validate_table_name,
    create_external_table,
    get_registered_partitions,
    sql_text,
    get_table_location,
)


def publish_current_rows(
    history: DataFrame,
    spec: TableSpec,
    name: str,
    location: str,
    **derived_columns: Column,
) -> None:
    """Publish the current rows of ``history`` and any derived columns to catalog table ``name``, creating it if needed.

    Each snapshot is fully written to its own folder under ``location`` before any partition location is updated,
    so readers never see a partially written partition and running queries can still read their files.
    """
    spark = history.sparkSession
    folder = Folder(spark, location)
    if (
        spark.catalog.tableExists(validate_table_name(name))
        and get_table_location(spark, name) != folder.uri
    ):
        raise ValueError(f"the name {name} belongs to another table")

    snapshot_dir = generate_unique_name("edition")
    current_df = (
        get_latest_versions_sorted(history, spec)
        .where(is_upsert())
        .drop(OP)
        .withColumns(derived_columns)
    )
    current_df.write.partitionBy(spec.partition).parquet(f"{folder.uri}/{snapshot_dir}")
    locations = {
        path.partition("=")[2]: sql_text(f"{folder.uri}/{path}")
        for path in folder.find(f"{snapshot_dir}/*=*")
    }

    create_external_table(spark, name, current_df.schema, [spec.partition], folder.uri)
    registered = {value for (value,) in get_registered_partitions(spark, name)}

    def partition_sql(value: str) -> str:
        return f"PARTITION (`{spec.partition}` = '{value}')"

    if to_add := [
        f"{partition_sql(value)} LOCATION {locations[value]}"
        for value in sorted(locations.keys() - registered)
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")
    for value in sorted(locations.keys() & registered):
        spark.sql(
            f"ALTER TABLE {name} {partition_sql(value)} SET LOCATION {locations[value]}"
        )
    if to_drop := [
        partition_sql(value) for value in sorted(registered - locations.keys())
    ]:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(to_drop)}")
