"""Test catalog registration, publishing and SQL access to tables."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from tests.weeks import FEBRUARY, JANUARY, MARCH, history, collect_sales, make_weeks_df
from weekledger import STORE_WEEKS, KeyedTable, compact, delete_batch, upsert_batch
from weekledger.table import catalog
from weekledger.table.publishing import publish_current_rows


def test_other_sessions_see_new_and_emptied_partitions(spark, table, quarantine, name):
    upsert_batch(table, make_weeks_df(spark, (1, JANUARY, 10)), quarantine)
    table.register(name)
    reader = spark.newSession()
    writer = KeyedTable(spark, table.location)
    assert collect_sales(reader.table(name)) == [(1, JANUARY, 10)]

    upsert_batch(writer, make_weeks_df(spark, (1, MARCH, 30)), quarantine)
    delete_batch(writer, make_weeks_df(spark, (1, JANUARY)), quarantine)
    assert collect_sales(reader.table(name)) == [(1, MARCH, 30)]
    assert reader.table(f"{name}_history").count() == 3


def test_sql_rejects_malformed_and_expired_instants(spark, table, quarantine, name):
    table.register(name)
    first_commit, _ = (
        upsert_batch(table, make_weeks_df(spark, (1, JANUARY, sales)), quarantine)
        for sales in (10, 20)
    )
    compact(table)
    for call in (
        f"as_of('{first_commit}')",
        f"since('{first_commit}')",
        "as_of('2099')",
    ):
        with pytest.raises(Exception, match="must be 17 digits and not before"):
            spark.sql(f"SELECT * FROM {name}_{call}").collect()


def test_added_columns_propagate_to_catalog(spark, table, quarantine, name):
    table.register(name)
    upsert_batch(table, make_weeks_df(spark, (1, JANUARY)), quarantine)
    table.add_version_columns(note=StringType())
    upsert_batch(
        table,
        make_weeks_df(spark, (2, JANUARY)).withColumn("note", lit("late")),
        quarantine,
    )
    assert sorted((row.store, row.note) for row in spark.table(name).collect()) == [
        (1, None),
        (2, "late"),
    ]


def test_rejects_conflicting_and_invalid_table_names(spark, table, tmp_path, name):
    table.register(name)
    table.register(name)
    with pytest.raises(ValueError, match="belongs to another table"):
        KeyedTable.create(spark, str(tmp_path / "other"), STORE_WEEKS).register(name)
    with pytest.raises(ValueError, match="belongs to another table"):
        publish_current_rows(
            table.history(), STORE_WEEKS, name, str(tmp_path / "published")
        )
    with pytest.raises(ValueError, match="not a plain table name"):
        table.register("weeks; SELECT 1")


def test_republishing_replaces_rows_and_partitions(spark, tmp_path, name):
    location = str(tmp_path / "for readers")
    initial_df = history(spark, (1, "U", 1, JANUARY, 10), (1, "U", 1, FEBRUARY, 20))
    changes_df = history(
        spark, (2, "D", 1, JANUARY), (2, "U", 1, FEBRUARY, 21), (2, "U", 1, MARCH, 30)
    )
    publish_current_rows(initial_df, STORE_WEEKS, name, location)
    assert spark.table(name).count() == 2
    publish_current_rows(initial_df.union(changes_df), STORE_WEEKS, name, location)
    assert collect_sales(spark.table(name)) == [(1, FEBRUARY, 21), (1, MARCH, 30)]
    assert catalog.get_registered_partitions(spark, name) == {("202502",), ("202503",)}
