"""Validate the built-in queries against independent reference SQL on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from weekledger import STORE_WEEKS
from weekledger.operators import keyed
from weekledger.operators.screening import screen_deletes, screen_upserts
from weekledger.queries import (
    changes,
    reads,
)
from weekledger.queries.listing import discover_queries
from weekledger.sources.datasets import read_dataset


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since each spends most of its time waiting on small tables."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in dict.fromkeys(params["query"] for params in selected_params)
        }
        pool.shutdown(cancel_futures=True)


def test_concurrent_jobs_are_serializable(spark, data_dir):
    def make_step(apply_fn, validate_fn, dataset_name: str):
        return lambda df: apply_fn(
            df,
            validate_fn(read_dataset(spark, data_dir, dataset_name), STORE_WEEKS).valid,
            STORE_WEEKS,
        )

    load = make_step(keyed.upsert, screen_upserts, "staged_weeks")
    upsert = make_step(keyed.upsert, screen_upserts, "upsert_rows")
    delete = make_step(keyed.delete, screen_deletes, "delete_keys")
    snapshot_df = reads.snapshot_read(spark, data_dir)
    serial_dfs = (
        delete(upsert(load(snapshot_df))),
        delete(load(upsert(snapshot_df))),
        load(delete(upsert(snapshot_df))),
    )

    result_df = changes.concurrent_load_and_change(spark, data_dir)
    commits = (
        result_df.dropna(subset="written_by")
        .select("written_by", "commit_time")
        .distinct()
        .collect()
    )
    assert len(commits) == len({row.commit_time for row in commits}) == 2
    actual_df = result_df.select(*STORE_WEEKS.columns)
    assert any(
        actual_df.exceptAll(serial_df).union(serial_df.exceptAll(actual_df)).isEmpty()
        for serial_df in serial_dfs
    )


def test_queries_run_concurrently_on_empty_tables(spark, empty_dir):
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(
                lambda query=query: len(query(spark, empty_dir).collect())
            )
            for name, query in discover_queries().items()
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    expected_row_counts = {"approx_export_cardinality": 1, "sales_driver_regression": 5}
    assert {
        name: outcome for name, outcome in outcomes.items() if outcome
    } == expected_row_counts
