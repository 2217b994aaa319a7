"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import shlex

import pytest

from tests.compare import assert_matches_sql
from tests.weeks import FEBRUARY, CSV_HEADER, JANUARY, collect_sales, write_csv
from weekledger import KeyedTable
from weekledger.cli import main
from weekledger.queries.analysis_sql import TOP_STORES
from weekledger.sources.datasets import read_dataset


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. ``~`` expands to ``tmp_path``."""

    def run_command(line: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(line)])
        return capsys.readouterr().out.strip()

    write_csv(tmp_path / "csv" / "w_2025-01.csv", f"1,{JANUARY},10", f"2,{JANUARY},20")
    return run_command


def test_csv_ingest_time_travel_incremental_reads_and_maintenance(
    spark, run, tmp_path, name
):
    target_args = "--table ~/table --quarantine ~/quarantine"
    load_commit = run(
        f"ingest --csv ~/csv --typed ~/typed {target_args} --name {name} --run-id first"
    )
    run(
        f"upsert {target_args} --rows 1,{JANUARY},11.5,0,,,,,202501 3,{FEBRUARY},30,1,,,,,202502"
    )
    delete_commit = run(f"delete {target_args} --rows 2,{JANUARY},202501").split()[0]

    assert "20.0" in run(f"read --table ~/table --as-of {load_commit}")
    assert delete_commit in run("commits --table ~/table")
    assert "41.5" in run(
        f"sql --table ~/table --name {name} --statement 'SELECT sum(sales_amount) FROM {name}'"
    )
    run(f"read --table ~/table --since {load_commit} --output ~/pulled")
    assert collect_sales(spark.read.parquet(str(tmp_path / "pulled"))) == [
        (1, JANUARY, 11.5),
        (3, FEBRUARY, 30),
    ]

    run(f"restore --table ~/table --as-of {load_commit}")
    assert delete_commit in run("retain --table ~/table --keep 2")
    assert "files_after=1" in run("compact --table ~/table")
    assert "sale_month=202502" in run("unused --table ~/table")
    run("cluster --table ~/table --output ~/clustered")
    run(f"publish --table ~/table --name {name}_plain --output ~/published")
    for df in (
        spark.table(f"{name}_plain"),
        spark.read.parquet(str(tmp_path / "clustered")),
    ):
        assert collect_sales(df) == [(1, JANUARY, 10), (2, JANUARY, 20)]


def test_writes_report_counts_and_preview_shows_batch_and_result(run, table):
    target_args = "--table ~/table --quarantine ~/quarantine"
    output = run(
        f"upsert {target_args} --preview --rows 1,{JANUARY},11.5,0,,,,,202501 2,someday,7,0,,,,,202501"
    )
    batch, result = output.split("the table after the upsert")
    assert "someday" in batch and "11.5" in result
    assert output.endswith(f"{table.last_commit()} written=1 rejected=1")
    assert (
        run(f"delete {target_args} --rows 2,someday,202501")
        == "unchanged written=0 rejected=1"
    )


@pytest.mark.parametrize("command", ["change --run-id first", "backlog"])
def test_change_files_apply_idempotently_after_convert_and_load(
    spark, run, tmp_path, name, command
):
    write_csv(
        tmp_path / "rows.csv",
        f"1,{JANUARY},11,,,,,,202501,9",
        header=f"{CSV_HEADER},month,batch_id",
    )
    write_csv(
        tmp_path / "keys.csv",
        f"2,{JANUARY},202501,10",
        header="Store,Date,month,batch_id",
    )
    assert "sale_month: integer" in run(
        "convert --csv ~/csv --typed ~/typed --months 2025-01"
    )
    run(f"load --typed ~/typed --table ~/table --quarantine ~/quarantine --name {name}")
    for _ in range(2):
        run(
            f"{command} --table ~/table --upserts ~/rows.csv --deletes ~/keys.csv --quarantine ~/quarantine"
        )
    assert collect_sales(spark.table(name)) == [(1, JANUARY, 11)]
    assert spark.table(f"{name}_history").count() == 4


def test_streaming_writes_propagate_to_replica(spark, run, tmp_path, awkward_dir):
    read_dataset(spark, awkward_dir, "feed_messages").where("store = 7").write.parquet(
        str(tmp_path / "feed")
    )
    run(
        "watch --csv ~/csv --table ~/table --quarantine ~/quarantine --checkpoint ~/watching"
    )
    run(
        "live --feed ~/feed --table ~/table --quarantine ~/quarantine --checkpoint ~/feeding"
    )
    run("follow --table ~/table --replica ~/replica --checkpoint ~/following")
    assert {
        row.store
        for row in KeyedTable(spark, str(tmp_path / "replica")).snapshot().collect()
    } == {1, 2, 7}


def test_corrections_apply_after_streaming_ingest(spark, run, tmp_path):
    target_args = "--table ~/table --quarantine ~/quarantine"
    table = KeyedTable(spark, str(tmp_path / "table"))
    run(f"watch --csv ~/csv {target_args} --checkpoint ~/watching")
    run(f"upsert {target_args} --table-wide --rows 1,{JANUARY},11,0,,,,,202412")
    run(f"delete {target_args} --table-wide --rows 2,{JANUARY}")
    assert "moved" in run("repair --table ~/table")
    assert collect_sales(table.snapshot(partitions=[202501])) == [(1, JANUARY, 11)]

    run(f"sync --csv ~/csv {target_args}")
    run("totals --table ~/table --summary ~/totals")
    totals_df = KeyedTable(spark, str(tmp_path / "totals")).snapshot()
    assert dict(totals_df.select("store", "sales_total").collect()) == {1: 10, 2: 20}


def test_runs_builtin_query_by_name(spark, run, tmp_path, sample_dir):
    run(
        f"run --query top_stores_per_month --data {shlex.quote(sample_dir)} --output ~/report"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")), TOP_STORES, sample_dir
    )


@pytest.mark.parametrize(
    "line",
    [
        "read",
        "read --table ~/none",
        "run --query none --data ~",
        "upsert --table ~/t --quarantine ~/q",
    ],
)
def test_rejects_invalid_commands(run, line):
    with pytest.raises(SystemExit):
        run(line)
