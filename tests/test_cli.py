"""Test the CLI commands against a warehouse in a temporary directory."""

import json
import shlex
from pathlib import Path

import pytest

from quayside.catalog import QUERIES
from quayside.cli import arguments, main
from tests.helpers import day, query_duckdb, write_landing_files

ROUTE_ARGUMENTS = "source_db=crm source_schema=dbo source_tbl=a dest_db=dw dest_schema=raw dest_tbl=a cdc_type=1"


@pytest.fixture
def run(warehouse, capsys, monkeypatch):
    """Return a function that runs a CLI command, checks its exit status and returns the captured output.

    ``@`` in the command expands to the ``--warehouse`` option for the test's warehouse.
    """
    monkeypatch.setattr(arguments, "Warehouse", lambda spark, root: warehouse)

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main(shlex.split(command.replace("@", f"--warehouse {warehouse.root}")))
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_query_command_prints_or_writes_results(spark, run, supplied_dir, tmp_path):
    assert "holiday" in run(f"query revenue_by_day_type --data {supplied_dir}")
    run(f"query us_holidays --data {supplied_dir} --output {tmp_path}/out")
    n_rows = spark.read.parquet(f"{tmp_path}/out").count()
    assert [(n_rows,)] == query_duckdb(
        supplied_dir, "SELECT count(DISTINCT invoice_id) FROM invoice_facts"
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []


def test_calendar_command_writes_date_dimension(run, warehouse):
    run("calendar @ --start 2024-01-01 --end 2025-01-01")
    assert warehouse.table("dw", "core", "dim_date").read().count() == 367


def test_landing_commands_validate_generate_ddl_and_load(run, warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {"users/1": '{"users": {"7": {"name": "Ann"}}}', "users/2": ""},
        day(1),
    )
    assert "'users/2': bad_json" in run(f"landing validate {landing_dir} @", status=1)
    run(
        f"landing ddl {landing_dir} {tmp_path}/ddl.txt --skip-bad-files --stage-prefix in_"
    )
    assert "`DISCOVERY_RAW__STAGE`.`in_users`" in (tmp_path / "ddl.txt").read_text()
    run(
        f"landing load-new {landing_dir} @ --skip-bad-files --target-namespace lake__raw"
    )
    assert warehouse.table("lake", "raw", "users").read().first()[:3] == (
        "7",
        "users/1",
        "Ann",
    )


def test_step_commands_print_json_for_scheduler(run, warehouse, tmp_path):
    warehouse.table("dw", "raw", "a").create({"etl_task_key": "bigint"})
    write_landing_files(
        tmp_path, {"a.sql": "INSERT INTO IDENTIFIER(:target) VALUES (:task_key)"}
    )
    run(
        f"step load @ --statements {tmp_path} --at 2021-03-01 {ROUTE_ARGUMENTS} sql_insert_file_name=a.sql"
    )
    context = json.loads(run(f"step start @ {ROUTE_ARGUMENTS}"))
    assert (context["TaskKey"], context["CDC_MIN_DATE"]) == (
        2,
        "2021-03-01 00:00:00.000000",
    )
    run("step fail @ task_key=2 'message=x = 1 went wrong'")
    assert "x = 1 went wrong" in run("audit messages @")
    assert json.loads(run("step end @ task_key=9", status=1))["Status"] == "Failure"


def test_import_upsert_update_and_export_end_to_end(
    spark, run, warehouse, supplied_dir, tmp_path
):
    for command in ("audit import", "target import", "load upsert --at 2020-01-01"):
        run(f"{command} @ --data {supplied_dir}")
    run("""target update @ --where "updated_at = '2020-01-01'" "updated_by='me'" """)
    run(f"target export @ {tmp_path}/out")
    ((max_task_key,),) = query_duckdb(
        supplied_dir, "SELECT max(task_key) FROM etl_task"
    )
    updated_rows = (
        spark.read.parquet(f"{tmp_path}/out").filter("updated_by = 'me'").collect()
    )
    assert updated_rows and all(row.etl_task_key > max_task_key for row in updated_rows)


def test_stream_stops_after_processing_available_data(
    run, warehouse, supplied_dir, tmp_path
):
    input_dir = write_landing_files(
        tmp_path / "in",
        {"0.parquet": (Path(supplied_dir) / "etl_message_log.parquet").read_bytes()},
    )
    run(
        f"stream failure-counts {input_dir} dw.audit.hourly @ --checkpoint {tmp_path}/progress"
    )
    total = (
        warehouse.table("dw", "audit", "hourly")
        .read()
        .groupBy()
        .sum("n_messages")
        .collect()
    )
    assert total == query_duckdb(
        supplied_dir,
        "SELECT count(*) FROM etl_message_log WHERE message_type = 'FAILURE'",
    )


@pytest.mark.parametrize(
    "line",
    ["", "query nothing", "calendar @ --table dim_date", "step sql a.sql no_value"],
)
def test_rejects_malformed_command(run, line):
    with pytest.raises(SystemExit):
        run(line)
