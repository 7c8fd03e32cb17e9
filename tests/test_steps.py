"""Tests that run a single load step by step, as a scheduler would."""

import pytest
from pyspark.errors import AnalysisException

from quayside.plans.steps import InvalidRequest, LoadSteps, run_sql_step
from tests.helpers import (
    assert_same_rows,
    day,
    make_destination,
    write_landing_files,
    source,
)

ROUTE_ARGUMENTS = {**source("a"), **make_destination("a")}
SUCCESS_RESULT = {"Status": "Success", "ErrorMessage": "None"}


@pytest.fixture
def target(warehouse):
    return warehouse.table("dw", "raw", "a").create(
        {"note": "string", "etl_task_key": "bigint"}
    )


@pytest.fixture
def steps(warehouse, ledger) -> LoadSteps:
    return LoadSteps(warehouse, ledger)


def test_sql_step_binds_parameters_and_discards_result_rows(spark, target, tmp_path):
    statements = {
        "load": "INSERT INTO IDENTIFIER(:target) VALUES (:note, 1);\n",
        "check": "SELECT assert_true(:ok)",
    }
    root = write_landing_files(tmp_path, statements)
    note = "it's'); -- \\ :target"
    assert (
        run_sql_step(spark, f"{root}/load", {"target": target.name, "note": note})
        == SUCCESS_RESULT
    )
    assert target.read().first().note == note
    assert run_sql_step(spark, f"{root}/check", {"ok": True}) == SUCCESS_RESULT
    with pytest.raises(Exception, match="is not true"):
        run_sql_step(spark, f"{root}/check", {"ok": False})


def test_start_and_end_run_record_target_row_counts(spark, ledger, steps, target):
    spark.sql(f"INSERT INTO {target.name} VALUES ('before', NULL)")
    context = steps.start_run(
        {**ROUTE_ARGUMENTS, "cdc_type": "1", "task_name": "people"}, day(1)
    )
    assert len(context) == 24
    assert (context["TaskKey"], context["CDC_MAX_DATE"]) == (
        1,
        "2021-03-01 00:00:00.000000",
    )

    spark.sql(f"INSERT INTO {target.name} VALUES ('x', 1), ('y', 1)")
    result = steps.end_run(
        {**make_destination("A"), "task_key": "1", "task_name": "people"}, day(2)
    )
    assert result == {"TaskName": "people", "TaskKey": "1", **SUCCESS_RESULT}
    run = ledger.runs().first()
    assert (
        run.target_initial_row_count,
        run.extract_row_count,
        run.target_final_row_count,
    ) == (1, 2, 3)
    assert run.execution_stop_date == day(2)


def test_steps_report_invalid_arguments(steps, target):
    with pytest.raises(InvalidRequest, match="dest_db is missing"):
        steps.start_run({**source("a"), "cdc_type": "1"})
    with pytest.raises(ValueError, match="Unknown arguments: dest_table"):
        steps.start_run({"dest_table": "a"})
    assert (
        steps.end_run(
            {**make_destination("none"), "task_key": "9", "source_type": "Master"}
        )["Status"]
        == "Failure"
    )
    assert steps.log_failure({"task_key": "undefined"})["Status"] == "Failure"


def test_failed_statement_is_logged_and_next_run_covers_its_cdc_window(
    ledger, steps, target, tmp_path
):
    arguments = {
        **ROUTE_ARGUMENTS,
        "cdc_type": "1",
        "sql_directory": "raw",
        "sql_insert_file_name": "a.sql",
    }
    root = write_landing_files(tmp_path, {"raw/a.sql": "SELECT * FROM nowhere"})
    with pytest.raises(AnalysisException):
        steps.run_load(arguments, root, at=day(1))
    log_entry = ledger.log.read().first()
    assert log_entry.task_key == 1 and "nowhere" in log_entry.message

    cdc_window_sql = (
        "concat_ws(' ', :source_tbl, date(:cdc_min_date), date(:cdc_max_date))"
    )
    write_landing_files(
        tmp_path,
        {
            "raw/a.sql": f"INSERT INTO IDENTIFIER(:target) SELECT {cdc_window_sql}, :task_key"
        },
    )
    steps.run_load(arguments, root, at=day(2))
    assert_same_rows(target.read(), [("a 1900-01-01 2021-03-02", 2)])
    assert_same_rows(
        ledger.runs().select("task_key", "extract_row_count"), [(1, None), (2, 1)]
    )


def test_version_based_load_resumes_from_last_version(
    warehouse, ledger, steps, tmp_path
):
    target = warehouse.table("dw", "raw", "a").create(
        {"version": "bigint", "etl_task_key": "bigint"}
    )
    statement = """
        INSERT INTO IDENTIFIER(:target) SELECT id, :task_key FROM range(5) WHERE id > :sys_change_version_start"""
    arguments = {**ROUTE_ARGUMENTS, "cdc_type": "2", "sql_insert_file_name": "a.sql"}
    root = write_landing_files(tmp_path, {"a.sql": statement})
    with pytest.raises(InvalidRequest, match="needs its version column"):
        steps.run_load(arguments, root)
    for run_time in (day(1), day(2)):
        steps.run_load(arguments, root, at=run_time, version_column="version")
    assert target.read().count() == 5
    assert_same_rows(
        ledger.runs().select("sys_change_version_start", "sys_change_version_end"),
        [(-1, 4), (4, 4)],
    )
