"""Tests for the statement queue, where each request runs its own SQL file."""

import duckdb

from quayside.audit.duckdb_sql import DESTINATION, REQUESTS
from quayside.audit.ledger import Ledger
from quayside.plans import queries
from quayside.plans.audited import ChangeLoader
from quayside.plans.statement_queue import run_statement_queue
from quayside.schemas import (
    ROUTE_COLUMNS,
    RUN_REQUESTS_SCHEMA,
    SOURCE_CHANGES_SCHEMA,
    SQL_FILES_SCHEMA,
)
from quayside.sources.datasets import AS_OF, read_dataset
from tests.helpers import (
    assert_same_rows,
    make_change,
    day,
    query_duckdb,
    make_df,
    make_request,
    source,
)

INSERT_BY_VERSION_TEMPLATE = """
INSERT INTO stored_target (dest_db, dest_schema, dest_tbl, user_name, insert_task_key, etl_task_key)
SELECT dest_db, dest_schema, dest_tbl, {user_name}, task_key, task_key
FROM runs JOIN source_changes USING (source_db, source_schema, source_tbl)
WHERE change_version > sys_change_version_start;
"""
VALID_STATEMENT = INSERT_BY_VERSION_TEMPLATE.format(user_name="user_name")

# Synthetic statement that fails only after producing a row.
FAILING_STATEMENT = INSERT_BY_VERSION_TEMPLATE.format(
    user_name="IF(change_id = 1, user_name, raise_error('out of paper'))"
)


def test_failed_statements_are_logged_and_retries_are_idempotent(spark, warehouse):
    def run_queue(run_time, *uploads) -> None:
        files = [
            {"upload_id": n, "file_name": name, "statement": text}
            for n, (name, text) in enumerate(uploads)
        ]
        sql_files_df = make_df(
            spark, SQL_FILES_SCHEMA, *({**file, **sql_location} for file in files)
        )
        run_statement_queue(
            loader, requests_df, sql_files_df, {"source_changes": changes}, run_time
        )

    ledger = Ledger(warehouse, checkpoint_by=ROUTE_COLUMNS).create()
    sql_location = {"sql_container": "sql", "sql_directory": "raw"}
    loader, changes = ChangeLoader(ledger, warehouse.namespace("dw__core")), [
        make_change(n, "a", n, None) for n in (1, 2)
    ]
    common_fields = {**source("a"), **sql_location, "cdc_type": "2"}
    requests = [
        make_request(i, name, sql_insert_file_name=name, **common_fields)
        for i, name in enumerate("abc")
    ]
    requests_df = make_df(
        spark,
        RUN_REQUESTS_SCHEMA,
        *requests,
        make_request(9, "NA", source_type="Master"),
    )
    changes = make_df(spark, SOURCE_CHANGES_SCHEMA, *changes)

    run_queue(day(1), ("a", VALID_STATEMENT), ("b", FAILING_STATEMENT))
    messages = dict(ledger.log.read().select("task_key", "message").collect())
    assert "out of paper" in messages.pop(2) and messages == {
        3: 'There is no statement in ["sql","raw","c"]'
    }

    retry_uploads = [
        ("a", VALID_STATEMENT),
        ("b", FAILING_STATEMENT),
        ("b", VALID_STATEMENT),
        ("c", " \n"),
    ]
    run_queue(day(1), *retry_uploads)
    runs_df = ledger.runs().select("task_key", "dest_tbl", "extract_row_count")
    assert_same_rows(
        runs_df,
        [
            (1, "a", 2),
            (2, "b", None),
            (3, "c", None),
            (4, "NA", 0),
            (5, "b", 2),
            (6, "c", None),
        ],
    )

    run_queue(day(2), *retry_uploads)
    loaded_df = loader.target.read().select("dest_tbl", "user_name", "etl_task_key")
    assert_same_rows(
        loaded_df, [("a", "v1", 1), ("a", "v2", 1), ("b", "v1", 5), ("b", "v2", 5)]
    )
    assert not spark.catalog.tableExists("runs")


def test_supplied_statements_load_same_rows_as_duckdb(
    spark, warehouse, ledger, supplied_dir
):
    table_names = ("source_changes", "target_rows", "sql_files", "run_requests")
    tables = {name: read_dataset(spark, supplied_dir, name) for name in table_names}
    loader = ChangeLoader(ledger, warehouse.namespace("dw__core"))
    runs_df = run_statement_queue(
        loader, tables["run_requests"], tables["sql_files"], tables, AS_OF
    )
    with duckdb.connect() as connection:
        for name, df in {**tables, "opened": runs_df}.items():
            connection.register(name, df.toArrow())
        connection.execute("""
            CREATE TABLE stored_target AS FROM target_rows LIMIT 0;
            CREATE TABLE named AS SELECT * REPLACE (cdc_type::BIGINT AS cdc_type), (
                SELECT arg_max_null(statement, upload_id) FROM sql_files f
                WHERE f.sql_container = o.sql_container AND f.sql_directory = o.sql_directory
                    AND file_name = sql_insert_file_name
            ) AS statement
            FROM opened o WHERE source_type IS DISTINCT FROM 'Master'""")
        for (statement,) in connection.sql(
            "SELECT DISTINCT statement FROM named WHERE statement NOTNULL"
        ).fetchall():
            connection.execute(
                "CREATE OR REPLACE TABLE runs AS FROM named WHERE statement = ?",
                [statement],
            )
            try:
                connection.execute(statement)
            except duckdb.Error:
                continue
        expected = connection.execute("FROM stored_target").fetchall()
    assert expected
    assert_same_rows(
        loader.target.read().select(tables["target_rows"].columns), expected
    )


def test_each_destination_runs_once_and_only_failures_are_retried(spark, supplied_dir):
    runs = queries.audited_sql_load(spark, supplied_dir).collect()
    first_attempts, retries = (
        [run for run in runs if run.attempt == attempt] for attempt in (1, 2)
    )
    valid_destinations_sql = (
        f"WITH {REQUESTS} SELECT DISTINCT {DESTINATION} FROM requests WHERE is_valid"
    )
    assert_same_rows(
        [run[3:6] for run in first_attempts],
        query_duckdb(supplied_dir, valid_destinations_sql),
    )
    failed_request_ids = sorted(
        run.request_id for run in first_attempts if not run.successful_processing_ind
    )
    assert sorted(run.request_id for run in retries) == failed_request_ids
    assert retries and all(
        run.n_messages == (not run.successful_processing_ind) for run in runs
    )
