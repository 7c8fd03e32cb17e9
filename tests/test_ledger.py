"""Persistence of runs in the audit ledger and of messages in the message log."""

from datetime import datetime

from quayside.audit.ledger import Ledger
from quayside.audit.runs import filter_successful_runs
from quayside.audit.stamps import count_rows_by_task
from quayside.schemas import (
    CLOSE_CALLS_SCHEMA,
    ETL_TASK_SCHEMA,
    FAILURE_CALLS_SCHEMA,
    ROUTE_COLUMNS,
    RUN_REQUESTS_SCHEMA,
    TARGET_ROWS_SCHEMA,
)
from quayside.sources.datasets import read_dataset
from tests.helpers import (
    assert_same_rows,
    day,
    make_destination,
    make_df,
    make_request,
    simulate_catalog_loss,
)

MIN_TIMESTAMP = datetime(1900, 1, 1)


def make_row_counts_df(spark, *task_keys):
    return count_rows_by_task(
        make_df(
            spark,
            TARGET_ROWS_SCHEMA,
            *({**make_destination("a"), "etl_task_key": key} for key in task_keys)
        )
    )


def start(ledger, started_at, *requests):
    return ledger.start_runs(
        make_df(ledger.spark, RUN_REQUESTS_SCHEMA, *requests),
        make_row_counts_df(ledger.spark),
        started_at,
    )


def test_import_and_create_are_idempotent_unless_replace_is_set(
    spark, warehouse, ledger, supplied_dir
):
    history_df, messages_df = (
        read_dataset(spark, supplied_dir, name)
        for name in ("etl_task", "etl_message_log")
    )
    for _ in range(2):
        ledger.import_history(history_df)
        ledger.log.import_history(messages_df)
    reopened = Ledger(simulate_catalog_loss(warehouse)).create()
    assert reopened.etl_task.columns() == ETL_TASK_SCHEMA
    assert_same_rows(reopened.etl_task.read(), history_df)
    assert_same_rows(reopened.log.read(), messages_df)
    reopened.create(replace=True)
    assert reopened.runs().isEmpty() and reopened.log.read().isEmpty()


def test_start_runs_persists_returned_runs_and_rejects_invalid_requests(ledger):
    invalid_requests = [
        make_request(2, "a", dest_tbl=None),
        make_request(3, "a", cdc_type="1.0"),
    ]
    started_df = start(
        ledger,
        day(1),
        make_request(9, "b", task_name="it's"),
        make_request(1, "a"),
        *invalid_requests
    )
    columns = [
        "task_key",
        "source_tbl",
        "task_name",
        "cdc_min_date",
        "cdc_max_date",
        "sys_change_version_start",
    ]
    first_window = (MIN_TIMESTAMP, day(1), -1)
    assert_same_rows(
        started_df.select(columns),
        [(1, "a", None, *first_window), (2, "b", "it's", *first_window)],
    )
    assert_same_rows(
        ledger.runs().filter("execution_stop_date IS NULL").select(columns),
        started_df.select(columns),
    )
    rejected_df = ledger.rejected_requests.read().select("request_id", "reason")
    assert_same_rows(
        rejected_df, [(2, "dest_tbl is missing"), (3, "cdc_type is not a number")]
    )


def test_only_successful_runs_advance_checkpoint(spark, warehouse, ledger):
    ledger.close_runs(
        start(ledger, day(1), make_request(1, "a")),
        make_row_counts_df(spark),
        day(1, 1),
        end_version=5,
    )
    start(ledger, day(2), make_request(1, "a"))
    requests = [
        make_request(1, "a"),
        make_request(2, "a", full_load_ind="Y"),
        make_request(3, "a", dest_tbl="other"),
    ]
    columns = ["request_id", "cdc_min_date", "sys_change_version_start"]
    per_source_df = start(ledger, day(3), *requests).select(columns)
    assert_same_rows(
        per_source_df, [(1, day(1), 5), (2, MIN_TIMESTAMP, 5), (3, day(1), 5)]
    )

    per_route_df = start(
        Ledger(warehouse, checkpoint_by=ROUTE_COLUMNS), day(4), *requests
    ).select(columns)
    assert_same_rows(
        per_route_df, [(1, day(1), 5), (2, MIN_TIMESTAMP, 5), (3, MIN_TIMESTAMP, -1)]
    )
    assert [
        filter_successful_runs(ledger.runs(), ("crm", "dbo", name)).count()
        for name in "aA"
    ] == [1, 0]


def test_latest_successful_close_is_kept_regardless_of_call_order(spark, ledger):
    start(ledger, day(1), make_request(1, "a"), make_request(2, "a"))

    def make_close_call(call_id, called_at, **overrides):
        return {
            "call_id": call_id,
            "task_key": "1",
            **make_destination("a"),
            "called_at": called_at,
            **overrides,
        }

    first_calls_df = make_df(
        spark,
        CLOSE_CALLS_SCHEMA,
        make_close_call(1, day(3)),
        make_close_call(2, day(4), dest_db=None),
    )
    ledger.end_runs(first_calls_df, make_row_counts_df(spark, 1, 1, None))
    ledger.end_runs(
        make_df(spark, CLOSE_CALLS_SCHEMA, make_close_call(3, day(2))),
        make_row_counts_df(spark),
    )
    result_columns = [
        "execution_stop_date",
        "extract_row_count",
        "target_final_row_count",
        "successful_processing_ind",
    ]
    assert_same_rows(
        ledger.runs().select("task_key", *result_columns),
        [(1, day(3), 2, 3, True), (2, None, None, None, None)],
    )


def test_messages_are_appended_with_sequential_keys(spark, warehouse):
    log = Ledger(warehouse, message_location="nightly").create().log
    for text in ("it's broken", "x" * 501):
        log.log_failures(
            make_df(
                spark,
                FAILURE_CALLS_SCHEMA,
                {"call_id": 1, "task_key": "-1", "message": text},
            )
        )
    messages_df = log.read().select(
        "message_log_key", "task_key", "message_location", "message"
    )
    assert_same_rows(
        messages_df, [(1, -1, "nightly", "it's broken"), (2, -1, "nightly", "x" * 500)]
    )


def test_log_write_error_returns_failure_status_instead_of_raising(spark, warehouse):
    uninitialized_log = Ledger(warehouse).log
    result = uninitialized_log.log_failures(
        make_df(spark, FAILURE_CALLS_SCHEMA, {"call_id": 1, "task_key": "7"})
    ).first()
    assert (result.status, result.message_log_key) == ("Failure", None)
    assert "could not be written" in result.error_message
