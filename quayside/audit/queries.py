"""Ledger jobs that read from a folder of input datasets. Jobs that write use a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.audit import checkpoints, closing, requests
from quayside.audit.archive import AuditArchive
from quayside.audit.ledger import Ledger
from quayside.audit.runs import read_runs
from quayside.audit.stamps import count_rows_by_task
from quayside.functions.text import string_array_literal
from quayside.schemas import DESTINATION_COLUMNS, ROUTE_COLUMNS, SOURCE_COLUMNS
from quayside.session import run_concurrently
from quayside.sources.datasets import AS_OF, LATEST_PERIOD, read_dataset
from quayside.sources.tables import Table, Warehouse


def create_audit_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the ledger and message log, import their history, rerun the creation, and profile their columns."""
    warehouse = Warehouse.scratch(spark)
    _import_ledger(warehouse, sf_dir)
    reopened = Ledger(warehouse).create()
    return _count_non_nulls_by_column("etl_task", reopened.etl_task).union(
        _count_non_nulls_by_column("etl_message_log", reopened.log.table)
    )


def archive_audit_history(
    spark: SparkSession, sf_dir: str, cutoff: datetime = LATEST_PERIOD
) -> DataFrame:
    """Archive expired runs and messages, and report each row's archive status and retention reason."""
    warehouse = Warehouse.scratch(spark)
    archive = AuditArchive(
        _import_ledger(warehouse, sf_dir), warehouse.namespace("dw__audit")
    )
    return archive.move_older_than(cutoff, read_dataset(spark, sf_dir, "target_rows"))


def start_runs(spark: SparkSession, sf_dir: str, at: datetime = AS_OF) -> DataFrame:
    """Open a run for every valid request, and return its task key, CDC window and destination row count."""
    return _start_requested_runs(spark, sf_dir, at).select(
        "request_id",
        "task_key",
        "parent_task_key",
        "task_name",
        "task_group",
        "execution_start_date",
        F.col("cdc_type").cast("bigint"),
        "cdc_min_date",
        "cdc_max_date",
        "sys_change_version_start",
        *SOURCE_COLUMNS,
        "target_initial_row_count",
        "source_type",
        *DESTINATION_COLUMNS,
        "dest_view",
        "pipeline_run_id",
    )


def run_contexts(spark: SparkSession, sf_dir: str, at: datetime = AS_OF) -> DataFrame:
    """Open a run for every valid request, and return the JSON context passed to its scheduler."""
    return requests.build_run_contexts(_start_requested_runs(spark, sf_dir, at))


def rejected_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the queued requests that fail validation, with their rejection reasons."""
    invalid_requests = requests.filter_invalid_requests(
        read_dataset(spark, sf_dir, "run_requests")
    )
    return invalid_requests.select(
        "request_id",
        "pipeline_run_id",
        "task_name",
        *ROUTE_COLUMNS,
        "cdc_type",
        "reason",
    )


def end_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the queued close calls to the ledger, and return each call's status and row counts."""
    calls = read_dataset(spark, sf_dir, "close_calls")
    return _create_ledger_with_history(spark, sf_dir).end_runs(
        calls, _read_target_counts(spark, sf_dir)
    )


def log_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the queued failure calls to the message log, and return each call's status and log row."""
    log = Ledger(Warehouse.scratch(spark)).create().log
    log.import_history(read_dataset(spark, sf_dir, "etl_message_log"))
    return log.log_failures(read_dataset(spark, sf_dir, "failure_calls")).drop(
        "error_message"
    )


def apply_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the ledger's timestamps and row counts with the queued close calls applied."""
    ledger_rows = read_dataset(spark, sf_dir, "etl_task")
    calls = read_dataset(spark, sf_dir, "close_calls")
    responses = closing.process_close_calls(
        calls, ledger_rows, _read_target_counts(spark, sf_dir)
    )
    return closing.apply_completions(
        ledger_rows, closing.extract_completions(responses)
    ).select(
        "task_key",
        "execution_start_date",
        "target_initial_row_count",
        *closing.RESULT_COLUMNS,
        "successful_processing_ind",
    )


def source_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the checkpoint that each source's next incremental load must start from."""
    return checkpoints.get_source_checkpoints(read_runs(spark, sf_dir))


def destination_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-destination checkpoints, flagging where the source's shared checkpoint would skip changes."""
    return checkpoints.get_destination_checkpoints(read_runs(spark, sf_dir))


def checkpoint_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the checkpoint that each past run should have started from, and whether it did."""
    return checkpoints.checkpoint_as_of(read_runs(spark, sf_dir))


def latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's latest run, with its lower bounds and state."""
    return checkpoints.get_latest_runs(
        read_runs(spark, sf_dir), read_dataset(spark, sf_dir, "etl_message_log")
    )


def _create_ledger_with_history(spark: SparkSession, folder: str) -> Ledger:
    ledger = Ledger(Warehouse.scratch(spark)).create()
    ledger.import_history(read_dataset(spark, folder, "etl_task"))
    return ledger


def _read_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_rows_by_task(read_dataset(spark, folder, "target_rows"))


def _start_requested_runs(spark: SparkSession, folder: str, at: datetime) -> DataFrame:
    run_requests = read_dataset(spark, folder, "run_requests")
    return _create_ledger_with_history(spark, folder).start_runs(
        run_requests, _read_target_counts(spark, folder), at
    )


def _count_non_nulls_by_column(name: str, table: Table) -> DataFrame:
    """Return each column's catalog metadata and non-null count, along with the table's row count."""
    columns = table.columns()
    counts = table.read().agg(
        F.count("*").alias("n_rows"), F.array(*map(F.count, columns)).alias("filled")
    )
    return counts.select(
        "n_rows", F.posexplode("filled").alias("place", "n_filled")
    ).select(
        F.lit(name).alias("table_name"),
        (F.col("place") + 1).alias("ordinal"),
        F.get(string_array_literal(columns), "place").alias("column_name"),
        F.get(string_array_literal(columns.values()), "place").alias("data_type"),
        "n_rows",
        "n_filled",
    )


def _import_ledger(warehouse: Warehouse, folder: str) -> Ledger:
    spark = warehouse.spark
    ledger = Ledger(warehouse).create()
    run_concurrently(
        spark,
        lambda: ledger.import_history(read_dataset(spark, folder, "etl_task")),
        lambda: ledger.log.import_history(
            read_dataset(spark, folder, "etl_message_log")
        ),
    )
    return ledger
