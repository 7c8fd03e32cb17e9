"""End-to-end loads over a folder of input datasets. Each runs in a scratch warehouse and reads its result from there."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import reduce
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.audit.ledger import Ledger
from quayside.audit.requests import BY_DATE
from quayside.audit.runs import filter_failed_runs, read_runs
from quayside.audit.stamps import DEFAULT_USER
from quayside.functions.rows import union_all
from quayside.functions.times import timestamp_ntz_literal
from quayside.landing.records import parse_documents
from quayside.landing.schema import COLUMN_LIST_SCHEMA, discover_schema
from quayside.landing.tables import TARGET, EntityTables
from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.merge import update_where
from quayside.plans.audited import ChangeLoader
from quayside.plans.batches import run_batches
from quayside.plans.downstream import load_downstream
from quayside.plans.export import export_target, read_sorted
from quayside.plans.extract import BY_CHANGE_VERSION, ExtractWindows
from quayside.plans.keyed_merge import KeyedMerge
from quayside.plans.landing_audited import load_new_files
from quayside.plans.landing_loads import LandingLoader
from quayside.plans.rollback import Rollback
from quayside.plans.row_history import RowHistory
from quayside.plans.statement_queue import run_statement_queue
from quayside.plans.steps import LoadSteps, run_sql_step
from quayside.plans.surrogate_keys import SurrogateKeyTable, get_distinct_source_rows
from quayside.schemas import (
    DESTINATION_COLUMNS,
    PERSON_SCHEMA,
    ROUTE_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_CHANGES_SCHEMA,
    AUDIT_COLUMNS_SCHEMA,
    TARGET_ROWS_SCHEMA,
)
from quayside.session import run_concurrently, new_work_folder
from quayside.sources.datasets import (
    AS_OF,
    LATEST_PERIOD,
    read_dataset,
    read_landed_files,
)
from quayside.sources.tables import Namespace, Table, Warehouse

MONTHLY_LOADS = (datetime(2019, 11, 1), LATEST_PERIOD, AS_OF)

# The packaged SQL files are on the local file system, regardless of the default file system.
STATEMENTS = f"file:{Path(__file__).parent / 'statements'}"

_TARGET_NAMESPACE = "dw__core"
_KEY_STAMPED = (
    *DESTINATION_COLUMNS,
    *PERSON_SCHEMA,
    "insert_task_key",
    "etl_task_key",
    "is_deleted",
)
_ROW_COUNTS = (
    "target_initial_row_count",
    "extract_row_count",
    "target_final_row_count",
)
_CHANGE_SUMMARY = {
    **dict.fromkeys(SOURCE_COLUMNS, "string"),
    "arrival_date": "date",
    **dict.fromkeys(
        ("n_changes", "n_deletes", "max_change_version", "etl_task_key"), "bigint"
    ),
    "inserted_by": "string",
}


def audited_append_load(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Run the next incremental load of every destination, and return the rows it appended."""
    loader, requests, changes = _prepare_change_load(spark, sf_dir)
    return _read_appended_rows(loader, loader.append(requests, changes, at), sf_dir)


def audited_upsert_load(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Run the next incremental load of every destination as an upsert, and return all target rows."""
    loader, requests, changes = _prepare_change_load(spark, sf_dir)
    loader.upsert(requests, changes, at)
    return loader.target.read().select(*_KEY_STAMPED)


def audited_keyed_merge(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Run the next load of every destination as an upsert on its request's merge keys, and return all target rows."""
    loader, requests, changes = _prepare_change_load(spark, sf_dir)
    loader.upsert_on_named_keys(requests, changes, at)
    return loader.target.read().select(*_KEY_STAMPED)


def audited_downstream_load(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Propagate new rows through the warehouse layers, and return the rows appended to each layer."""
    loader, requests, _ = _prepare_change_load(spark, sf_dir)
    appended_df = _read_appended_rows(
        loader, load_downstream(loader, requests, at), sf_dir
    )
    return appended_df.select(
        *DESTINATION_COLUMNS,
        *PERSON_SCHEMA,
        "insert_task_key",
        "etl_task_key",
        "updated_at",
        "is_deleted",
    )


def audited_version_load(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Run the loads tracked by change version, and return each run's version range and counts."""
    loader, requests, changes = _prepare_change_load(spark, sf_dir)
    runs = loader.upsert_by_version(requests, changes, at)
    window_columns = BY_CHANGE_VERSION.window
    extracted_df = ExtractWindows(runs, BY_CHANGE_VERSION).extract(changes)
    change_counts = extracted_df.groupBy(*window_columns).agg(
        F.count_distinct("change_id").alias("n_changes")
    )
    ledger_runs = loader.ledger.runs().join(
        runs.select("task_key", "request_id"), "task_key"
    )
    return lookup(ledger_runs, change_counts, window_columns).select(
        "request_id",
        *DESTINATION_COLUMNS,
        "sys_change_version_start",
        "sys_change_version_end",
        zero_if_null("n_changes").alias("n_changes"),
        *_ROW_COUNTS,
    )


def audited_full_reload(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Truncate and reload the destinations that request a full load, and return their rows."""
    loader, requests, changes = _prepare_change_load(spark, sf_dir)
    reloaded_destinations = loader.reload(requests, changes, at).select(
        *DESTINATION_COLUMNS
    )
    return lookup(
        loader.target.read(), reloaded_destinations, DESTINATION_COLUMNS, "left_semi"
    ).select(*_KEY_STAMPED)


def audited_master_batch(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Run each scheduler batch under a Master run, and return the outcomes of its loads."""
    return run_batches(*_prepare_change_load(spark, sf_dir), at)


def audited_sql_load(
    spark: SparkSession, sf_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Run each request's SQL file, retry failures once, and return the runs from both attempts."""
    loader, requests, changes = _prepare_change_load(
        spark, sf_dir, checkpoint_by=ROUTE_COLUMNS
    )
    inputs = {
        "source_changes": changes,
        "target_rows": read_dataset(spark, sf_dir, "target_rows"),
    }
    sql_files = read_dataset(spark, sf_dir, "sql_files")
    runs_by_attempt = {
        attempt: run_statement_queue(loader, requests, sql_files, inputs, at)
        for attempt in (1, 2)
    }
    attempt_dfs = [
        runs.select("task_key", "request_id", F.lit(attempt).alias("attempt"))
        for attempt, runs in runs_by_attempt.items()
    ]
    message_counts = (
        loader.ledger.log.read()
        .groupBy("task_key")
        .agg(F.count("*").alias("n_messages"))
    )
    runs = (
        union_all(attempt_dfs)
        .join(loader.ledger.runs(), "task_key")
        .join(message_counts, "task_key", "left")
    )
    outcome_columns = (
        "sys_change_version_end",
        *_ROW_COUNTS,
        "successful_processing_ind",
    )
    n_messages = zero_if_null("n_messages").alias("n_messages")
    return runs.select(
        "request_id",
        "attempt",
        "task_key",
        *DESTINATION_COLUMNS,
        *outcome_columns,
        n_messages,
    )


def sql_feed_archive(
    spark: SparkSession, sf_dir: str, times: Sequence[datetime] = (LATEST_PERIOD, AS_OF)
) -> DataFrame:
    """Archive the change feed using a SQL file, with one audited run per timestamp, and return the runs."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger(warehouse).create()
    destination = ("dw", "raw", "change_archive")
    warehouse.table(*destination).create(
        {**SOURCE_CHANGES_SCHEMA, "etl_task_key": "bigint"}
    )
    request = {
        **dict(
            zip(
                ROUTE_COLUMNS,
                ("feed", "cdc", "source_changes", *destination),
                strict=True,
            )
        ),
        "task_name": "archive changes",
        "cdc_type": str(BY_DATE),
        "sql_insert_file_name": "append_arrived_changes.sql",
    }
    with _temp_view(read_dataset(spark, sf_dir, "source_changes")) as changes_view:
        for at in times:
            LoadSteps(warehouse, ledger).run_load(
                request, STATEMENTS, {"changes": changes_view}, at
            )
    return ledger.runs().select(
        "task_key",
        "cdc_min_date",
        "cdc_max_date",
        *_ROW_COUNTS,
        "successful_processing_ind",
    )


def sql_load_step(
    spark: SparkSession, sf_dir: str, task_key: int = 7, loaded_by: str = "night's load"
) -> DataFrame:
    """Populate a table using a SQL file, and return its rows after a later step has failed."""
    summary_table = (
        _create_scratch_namespace(spark)
        .table("daily_change_summary")
        .create(_CHANGE_SUMMARY)
    )
    sql_path = f"{STATEMENTS}/daily_change_summary.sql"
    with _temp_view(read_dataset(spark, sf_dir, "source_changes")) as changes_view:
        parameters = {
            "target": summary_table.name,
            "changes": changes_view,
            "task_key": task_key,
            "loaded_by": loaded_by,
        }
        run_sql_step(spark, sql_path, parameters)
    # The input view has been dropped, so the statement now raises. The loaded rows must remain unchanged.
    with suppress(AnalysisException):
        run_sql_step(spark, sql_path, parameters)
    return summary_table.read()


def upsert_from_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert into each destination on its request's merge keys, and return the merged rows."""
    keyed_merge = KeyedMerge(_create_scratch_namespace(spark))
    keyed_merge.target.append(
        read_dataset(spark, sf_dir, "target_rows").withColumn("action", F.lit(None))
    )
    return keyed_merge.merge(
        read_dataset(spark, sf_dir, "run_requests"),
        read_dataset(spark, sf_dir, "source_changes"),
    )


def row_history(
    spark: SparkSession, sf_dir: str, split_at: datetime = LATEST_PERIOD
) -> DataFrame:
    """Merge the change feed into an SCD Type 2 history table in two batches, and return all row versions."""
    history = RowHistory(_create_scratch_namespace(spark))
    changes = read_dataset(spark, sf_dir, "source_changes")
    is_before_split = F.col("arrived_at") < timestamp_ntz_literal(split_at)
    history.merge(changes.filter(is_before_split))
    history.merge(changes.filter(~is_before_split))
    return history.versions.read()


def assign_surrogate_keys(
    spark: SparkSession, sf_dir: str, split_at: datetime = LATEST_PERIOD
) -> DataFrame:
    """Assign surrogate keys to the source rows in two incremental loads, and return the key table."""
    surrogate_keys = SurrogateKeyTable(_create_scratch_namespace(spark))
    source_df = checkpoint_rows(
        get_distinct_source_rows(read_dataset(spark, sf_dir, "source_changes"))
    )
    surrogate_keys.assign(
        source_df.filter(F.col("first_arrived_at") < timestamp_ntz_literal(split_at)), 1
    )
    surrogate_keys.assign(source_df, 2)
    return surrogate_keys.table.read()


def restamp_rows(
    spark: SparkSession,
    sf_dir: str,
    first_user_id: int = 792733,
    task_key: int = 7,
    at: datetime = AS_OF,
) -> DataFrame:
    """Update the audit columns to another run where ``user_id >= first_user_id``, and return all rows."""
    target = _create_target_table(_create_scratch_namespace(spark), sf_dir)
    audit_values = {
        "etl_task_key": F.lit(task_key),
        "updated_at": timestamp_ntz_literal(at),
        "updated_by": F.lit(DEFAULT_USER),
    }
    target.rewrite(
        lambda df: update_where(df, F.col("user_id") >= first_user_id, audit_values)
    )
    return target.read().select(
        *DESTINATION_COLUMNS, *PERSON_SCHEMA, *AUDIT_COLUMNS_SCHEMA, "is_deleted"
    )


def rollback_failed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the rows inserted by runs logged as failed, and return row counts per destination."""
    namespace = _create_scratch_namespace(spark)
    failed_runs = filter_failed_runs(
        read_runs(spark, sf_dir), read_dataset(spark, sf_dir, "etl_message_log")
    )
    target, rollback = run_concurrently(
        spark,
        lambda: _create_target_table(namespace, sf_dir),
        lambda: Rollback(failed_runs),
    )
    removed_df = rollback.apply(
        target, namespace.table("target_rows_rolled_back").create(TARGET_ROWS_SCHEMA)
    )
    return rollback.report(target.read(), removed_df)


def sorted_target_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all target rows sorted by destination and descending user id, and return each row's position."""
    target_df = read_dataset(spark, sf_dir, "target_rows")
    export_dir = new_work_folder(spark, "export")
    export_target(target_df, export_dir)
    return read_sorted(spark, export_dir, target_df.schema).select(
        "position", *DESTINATION_COLUMNS, "user_id", "etl_task_key"
    )


def provision_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create an empty target and stage table for every landed entity, and return their catalog metadata."""
    tables = EntityTables(Warehouse.scratch(spark))
    tables.provision(
        discover_schema(
            parse_documents(read_landed_files(spark, sf_dir), names_only=True)
        )
    )
    return tables.describe()


def landing_schema_evolution(
    spark: SparkSession, sf_dir: str, split_at: datetime = LATEST_PERIOD
) -> DataFrame:
    """Append two batches, and return each column, whether the second batch added it, and its count of populated values."""
    files = read_landed_files(spark, sf_dir)
    is_before_split = F.col("landed_at") < timestamp_ntz_literal(split_at)
    loader = LandingLoader(Warehouse.scratch(spark))
    loader.append(files.filter(is_before_split))
    initial_column_counts = checkpoint_rows(
        loader.tables.column_list.read()
        .groupBy("entity")
        .agg(F.count("*").alias("first_width"))
    )
    loader.append(files.filter(~is_before_split))
    fields = loader.tables.column_list.read().drop("ordinal")
    column_stats = loader.tables.filled_columns(TARGET).join(
        fields, ["entity", "column_name"], "left"
    )
    is_added = (F.col("ordinal") > zero_if_null("first_width")).alias("is_added")
    return column_stats.join(initial_column_counts, "entity", "left").select(
        *COLUMN_LIST_SCHEMA, is_added, "n_filled"
    )


def landing_audited_load(
    spark: SparkSession, sf_dir: str, times: Sequence[datetime] = MONTHLY_LOADS
) -> DataFrame:
    """Load the newly landed files at each timestamp, and return the ledger record of each run."""
    files = read_landed_files(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    loader = LandingLoader(warehouse)
    ledger = Ledger(warehouse).create()
    file_counts = reduce(
        DataFrame.union, [load_new_files(loader, ledger, files, at) for at in times]
    )
    runs = ledger.runs().join(file_counts, "task_key")
    return runs.select(
        "entity", "cdc_max_date", "cdc_min_date", "n_files", "n_bad_files", *_ROW_COUNTS
    )


def _create_scratch_namespace(spark: SparkSession) -> Namespace:
    return Warehouse.scratch(spark).namespace(_TARGET_NAMESPACE)


def _create_target_table(namespace: Namespace, folder: str) -> Table:
    target = namespace.table("target_rows").create(TARGET_ROWS_SCHEMA)
    target.append(read_dataset(namespace.spark, folder, "target_rows"))
    return target


def _read_appended_rows(
    loader: ChangeLoader, runs: DataFrame, folder: str
) -> DataFrame:
    """Return the rows appended by ``runs``, excluding pre-existing rows whose manually set task keys may overlap."""
    initial_df = read_dataset(runs.sparkSession, folder, "target_rows").select(
        *loader.target.columns()
    )
    is_recent = F.col("etl_task_key") >= F.lit(runs.agg(F.min("task_key")).first()[0])
    recent_df = loader.target.read().filter(is_recent)
    preexisting_df = initial_df.filter(is_recent)
    return (
        recent_df if preexisting_df.isEmpty() else recent_df.exceptAll(preexisting_df)
    )


def _prepare_change_load(
    spark: SparkSession, folder: str, checkpoint_by: Sequence[str] = SOURCE_COLUMNS
) -> tuple[ChangeLoader, DataFrame, DataFrame]:
    """Return a loader with its ledger and target seeded from ``folder``, the queued requests, and the change feed."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger(warehouse, checkpoint_by=checkpoint_by).create()
    loader = ChangeLoader(ledger, warehouse.namespace(_TARGET_NAMESPACE))
    run_concurrently(
        spark,
        lambda: loader.ledger.import_history(read_dataset(spark, folder, "etl_task")),
        lambda: loader.target.append(read_dataset(spark, folder, "target_rows")),
    )
    return (
        loader,
        read_dataset(spark, folder, "run_requests"),
        read_dataset(spark, folder, "source_changes"),
    )


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    """Register ``rows`` as a temporary view, yield its name, and drop it on exit."""
    view_name = f"input_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
