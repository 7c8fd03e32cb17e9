"""Build and validate requests to start runs, and build the run contexts returned to the scheduler."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import fully_matches
from quayside.schemas import DESTINATION_COLUMNS, REQUEST_ARGUMENTS, ROUTE_COLUMNS

# Supported cdc_type values.
LOADS_NOTHING, BY_DATE, BY_VERSION = 0, 1, 2

# Response statuses, and the sentinel error message used when there is no error.
SUCCESS = "Success"
FAILURE = "Failure"
NO_ERROR = "None"

# Maps each run context field to its source column, in output order.
_CONTEXT_FIELDS = {
    "TaskName": "task_name",
    "TaskGroup": "task_group",
    "TaskKey": "task_key",
    "CDCType": "cdc_type",
    "CDC_MIN_DATE": "cdc_min_date",
    "CDC_MAX_DATE": "cdc_max_date",
    "SYS_CHANGE_VERSION_START": "sys_change_version_start",
    "SYS_CHANGE_VERSION_END": "sys_change_version_end",
    "SQLContainer": "sql_container",
    "SQLDirectory": "sql_directory",
    "SQLInsertFileName": "sql_insert_file_name",
    "PRIMARY_SOURCE_DATABASE_NAME": "source_db",
    "PRIMARY_SOURCE_SCHEMA_NAME": "source_schema",
    "PRIMARY_SOURCE_TABLE_NAME": "source_tbl",
    "PRIMARY_SOURCE_JOIN_KEYS": "primary_join_keys",
    "DESTINATION_DATABASE_NAME": "dest_db",
    "DESTINATION_SCHEMA_NAME": "dest_schema",
    "DESTINATION_TABLE_NAME": "dest_tbl",
    "DESTINATION_VIEW_NAME": "dest_view",
    "SourceType": "source_type",
    "BlobContainer": "blob_container",
    "AuditDB": "audit_db",
    "Status": "status",
    "ErrorMessage": "error_message",
}
_CONTEXT_CONSTANTS = {
    "sys_change_version_end": "-1",
    "status": SUCCESS,
    "error_message": NO_ERROR,
}
_CONTEXT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def make_requests(
    rows: DataFrame, request_id: Column, **arguments: Column | str | int
) -> DataFrame:
    """Build a request from each row.

    Each request argument uses the expression or constant passed for it, falling back to the input
    column of the same name and then to null. ``request_id`` can be any expression that orders the requests.
    """
    unknown_args = sorted(set(arguments) - set(REQUEST_ARGUMENTS))
    if unknown_args:
        raise ValueError(f"Unknown request arguments: {', '.join(unknown_args)}.")
    values = {
        name: F.col(name) for name in rows.columns if name in REQUEST_ARGUMENTS
    } | arguments
    string_cols = [F.lit(values.get(name)).cast("string") for name in REQUEST_ARGUMENTS]
    return rows.select(request_id, *string_cols).toDF("request_id", *REQUEST_ARGUMENTS)


def is_full_load() -> Column:
    """Return true for full load requests, where ``full_load_ind`` is neither null nor ``N``."""
    return F.coalesce("full_load_ind", F.lit("N")) != "N"


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a fully qualified source and destination and a numeric ``cdc_type``."""
    return requests.dropna(subset=list(ROUTE_COLUMNS)).filter(_has_valid_cdc_type())


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests that fail validation, with a ``reason`` column describing the first failed check."""
    null_checks = [
        F.when(F.isnull(name), f"{name} is missing") for name in ROUTE_COLUMNS
    ]
    reason = F.coalesce(
        *null_checks, F.when(~_has_valid_cdc_type(), "cdc_type is not a number")
    )
    return requests.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_first_request_per_destination(
    requests: DataFrame, group_cols: Sequence[str] = DESTINATION_COLUMNS
) -> DataFrame:
    """Return the earliest valid request per destination, or per ``group_cols`` if given.

    This prevents two merges from writing to the same table.
    """
    earliest = F.min_by(F.struct("*"), "request_id").alias("request")
    return (
        filter_valid_requests(requests)
        .groupBy(*group_cols)
        .agg(earliest)
        .select("request.*")
    )


def build_run_contexts(opened_runs: DataFrame) -> DataFrame:
    """Return ``(request_id, context)`` for each opened run, where ``context`` is the JSON passed to downstream steps."""
    enriched_df = opened_runs.withColumns(
        {name: F.lit(value) for name, value in _CONTEXT_CONSTANTS.items()}
    )
    fields_df = enriched_df.select("request_id", *_CONTEXT_FIELDS.values()).toDF(
        "request_id", *_CONTEXT_FIELDS
    )
    return fields_df.select(
        "request_id",
        F.to_json(F.struct(*_CONTEXT_FIELDS), _CONTEXT_JSON_OPTIONS).alias("context"),
    )


def _has_valid_cdc_type() -> Column:
    return fully_matches("cdc_type", "[0-9]{1,18}")
