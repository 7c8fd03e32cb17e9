"""Column groups and the declared schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping

from quayside.functions.text import quote

SOURCE_COLUMNS = ("source_db", "source_schema", "source_tbl")
DESTINATION_COLUMNS = ("dest_db", "dest_schema", "dest_tbl")
ROUTE_COLUMNS = SOURCE_COLUMNS + DESTINATION_COLUMNS

# Schemas of the run ledger and the message log, in column order.
ETL_TASK_SCHEMA = {
    "task_key": "bigint",
    "parent_task_key": "string",
    "task_name": "string",
    "task_group": "string",
    "execution_start_date": "timestamp_ntz",
    "execution_stop_date": "timestamp_ntz",
    "cdc_type": "bigint",
    "cdc_min_date": "timestamp_ntz",
    "cdc_max_date": "timestamp_ntz",
    "sys_change_version_start": "bigint",
    "sys_change_version_end": "bigint",
    "primary_source_database_name": "string",
    "primary_source_schema_name": "string",
    "primary_source_table_name": "string",
    "target_initial_row_count": "bigint",
    "extract_row_count": "bigint",
    "target_final_row_count": "bigint",
    "source_type": "string",
    "destination_database_name": "string",
    "destination_schema_name": "string",
    "destination_table_name": "string",
    "destination_object_view_name": "string",
    "pipeline_run_id": "string",
    "successful_processing_ind": "boolean",
}

ETL_MESSAGE_LOG_SCHEMA = {
    "message_log_key": "bigint",
    "pipeline_run_id": "string",
    "task_key": "bigint",
    "task_name": "varchar(500)",
    "message_type": "varchar(25)",
    "message_date": "timestamp_ntz",
    "message_location": "varchar(500)",
    "message": "varchar(500)",
}

# String arguments of a run request, in order.
REQUEST_ARGUMENTS = (
    "audit_db",
    *DESTINATION_COLUMNS,
    "dest_view",
    *SOURCE_COLUMNS,
    "primary_join_keys",
    "pipeline_run_id",
    "parent_task_key",
    "task_name",
    "task_group",
    "cdc_type",
    "full_load_ind",
    "sql_container",
    "sql_directory",
    "sql_insert_file_name",
    "source_type",
    "blob_container",
)

RUN_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    **dict.fromkeys(REQUEST_ARGUMENTS, "string"),
}

CLOSE_CALLS_SCHEMA = {
    "call_id": "bigint",
    **dict.fromkeys(
        (*DESTINATION_COLUMNS, "task_key", "task_name", "source_type"), "string"
    ),
    "called_at": "timestamp_ntz",
}

FAILURE_CALLS_SCHEMA = {
    "call_id": "bigint",
    **dict.fromkeys(
        ("audit_db", "pipeline_id", "task_key", "task_name", "message"), "string"
    ),
    "called_at": "timestamp_ntz",
}

SQL_FILES_SCHEMA = {
    "upload_id": "bigint",
    **dict.fromkeys(
        ("sql_container", "sql_directory", "file_name", "statement"), "string"
    ),
}

PERSON_SCHEMA = {"user_id": "bigint", "user_name": "string", "email": "string"}

SOURCE_CHANGES_SCHEMA = {
    "change_id": "bigint",
    **dict.fromkeys(SOURCE_COLUMNS, "string"),
    **PERSON_SCHEMA,
    "operation": "string",
    "change_version": "bigint",
    "modified_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
}

# Sort columns that determine the latest change per key; the highest values win.
CHANGE_ORDER_COLUMNS = ("change_version", "change_id")

# The run, timestamp and user of a target row's insert and of its last update.
AUDIT_COLUMNS_SCHEMA = {
    "insert_task_key": "bigint",
    "inserted_at": "timestamp_ntz",
    "inserted_by": "string",
    "etl_task_key": "bigint",
    "updated_at": "timestamp_ntz",
    "updated_by": "string",
}

TARGET_ROWS_SCHEMA = {
    **PERSON_SCHEMA,
    **AUDIT_COLUMNS_SCHEMA,
    "is_deleted": "boolean",
    **dict.fromkeys(DESTINATION_COLUMNS, "string"),
}

LANDED_FILES_SCHEMA = {
    "source_file": "string",
    "landed_at": "timestamp_ntz",
    "payload": "string",
}

# File metadata for a landing folder, from a directory listing, storage inventory or event notifications.
FILE_LISTING_SCHEMA = {
    "source_file": "string",
    "landed_at": "timestamp_ntz",
    "n_bytes": "bigint",
}

INVOICE_FACTS_SCHEMA = {
    "invoice_id": "bigint",
    "account_id": "bigint",
    "country": "string",
    "invoice_date": "date",
    "terms_days": "int",
    "paid_date": "date",
    "amount": "decimal(14,2)",
}

ORDERS_SCHEMA = {
    "o_orderkey": "bigint",
    "o_totalprice": "double",
    "o_orderdate": "timestamp_ntz",
}


def get_varchar_lengths(schema: Mapping[str, str]) -> dict[str, int]:
    """Return the maximum length of each ``varchar`` column."""
    return {
        name: int(data_type[len("varchar(") : -1])
        for name, data_type in schema.items()
        if data_type.startswith("varchar(")
    }


def varchar_to_string(schema: Mapping[str, str]) -> dict[str, str]:
    """Replace ``varchar`` types with ``string``, since only tables support ``varchar`` lengths, not DataFrames."""
    return {**schema, **dict.fromkeys(get_varchar_lengths(schema), "string")}


def to_schema_ddl(schema: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{quote(name)} {data_type}"
        for name, data_type in varchar_to_string(schema).items()
    )
