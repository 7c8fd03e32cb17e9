"""Audit columns that link target rows to the runs that wrote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.schemas import DESTINATION_COLUMNS, AUDIT_COLUMNS_SCHEMA

INSERT_AUDIT_COLUMNS = ("insert_task_key", "inserted_at", "inserted_by")

DEFAULT_USER = "loader"

TASK_ROW_COUNTS_SCHEMA = {
    **dict.fromkeys(DESTINATION_COLUMNS, "string"),
    "etl_task_key": "bigint",
    "n_rows": "bigint",
}


def with_audit_columns(
    df: DataFrame, task_key: Column, timestamp: Column, user: str = DEFAULT_USER
) -> DataFrame:
    """Add the insert and last-update audit columns to new rows, setting both from the same run."""
    return df.withColumns(
        dict(
            zip(
                AUDIT_COLUMNS_SCHEMA,
                2 * [task_key.cast("bigint"), timestamp, F.lit(user)],
                strict=True,
            )
        )
    )


def count_rows_by_task(target_df: DataFrame) -> DataFrame:
    """Count rows per destination and ``etl_task_key``. These counts are all the ledger needs from the target tables."""
    return target_df.groupBy(*DESTINATION_COLUMNS, "etl_task_key").agg(
        F.count("*").alias("n_rows")
    )


def count_table_rows_by_task(
    df: DataFrame, destination: tuple[str, str, str]
) -> DataFrame:
    """Count rows per ``etl_task_key`` for a single destination table."""
    return count_rows_by_task(
        df.select(*map(F.lit, destination), "etl_task_key").toDF(
            *DESTINATION_COLUMNS, "etl_task_key"
        )
    )
