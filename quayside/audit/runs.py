"""Read, normalize and filter run records from the audit ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import fully_matches
from quayside.functions.times import seconds_between
from quayside.schemas import SOURCE_COLUMNS
from quayside.sources.datasets import read_dataset

SHORT_NAMES = {
    "primary_source_database_name": "source_db",
    "primary_source_schema_name": "source_schema",
    "primary_source_table_name": "source_tbl",
    "destination_database_name": "dest_db",
    "destination_schema_name": "dest_schema",
    "destination_table_name": "dest_tbl",
    "destination_object_view_name": "dest_view",
}

# Source type of an orchestration run, which triggers other runs and loads no data itself.
MASTER = "Master"


def shorten_column_names(ledger_df: DataFrame) -> DataFrame:
    """Rename the ledger's source and destination columns to the short names used by other tables."""
    return ledger_df.withColumnsRenamed(SHORT_NAMES)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read runs from the ``etl_task`` dataset in ``data_dir``."""
    return shorten_column_names(read_dataset(spark, data_dir, "etl_task"))


def is_master() -> Column:
    """Return true if a run, request or call has the Master source type. A null source type gives false."""
    return F.equal_null("source_type", F.lit(MASTER))


def is_success() -> Column:
    """Return true if a run has its success flag set and a stop time. The result is never null."""
    return F.equal_null("successful_processing_ind", F.lit(True)) & F.isnotnull(
        "execution_stop_date"
    )


def duration_seconds() -> Column:
    """Return the exact duration of a run in seconds."""
    return seconds_between(F.col("execution_start_date"), F.col("execution_stop_date"))


def parse_task_key(col_name: str) -> Column:
    """Strictly parse a string column as a task key. Values like ``'07'``, ``' 7'`` or ``'undefined'`` give null."""
    return F.when(
        fully_matches(col_name, "0|-?[1-9][0-9]*"), F.col(col_name).try_cast("bigint")
    )


def filter_successful_runs(
    runs: DataFrame, source: Sequence[str] | None = None
) -> DataFrame:
    """Return successful runs, optionally limited to one ``(db, schema, table)`` source."""
    if source is not None:
        for name, value in zip(SOURCE_COLUMNS, source, strict=True):
            runs = runs.filter(F.col(name) == value)
    return runs.filter(is_success())


def filter_load_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that load data, excluding Master runs."""
    return runs.filter(~is_master())


def with_run_state(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Add a ``state`` column: ``success``, otherwise ``failed`` if the run has a log message, otherwise ``open``.

    The log is needed because failed and in-progress runs both remain open in the ledger.
    """
    logged_tasks = messages.select(
        "task_key", F.lit(True).alias("is_logged")
    ).distinct()
    state = (
        F.when(is_success(), "success")
        .when(F.col("is_logged"), "failed")
        .otherwise("open")
    )
    return (
        runs.join(logged_tasks, "task_key", "left")
        .withColumn("state", state)
        .drop("is_logged")
    )


def filter_failed_runs(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return runs that have not succeeded and have a log message."""
    return with_run_state(runs.filter(~is_success()), messages).filter(
        "state = 'failed'"
    )
