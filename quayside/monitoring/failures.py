"""Load failure reports. Messages are pre-aggregated per run before being joined to the audit table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.runs import filter_load_runs, with_run_state
from quayside.operators.ordered import with_running_aggregates, running_min
from quayside.schemas import ROUTE_COLUMNS, SOURCE_COLUMNS

# Each pattern captures the value after the first occurrence of its label in a message.
ERROR_PATTERNS = {
    "error_code": "Code: ([0-9]*)",
    "error_state": "State: ([A-Za-z0-9]*)",
}


def with_error_codes(messages: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``error_state``; each is null if its label is missing or has no value."""
    extracted = {
        name: F.regexp_extract("message", pattern, 1)
        for name, pattern in ERROR_PATTERNS.items()
    }
    return messages.withColumns(
        {name: F.nullif(value, F.lit("")) for name, value in extracted.items()}
    )


def summarize_messages(messages: DataFrame, *group_by: str) -> DataFrame:
    """Return the message count, first and last message date, and ``latest`` message for each group."""
    return messages.groupBy(*group_by).agg(
        F.count("*").alias("n_messages"),
        F.min("message_date").alias("first_message_date"),
        F.max("message_date").alias("last_message_date"),
        F.max(F.struct("message_date", "message_log_key", "message")).alias("latest"),
    )


def summary_rollup_aggregates(*extra_counts: Column) -> list[Column]:
    """Return the aggregates that roll up message summaries, with ``extra_counts`` placed after ``n_messages``."""
    return [
        F.sum("n_messages").alias("n_messages"),
        *extra_counts,
        F.min("first_message_date").alias("first_message_date"),
        F.max("last_message_date").alias("last_message_date"),
    ]


def failure_report(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return message counts and the latest message per task name and source (null if no run matches)."""
    return (
        summarize_messages(messages, "task_key", "task_name")
        .join(
            runs.select("task_key", *SOURCE_COLUMNS, F.lit(True).alias("is_run")),
            "task_key",
            "left",
        )
        .groupBy("task_name", *SOURCE_COLUMNS)
        .agg(
            *summary_rollup_aggregates(F.count("is_run").alias("n_runs")),
            F.max("latest")["message"].alias("last_message"),
        )
    )


def failure_codes(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Count messages and distinct sources for each combination of error code and state."""
    return (
        summarize_messages(with_error_codes(messages), "task_key", *ERROR_PATTERNS)
        .join(
            runs.select("task_key", F.struct(*SOURCE_COLUMNS).alias("source")),
            "task_key",
            "left",
        )
        .groupBy(*ERROR_PATTERNS)
        .agg(*summary_rollup_aggregates(F.count_distinct("source").alias("n_sources")))
    )


def failure_streaks(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each streak of consecutive unsuccessful runs per route, with the successful run that ended it.

    Streaks are identified by grouping unsuccessful runs on their next successful run (gaps and islands).
    """
    order_by = ["execution_start_date", "task_key"]
    state = F.col("state")
    run_states = with_run_state(filter_load_runs(runs), messages).select(
        *ROUTE_COLUMNS, *order_by, "execution_stop_date", "state"
    )
    recovery_candidate = F.when(
        state == "success", F.struct(*order_by, "execution_stop_date")
    )
    streaks = (
        with_running_aggregates(
            run_states,
            ROUTE_COLUMNS,
            order_by,
            descending=True,
            recovery=running_min(recovery_candidate),
        )
        .filter(state != "success")
        .groupBy(*ROUTE_COLUMNS, "recovery")
        .agg(
            F.min(F.struct(*order_by)).alias("opener"),
            F.count("*").alias("n_runs"),
            F.count_if(state == "failed").alias("n_logged"),
        )
    )
    return streaks.select(
        F.col("opener.task_key").alias("first_task_key"),
        *ROUTE_COLUMNS,
        F.col("opener.execution_start_date").alias("started_at"),
        "n_runs",
        "n_logged",
        F.col("recovery.task_key").alias("recovery_task_key"),
        F.col("recovery.execution_stop_date").alias("recovered_at"),
    )
