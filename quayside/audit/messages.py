"""The persistent log of failure messages."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.requests import FAILURE, NO_ERROR, SUCCESS
from quayside.functions.text import fully_matches
from quayside.functions.times import time_or_now, timestamp_ntz_literal
from quayside.operators.ordered import assign_sequential_keys, get_max_key
from quayside.schemas import (
    ETL_MESSAGE_LOG_SCHEMA,
    get_varchar_lengths,
    varchar_to_string,
)
from quayside.sources.tables import Table

logger = logging.getLogger(__name__)

FAILURE_TYPE = "FAILURE"

# Default value of ``message_location``, which records where a message originated.
DEFAULT_LOCATION = "ADF"


def failure_calls(
    runs: DataFrame, call_id_column: str, message: Column, at: datetime | None = None
) -> DataFrame:
    """Build a call to log ``message`` for each run. Requires ``task_key``, ``task_name`` and ``pipeline_run_id``."""
    return runs.select(
        F.col(call_id_column).alias("call_id"),
        F.col("pipeline_run_id").alias("pipeline_id"),
        F.col("task_key").cast("string"),
        "task_name",
        message.alias("message"),
        timestamp_ntz_literal(time_or_now(at)).alias("called_at"),
    )


class MessageLog:
    """An append-only message table with sequential keys that continue from the highest stored key."""

    def __init__(self, table: Table, location: str = DEFAULT_LOCATION):
        self.table, self._location = table, location

    def read(self) -> DataFrame:
        """Return all messages."""
        return self.table.read()

    def import_history(self, messages: DataFrame) -> None:
        """Import rows from another log, truncating long text and skipping keys that already exist."""
        self.table.append(
            _truncate_to_max_lengths(messages).join(
                self.read(), "message_log_key", "left_anti"
            )
        )

    def log_failures(self, calls: DataFrame) -> DataFrame:
        """Append failure calls in ``call_id`` order, and return a response with the log row for each distinct call.

        A call that cannot be logged gets a ``Failure`` status instead of raising, so a logging error
        never masks the original error being reported.
        """
        has_valid_key = fully_matches("task_key", "-?[0-9]{1,18}")
        try:
            logged_messages = self._append(calls.filter(has_valid_key).distinct())
        except Exception as error:
            logger.exception("The message log could not be written.")
            return _build_error_responses(
                calls, f"The message log could not be written: {error}"
            )
        success_responses = logged_messages.select(
            "call_id",
            F.lit(SUCCESS).alias("status"),
            F.lit(NO_ERROR).alias("error_message"),
            *ETL_MESSAGE_LOG_SCHEMA,
        )
        return success_responses.union(
            _build_error_responses(
                calls.filter(~has_valid_key), "The task key is not a number"
            )
        )

    @contextmanager
    def reporting_errors(
        self, runs: DataFrame, at: datetime | None = None
    ) -> Iterator[None]:
        """Log any exception raised in the block once per run, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.log_failures(
                failure_calls(
                    runs, "task_key", F.lit(f"{type(error).__name__}: {error}"), at
                )
            )
            raise

    def _append(self, calls: DataFrame) -> DataFrame:
        messages = calls.select(
            "call_id",
            F.col("pipeline_id").alias("pipeline_run_id"),
            F.col("task_key").try_cast("bigint").alias("task_key"),
            "task_name",
            F.lit(FAILURE_TYPE).alias("message_type"),
            F.col("called_at").alias("message_date"),
            F.lit(self._location).alias("message_location"),
            "message",
        )
        max_key = get_max_key(self.read(), "message_log_key")
        log_rows = assign_sequential_keys(
            _truncate_to_max_lengths(messages),
            ["call_id"],
            "message_log_key",
            after=max_key,
        )
        self.table.append(log_rows)
        return log_rows


def _truncate_to_max_lengths(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            name: F.substring(name, 1, n)
            for name, n in get_varchar_lengths(ETL_MESSAGE_LOG_SCHEMA).items()
        }
    )


def _build_error_responses(calls: DataFrame, error_message: str) -> DataFrame:
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in varchar_to_string(ETL_MESSAGE_LOG_SCHEMA).items()
    }
    status_columns = {"status": F.lit(FAILURE), "error_message": F.lit(error_message)}
    return calls.select("call_id").distinct().withColumns(status_columns | null_columns)
