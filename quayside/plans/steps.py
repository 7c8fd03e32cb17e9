"""Steps for loading a single catalog table, to be called individually by a scheduler.

Each step takes string arguments and returns a JSON-serializable dictionary.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.audit.ledger import Ledger
from quayside.audit.requests import (
    BY_VERSION,
    NO_ERROR,
    SUCCESS,
    filter_invalid_requests,
    build_run_contexts,
)
from quayside.audit.runs import MASTER
from quayside.audit.stamps import TASK_ROW_COUNTS_SCHEMA, count_table_rows_by_task
from quayside.functions.text import quote
from quayside.functions.times import time_or_now, timestamp_ntz_literal
from quayside.schemas import (
    CLOSE_CALLS_SCHEMA,
    DESTINATION_COLUMNS,
    FAILURE_CALLS_SCHEMA,
    RUN_REQUESTS_SCHEMA,
    SOURCE_COLUMNS,
)
from quayside.sources.datasets import create_local_dataframe
from quayside.sources.locations import Location
from quayside.sources.tables import Table, Warehouse

Arguments = Mapping[str, str | None]
StepResult = dict[str, Any]

_STATEMENT_PATH_ARGUMENTS = ("sql_container", "sql_directory", "sql_insert_file_name")


class InvalidRequest(ValueError):
    """Raised when a run cannot be opened because its request is invalid."""


def run_sql_step(
    spark: SparkSession,
    statement_path: str,
    parameters: Mapping[str, Any] | None = None,
) -> StepResult:
    """Execute the Spark SQL statement in a file to completion, discarding any result rows. Errors propagate.

    ``:name`` markers are bound as query parameters, never interpolated into the SQL text. Use
    ``IDENTIFIER(:name)`` to parameterize a table name.
    """
    result = spark.sql(
        Location(spark, statement_path).read_text(), args=dict(parameters or {})
    )
    if result.columns:
        result.write.format("noop").mode("append").save()
    return {"Status": SUCCESS, "ErrorMessage": NO_ERROR}


class LoadSteps:
    """Opens, closes and logs failures for individual runs that load warehouse tables.

    The destination table must have an ``etl_task_key`` column. It must exist, except for Master runs.
    """

    def __init__(self, warehouse: Warehouse, ledger: Ledger):
        self._warehouse = warehouse
        self._ledger = ledger
        self._spark = warehouse.spark

    def start_run(self, arguments: Arguments, at: datetime | None = None) -> StepResult:
        """Open a run from the request arguments and return its run context."""
        request = self._one_row(RUN_REQUESTS_SCHEMA, arguments, request_id=0)
        context_row = build_run_contexts(
            self._ledger.start_runs(request, self._counts(arguments), at)
        ).first()
        if context_row is None:
            raise InvalidRequest(
                f"No run was opened: {filter_invalid_requests(request).first().reason}."
            )
        return json.loads(context_row.context)

    def end_run(
        self, arguments: Arguments, at: datetime | None = None, *, end_version: int = 0
    ) -> StepResult:
        """Close the run ``task_key``, recording its destination row counts and end change version."""
        call = self._one_row(
            CLOSE_CALLS_SCHEMA, arguments, call_id=0, called_at=time_or_now(at)
        )
        return _build_status_result(
            arguments,
            self._ledger.end_runs(
                call, self._counts(arguments), end_version=end_version
            ),
        )

    def log_failure(
        self, arguments: Arguments, at: datetime | None = None
    ) -> StepResult:
        """Log ``message`` for the run ``task_key``. If it is rejected, return an error status instead of raising."""
        call = self._one_row(
            FAILURE_CALLS_SCHEMA, arguments, call_id=0, called_at=time_or_now(at)
        )
        return _build_status_result(arguments, self._ledger.log.log_failures(call))

    def run_load(
        self,
        arguments: Arguments,
        statement_root: str,
        parameters: Mapping[str, Any] | None = None,
        at: datetime | None = None,
        *,
        version_column: str | None = None,
    ) -> StepResult:
        """Open a run, execute the requested SQL statement, close the run and return its context.

        The statement is read from ``<statement_root>/<sql_container>/<sql_directory>/<sql_insert_file_name>``.
        Besides ``parameters``, it can use ``:target``, ``:task_key``, ``:cdc_min_date``, ``:cdc_max_date``,
        ``:sys_change_version_start``, ``:source_db``, ``:source_schema`` and ``:source_tbl``. On failure, the
        error is logged and re-raised, and the run is left open so the next run reprocesses the same CDC window.

        A version-based load must specify the destination's ``version_column``. The run's end version is the
        maximum of that column over the rows written, and is never lower than its start version.
        """
        if arguments.get("cdc_type") == str(BY_VERSION) and not version_column:
            raise InvalidRequest(
                "No run was opened: a load by change version needs its version column."
            )
        context = self.start_run(arguments, at)
        run_arguments = {
            "task_key": str(context["TaskKey"]),
            "task_name": context["TaskName"],
        }
        statement_path = "/".join(
            [
                statement_root.rstrip("/"),
                *filter(None, map(arguments.get, _STATEMENT_PATH_ARGUMENTS)),
            ]
        )
        try:
            run_sql_step(
                self._spark,
                statement_path,
                {**self._run_parameters(arguments, context), **(parameters or {})},
            )
            end_version = (
                self._version_reached(arguments, context, version_column)
                if version_column
                else 0
            )
            destination_arguments = {
                name: arguments.get(name)
                for name in (*DESTINATION_COLUMNS, "source_type")
            }
            self.end_run(
                {**run_arguments, **destination_arguments}, at, end_version=end_version
            )
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            self.log_failure(
                {
                    **run_arguments,
                    "pipeline_id": arguments.get("pipeline_run_id"),
                    "message": message,
                },
                at,
            )
            raise
        return context

    def _version_reached(
        self, arguments: Arguments, context: StepResult, version_column: str
    ) -> int:
        written_df = (
            self._destination(arguments)
            .read()
            .filter(F.col("etl_task_key") == context["TaskKey"])
        )
        return written_df.agg(
            F.greatest(
                F.max(quote(version_column)), F.lit(context["SYS_CHANGE_VERSION_START"])
            )
        ).first()[0]

    def _run_parameters(
        self, arguments: Arguments, context: StepResult
    ) -> dict[str, Any]:
        return {
            "target": self._destination(arguments).name,
            "task_key": context["TaskKey"],
            "cdc_min_date": timestamp_ntz_literal(
                datetime.fromisoformat(context["CDC_MIN_DATE"])
            ),
            "cdc_max_date": timestamp_ntz_literal(
                datetime.fromisoformat(context["CDC_MAX_DATE"])
            ),
            "sys_change_version_start": context["SYS_CHANGE_VERSION_START"],
            **{name: arguments[name] for name in SOURCE_COLUMNS},
        }

    def _one_row(
        self, schema: Mapping[str, str], arguments: Arguments, **extra_values: Any
    ) -> DataFrame:
        unknown_arguments = sorted(set(arguments) - set(schema))
        if unknown_arguments:
            raise ValueError(f"Unknown arguments: {', '.join(unknown_arguments)}.")
        return create_local_dataframe(
            self._spark, [{**arguments, **extra_values}], schema
        )

    def _destination(self, arguments: Arguments) -> Table:
        """Resolve the destination table by exact name, falling back to lowercase since SQL is case-insensitive."""
        database, schema, name = (arguments[column] for column in DESTINATION_COLUMNS)
        exact_match = self._warehouse.table(database, schema, name)
        return (
            exact_match
            if exact_match.exists()
            else self._warehouse.table(database, schema, name.lower())
        )

    def _counts(self, arguments: Arguments) -> DataFrame:
        destination_key = tuple(arguments.get(name) for name in DESTINATION_COLUMNS)
        if None in destination_key or (
            arguments.get("source_type") == MASTER
            and not self._destination(arguments).exists()
        ):
            return create_local_dataframe(self._spark, [], TASK_ROW_COUNTS_SCHEMA)
        return count_table_rows_by_task(
            self._destination(arguments).read(), destination_key
        )


def _build_status_result(arguments: Arguments, status_df: DataFrame) -> StepResult:
    status_row = status_df.first()
    return {
        "TaskName": arguments.get("task_name"),
        "TaskKey": arguments.get("task_key"),
        "Status": status_row.status,
        "ErrorMessage": status_row.error_message,
    }
