"""The persistent run ledger.

Run starts and completions are appended to separate tables behind the ``etl_task`` view, so recording a run
never rewrites history. Every method processes runs in batches of any size. A ledger supports only one writer
at a time, because new keys continue from the highest stored key. ``at`` always defaults to the current time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit import closing
from quayside.audit.checkpoints import (
    get_source_checkpoints,
    window_start_date,
    window_start_version,
)
from quayside.audit.messages import DEFAULT_LOCATION, MessageLog
from quayside.audit.requests import (
    filter_invalid_requests,
    is_full_load,
    filter_valid_requests,
)
from quayside.audit.runs import SHORT_NAMES, shorten_column_names, is_master
from quayside.functions.times import time_or_now, timestamp_ntz_literal
from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import LookupTable
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import assign_sequential_keys, get_max_key
from quayside.schemas import (
    DESTINATION_COLUMNS,
    ETL_MESSAGE_LOG_SCHEMA,
    ETL_TASK_SCHEMA,
    RUN_REQUESTS_SCHEMA,
    SOURCE_COLUMNS,
)
from quayside.session import run_concurrently
from quayside.sources.tables import Warehouse

DEFAULT_DATABASE = "dw"

_REJECTED_REQUESTS_SCHEMA = {
    **RUN_REQUESTS_SCHEMA,
    "reason": "string",
    "rejected_at": "timestamp_ntz",
}
_LONG_NAMES = {short: long for long, short in SHORT_NAMES.items()}


class Ledger:
    """The audit tables in ``<database>__audit``: the runs, their message ``log`` and the rejected requests.

    ``checkpoint_by`` lists the columns that checkpoints are grouped by. By default, all destinations of a
    source share one checkpoint; pass ``ROUTE_COLUMNS`` to track a separate checkpoint per destination.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        database: str = DEFAULT_DATABASE,
        *,
        checkpoint_by: Sequence[str] = SOURCE_COLUMNS,
        message_location: str = DEFAULT_LOCATION,
    ):
        self.spark = warehouse.spark
        self._checkpoint_by = checkpoint_by
        namespace = warehouse.namespace(f"{database}__audit")
        self._starts = namespace.table("etl_task_start")
        self._closes = namespace.table("etl_task_close")
        self.etl_task = namespace.table("etl_task")
        self.log = MessageLog(namespace.table("etl_message_log"), message_location)
        self.rejected_requests = namespace.table("rejected_requests")

    def create(self, *, replace: bool = False) -> Ledger:
        """Create the audit tables. Existing data is preserved unless ``replace`` is set."""
        self._starts.create(ETL_TASK_SCHEMA, replace=replace)
        self._closes.create(closing.COMPLETIONS_SCHEMA, replace=replace)
        self.log.table.create(ETL_MESSAGE_LOG_SCHEMA, replace=replace)
        self.rejected_requests.create(_REJECTED_REQUESTS_SCHEMA, replace=replace)
        self.etl_task.create_view(
            closing.CURRENT_LEDGER_SQL.format(
                starts=self._starts.name, closes=self._closes.name
            )
        )
        return self

    def import_history(self, ledger_rows: DataFrame) -> None:
        """Import rows from another ledger, skipping task keys that already exist."""
        self._starts.append(
            ledger_rows.join(self._starts.read(), "task_key", "left_anti")
        )

    def runs(self, **values: Column | str) -> DataFrame:
        """Return the current state of all runs, optionally filtered by start record values, e.g. ``dest_tbl="people"``.

        The filters are pushed down to the scan, and only the completion records of matching runs are aggregated.
        """
        if not values:
            return shorten_column_names(self.etl_task.read())
        starts = self._starts.read()
        for name, value in values.items():
            starts = starts.filter(F.col(_LONG_NAMES.get(name, name)) == value)
        return shorten_column_names(
            closing.apply_completions(
                starts, self._closes.read().join(starts, "task_key", "left_semi")
            )
        )

    def start_runs(
        self, requests: DataFrame, row_counts: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Open runs for the valid requests with :meth:`open_runs`, and quarantine the invalid requests."""
        at = time_or_now(at)
        opened_runs, _ = run_concurrently(
            self.spark,
            lambda: self.open_runs(requests, row_counts, at),
            lambda: self.set_aside_invalid(requests, at),
        )
        return opened_runs

    def set_aside_invalid(
        self, requests: DataFrame, at: datetime | None = None
    ) -> None:
        """Append invalid requests to ``rejected_requests``, each with its rejection reason."""
        self.rejected_requests.append(
            filter_invalid_requests(requests).withColumn(
                "rejected_at", timestamp_ntz_literal(time_or_now(at))
            )
        )

    def open_runs(
        self,
        requests: DataFrame,
        row_counts: DataFrame,
        at: datetime | None = None,
        **source_filters: str,
    ) -> DataFrame:
        """Open a run for every valid request, assigning task keys in ``request_id`` order.

        A run's CDC window extends from its checkpoint to ``at``; a full load starts at ``MIN_TIMESTAMP``.
        ``row_counts`` holds target row counts by destination and task key. Returns the requests with their task
        key, window and initial row count, as a snapshot of the stored rows that later loads do not affect.

        Checkpoints are computed only for the requested sources. Pass source column values common to all
        requests as ``source_filters`` to also let the scan skip the history of other sources.
        """
        key_columns = self._checkpoint_by
        now = timestamp_ntz_literal(time_or_now(at))
        history = self.runs(**source_filters).join(
            requests.select(*key_columns), list(key_columns), "left_semi"
        )
        watermarks = get_source_checkpoints(history, key_columns).select(
            *key_columns, "cdc_max_date", "sys_change_version_end"
        )
        checkpoints, initial_counts, max_key = run_concurrently(
            self.spark,
            lambda: LookupTable(
                watermarks.toDF(*key_columns, "loaded_until", "loaded_version"),
                key_columns,
            ),
            lambda: LookupTable(
                row_counts.groupBy(*DESTINATION_COLUMNS).agg(
                    F.sum("n_rows").alias("n_rows")
                ),
                DESTINATION_COLUMNS,
            ),
            lambda: get_max_key(self._starts.read(), "task_key"),
        )
        new_runs = initial_counts.join(
            checkpoints.join(filter_valid_requests(requests))
        ).withColumns(
            {
                "execution_start_date": now,
                "cdc_min_date": window_start_date(
                    F.when(~is_full_load(), F.col("loaded_until"))
                ),
                "cdc_max_date": now,
                "sys_change_version_start": window_start_version("loaded_version"),
                "target_initial_row_count": zero_if_null("n_rows"),
            }
        )
        new_runs = new_runs.drop("loaded_until", "loaded_version", "n_rows")
        opened_runs = assign_sequential_keys(
            new_runs, ["request_id"], "task_key", after=max_key
        )
        null_columns = dict.fromkeys(
            (*closing.RESULT_COLUMNS, "successful_processing_ind"), F.lit(None)
        )
        start_records = opened_runs.withColumns(
            {**null_columns, "cdc_type": F.col("cdc_type").cast("bigint")}
        )
        self._starts.append(start_records.withColumnsRenamed(_LONG_NAMES))
        return opened_runs

    def close_runs(
        self,
        opened_runs: DataFrame,
        row_counts: DataFrame | None,
        at: datetime | None = None,
        *,
        end_version: Column | int = 0,
    ) -> None:
        """Close runs as successful, using the post-load target row counts by destination and task key.

        If ``row_counts`` is None, the runs must already have ``extract_row_count`` and ``target_final_row_count``.
        For version-based loads, ``end_version`` is the change version that each run reached.
        """
        if row_counts is not None:
            opened_runs = closing.LoadCounts(row_counts).add_to(
                opened_runs, F.col("task_key")
            )
        completions = opened_runs.select(
            "task_key",
            F.lit(None).cast("bigint").alias("call_id"),
            timestamp_ntz_literal(time_or_now(at)).alias("execution_stop_date"),
            F.lit(end_version).alias("sys_change_version_end"),
            *(
                F.when(is_master(), 0).otherwise(F.col(name)).alias(name)
                for name in closing.ROW_COUNT_COLUMNS
            ),
        )
        self._closes.append(completions)

    def end_runs(
        self, calls: DataFrame, row_counts: DataFrame, *, end_version: int = 0
    ) -> DataFrame:
        """Apply queued close calls and return their responses. A run's latest successful call takes precedence."""
        responses = checkpoint_rows(
            closing.process_close_calls(
                calls, self._starts.read(), row_counts, end_version
            )
        )
        self._closes.append(closing.extract_completions(responses))
        return responses

    def keep_only(self, runs: DataFrame) -> None:
        """Delete all runs whose ``task_key`` is not in ``runs``."""
        for table in (self._starts, self._closes):
            table.rewrite(lambda df: df.join(runs, "task_key", "left_semi"))

    def compact(self) -> None:
        """Compact the small files created by repeated appends, without changing any data."""
        tables = (self._starts, self._closes, self.log.table, self.rejected_requests)
        run_concurrently(self.spark, *(table.compact for table in tables))
