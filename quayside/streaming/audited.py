"""Append a stream to a table with audit columns, recording one ledger run per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.audit.ledger import Ledger
from quayside.audit.requests import BY_DATE
from quayside.audit.runs import is_success
from quayside.audit.stamps import (
    DEFAULT_USER,
    TASK_ROW_COUNTS_SCHEMA,
    with_audit_columns,
)
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.schemas import (
    DESTINATION_COLUMNS,
    ROUTE_COLUMNS,
    RUN_REQUESTS_SCHEMA,
    SOURCE_COLUMNS,
    AUDIT_COLUMNS_SCHEMA,
)
from quayside.sources.datasets import create_local_dataframe
from quayside.sources.tables import Partitioning, Warehouse
from quayside.streaming.options import StreamOptions


class AuditedAppendSink:
    """A ``foreachBatch`` sink that appends each micro-batch, with audit columns, under its own ledger run.

    Each run is identified by the query ID and batch ID, and writes to its own partition of the target.
    A replayed batch reuses its run and overwrites that partition, unless the run was already closed.
    Only that partition is counted; the row count for earlier batches comes from the ledger.
    """

    def __init__(
        self,
        ledger: Ledger,
        warehouse: Warehouse,
        source: tuple[str, str, str],
        destination: tuple[str, str, str],
        columns: Mapping[str, str],
        *,
        user: str = DEFAULT_USER,
    ):
        self.ledger = ledger
        run_partitioning = Partitioning("task_key", F.col("etl_task_key"))
        self.target = warehouse.table(*destination).create(
            {**columns, **AUDIT_COLUMNS_SCHEMA}, partitioning=run_partitioning
        )
        self._destination, self._user = destination, user
        self._request = {
            "request_id": 0,
            **dict(zip(ROUTE_COLUMNS, (*source, *destination), strict=True)),
            "task_name": f"stream {destination[-1]}",
            "cdc_type": str(BY_DATE),
            "source_type": "Stream",
        }

    def start(self, changes_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the streaming query that loads ``changes_df`` into the target table."""
        return options.start(
            changes_df.sparkSession,
            changes_df.writeStream.foreachBatch(self._load_batch),
        )

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pipeline_run_id = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        spark = self.ledger.spark
        is_current_batch = F.col("pipeline_run_id") == pipeline_run_id
        destination = dict(zip(DESTINATION_COLUMNS, self._destination, strict=True))
        runs_df = self.ledger.runs(**destination)
        latest_row_count = F.max_by(
            "target_final_row_count", F.when(is_success(), F.col("task_key"))
        )
        n_opened, n_closed, n_existing = runs_df.agg(
            F.count_if(is_current_batch),
            F.count_if(is_current_batch & is_success()),
            zero_if_null(latest_row_count),
        ).first()
        if n_closed:
            return
        row_counts_df = create_local_dataframe(
            spark, [{**destination, "n_rows": n_existing}], TASK_ROW_COUNTS_SCHEMA
        )
        request_df = create_local_dataframe(
            spark,
            [{**self._request, "pipeline_run_id": pipeline_run_id}],
            RUN_REQUESTS_SCHEMA,
        )
        source = {name: self._request[name] for name in SOURCE_COLUMNS}
        run_df = (
            checkpoint_rows(runs_df.filter(is_current_batch))
            if n_opened
            else self.ledger.open_runs(request_df, row_counts_df, **source)
        )
        task_key, started_at = run_df.select("task_key", "execution_start_date").first()
        with self.ledger.log.reporting_errors(run_df):
            self.target.replace(
                with_audit_columns(
                    batch_df,
                    F.lit(task_key),
                    timestamp_ntz_literal(started_at),
                    self._user,
                ),
                [task_key],
            )
            n_written = self.target.read([task_key]).count()
            count_columns = {
                "extract_row_count": F.lit(n_written),
                "target_final_row_count": F.lit(n_existing + n_written),
            }
            self.ledger.close_runs(run_df.withColumns(count_columns), None)

    def rows_with_runs(self) -> DataFrame:
        """Return the loaded rows joined with their run's success flag and recorded row count."""
        run_status_df = self.ledger.runs().select(
            "task_key", "successful_processing_ind", "extract_row_count"
        )
        run_status_df = run_status_df.toDF(
            "etl_task_key", "run_succeeded", "run_extract_row_count"
        )
        return lookup(self.target.read(), run_status_df, ["etl_task_key"])
