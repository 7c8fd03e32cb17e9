"""Compute run completion records: stop time, rows written by the run, and the destination's total row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.requests import FAILURE, NO_ERROR, SUCCESS
from quayside.audit.runs import is_master, parse_task_key
from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import LookupTable
from quayside.schemas import DESTINATION_COLUMNS, ETL_TASK_SCHEMA
from quayside.session import run_concurrently

ROW_COUNT_COLUMNS = ("extract_row_count", "target_final_row_count")
RESULT_COLUMNS = ("execution_stop_date", "sys_change_version_end", *ROW_COUNT_COLUMNS)
COMPLETIONS_SCHEMA = {
    "task_key": "bigint",
    "call_id": "bigint",
    **{name: ETL_TASK_SCHEMA[name] for name in RESULT_COLUMNS},
}

# The 24-column ledger view: every started run, merged with its latest completion record.
CURRENT_LEDGER_SQL = """
SELECT
    task_key,
    parent_task_key,
    task_name,
    task_group,
    execution_start_date,
    coalesce(latest.execution_stop_date, execution_stop_date) AS execution_stop_date,
    cdc_type,
    cdc_min_date,
    cdc_max_date,
    sys_change_version_start,
    coalesce(latest.sys_change_version_end, sys_change_version_end) AS sys_change_version_end,
    primary_source_database_name,
    primary_source_schema_name,
    primary_source_table_name,
    target_initial_row_count,
    coalesce(latest.extract_row_count, extract_row_count) AS extract_row_count,
    coalesce(latest.target_final_row_count, target_final_row_count) AS target_final_row_count,
    source_type,
    destination_database_name,
    destination_schema_name,
    destination_table_name,
    destination_object_view_name,
    pipeline_run_id,
    IF(latest IS NULL, successful_processing_ind, true) AS successful_processing_ind
FROM {starts}
LEFT JOIN (
    SELECT
        task_key,
        max_by(
            struct(execution_stop_date, sys_change_version_end, extract_row_count, target_final_row_count),
            struct(execution_stop_date, call_id)
        ) AS latest
    FROM {closes}
    GROUP BY task_key
) USING (task_key)
"""


class LoadCounts:
    """Lookup table of target row counts by destination and task key."""

    def __init__(self, row_counts: DataFrame):
        # A null task key holds the destination's total, so one lookup table serves both per-run and total counts.
        rollup_key = F.explode(F.array_distinct(F.array("etl_task_key", F.lit(None))))
        sums = (
            row_counts.withColumn("stamp", rollup_key)
            .groupBy(*DESTINATION_COLUMNS, "stamp")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        self._sums = LookupTable(
            sums, [*DESTINATION_COLUMNS, "stamp"], nulls_match=True
        )

    def add_to(self, runs: DataFrame, task_key: Column) -> DataFrame:
        """Add ``extract_row_count`` and ``target_final_row_count``. Both are 0 for Master runs."""
        row_count = F.when(is_master(), 0).otherwise(zero_if_null("n_rows"))
        for name, join_key in (
            ("extract_row_count", task_key),
            ("target_final_row_count", F.lit(None).cast("bigint")),
        ):
            runs = (
                self._sums.join(runs.withColumn("stamp", join_key))
                .withColumn(name, row_count)
                .drop("stamp", "n_rows")
            )
        return runs


def process_close_calls(
    calls: DataFrame, runs: DataFrame, row_counts: DataFrame, end_version: int = 0
) -> DataFrame:
    """Return a response for each distinct close call, with its status and, on success, the results to record.

    A call fails if its task key matches no run, or if it is a non-Master call with an incomplete destination name.
    """
    known_runs, load_counts = run_concurrently(
        calls.sparkSession,
        lambda: LookupTable(
            runs.select("task_key", F.lit(True).alias("is_known")), ["task_key"]
        ),
        lambda: LoadCounts(row_counts),
    )
    joined_calls = known_runs.join(
        calls.distinct().withColumn("run_key", parse_task_key("task_key")),
        on=["run_key"],
    )
    validation_error = F.when(
        F.isnull("is_known"), "The ledger has no run with this task key"
    ).when(
        ~is_master() & F.concat(*DESTINATION_COLUMNS).isNull(),
        "The destination is not fully named",
    )
    version = F.lit(end_version).cast("bigint")
    validated_calls = load_counts.add_to(joined_calls, F.col("run_key")).withColumns(
        {
            "execution_stop_date": F.col("called_at"),
            "sys_change_version_end": version,
            "fault": validation_error,
        }
    )
    succeeded = F.isnull("fault")
    return validated_calls.select(
        "call_id",
        "task_key",
        "task_name",
        F.when(succeeded, SUCCESS).otherwise(FAILURE).alias("status"),
        F.coalesce("fault", F.lit(NO_ERROR)).alias("error_message"),
        *(F.when(succeeded, F.col(name)).alias(name) for name in RESULT_COLUMNS),
    )


def extract_completions(responses: DataFrame) -> DataFrame:
    """Return the completion records for the close calls that succeeded."""
    return (
        responses.filter(F.col("status") == SUCCESS)
        .withColumn("task_key", parse_task_key("task_key"))
        .select(*COMPLETIONS_SCHEMA)
    )


def apply_completions(ledger_rows: DataFrame, completions: DataFrame) -> DataFrame:
    """Return the ledger rows with the completion records applied, without persisting anything."""
    return ledger_rows.sparkSession.sql(
        CURRENT_LEDGER_SQL, starts=ledger_rows, closes=completions
    )
