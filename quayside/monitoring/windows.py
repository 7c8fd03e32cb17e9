"""CDC window continuity and data freshness checks for each source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.audit.checkpoints import get_last_successful_runs, window_start_date
from quayside.audit.runs import is_success, filter_load_runs, filter_successful_runs
from quayside.functions.times import (
    MIN_TIMESTAMP,
    seconds_between,
    timestamp_ntz_literal,
)
from quayside.operators.joins import LookupTable
from quayside.operators.ordered import with_previous
from quayside.schemas import SOURCE_COLUMNS


def window_gaps_and_overlaps(runs: DataFrame) -> DataFrame:
    """Find successful runs whose CDC window does not start where the source's previous successful window ended."""
    windows = filter_successful_runs(filter_load_runs(runs)).select(
        "task_key", *SOURCE_COLUMNS, "cdc_min_date", "cdc_max_date"
    )
    windows_with_previous = with_previous(
        windows,
        SOURCE_COLUMNS,
        ["cdc_max_date", "task_key"],
        ["task_key", "cdc_max_date"],
    )
    start = F.col("cdc_min_date")
    previous_end = F.col("previous_cdc_max_date")
    is_full_load = start == timestamp_ntz_literal(MIN_TIMESTAMP)
    return windows_with_previous.filter(start != previous_end).select(
        "task_key",
        *SOURCE_COLUMNS,
        "previous_task_key",
        F.when(start > previous_end, "gap")
        .when(is_full_load, "full_load")
        .otherwise("overlap")
        .alias("finding"),
        F.least(start, previous_end).alias("from_time"),
        F.greatest(start, previous_end).alias("to_time"),
    )


def source_freshness(runs: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Report each source's checkpoint lag at ``as_of``, the runs attempted since its last success, and its pending changes."""
    checkpoints = get_last_successful_runs(
        runs, SOURCE_COLUMNS, ["cdc_max_date"]
    ).select(*SOURCE_COLUMNS, "cdc_max_date", "execution_stop_date")
    checkpoint_lookup = LookupTable(
        checkpoints.toDF(*SOURCE_COLUMNS, "loaded_until", "stopped"), SOURCE_COLUMNS
    )
    now = timestamp_ntz_literal(as_of)

    is_after_last_success = F.isnull("stopped") | (
        ~is_success() & (F.col("execution_start_date") > F.col("stopped"))
    )
    run_outcomes = runs.select(
        *SOURCE_COLUMNS,
        "execution_start_date",
        "execution_stop_date",
        "successful_processing_ind",
    )
    attempts = checkpoint_lookup.join(run_outcomes).select(
        *SOURCE_COLUMNS, "loaded_until", is_after_last_success.alias("is_since")
    )

    # Null out non-pending changes instead of filtering them, so a source with nothing pending still appears in the result.
    is_pending = (F.col("modified_at") > window_start_date("loaded_until")) & (
        F.col("modified_at") <= now
    )
    change_columns = ("change_id", "modified_at")
    pending_changes = checkpoint_lookup.join(
        changes.select(*SOURCE_COLUMNS, *change_columns)
    ).select(
        *SOURCE_COLUMNS,
        *(F.when(is_pending, F.col(name)).alias(name) for name in change_columns),
    )
    return (
        attempts.unionByName(pending_changes.distinct(), allowMissingColumns=True)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.max("loaded_until").alias("loaded_until"),
            (seconds_between(F.max("loaded_until"), now).cast("double") / 3600).alias(
                "hours_behind"
            ),
            F.count_if("is_since").alias("n_runs_since"),
            F.count("change_id").alias("n_pending"),
            F.min("modified_at").alias("oldest_pending"),
        )
    )
