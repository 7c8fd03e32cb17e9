"""Current and point-in-time checkpoints, which determine where a source's incremental load starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.runs import is_success, filter_successful_runs, with_run_state
from quayside.functions.rows import stack_rows
from quayside.functions.times import MIN_TIMESTAMP, timestamp_ntz_literal
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import with_running_aggregates, running_max
from quayside.schemas import ROUTE_COLUMNS, SOURCE_COLUMNS

NO_VERSION = -1

# The checkpoint is the successful run with the latest stop time. Ties are broken by the highest task key.
COMPLETION_ORDER = ("execution_stop_date", "task_key")

_UPPER_BOUNDS = ("cdc_max_date", "sys_change_version_end")


def window_start_date(checkpoint_date: Column | str) -> Column:
    """Return a date window's lower bound: the checkpoint's end date, or ``MIN_TIMESTAMP`` if there is none."""
    return F.coalesce(checkpoint_date, timestamp_ntz_literal(MIN_TIMESTAMP))


def window_start_version(checkpoint_version: Column | str) -> Column:
    """Return a version window's lower bound: the checkpoint's end version, or ``NO_VERSION`` if there is none."""
    return F.coalesce(checkpoint_version, F.lit(NO_VERSION))


def get_last_successful_runs(
    runs: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the task key, stop time and requested columns of the last successful run in each group."""
    successful_runs = filter_successful_runs(runs).select(
        *group_by, "task_key", "execution_stop_date", *columns
    )
    return latest_per_key(successful_runs, group_by, COMPLETION_ORDER, **aggregates)


def get_source_checkpoints(
    runs: DataFrame, group_by: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return the checkpoint and successful run count of each source with at least one successful run."""
    return get_last_successful_runs(
        runs, group_by, _UPPER_BOUNDS, n_successes=F.count("*")
    )


def get_destination_checkpoints(runs: DataFrame) -> DataFrame:
    """Compare each destination's own checkpoint with the checkpoint shared by all destinations of its source.

    ``would_skip`` flags destinations that would miss changes if they started from the shared checkpoint.
    """
    routes = checkpoint_rows(
        runs.groupBy(*ROUTE_COLUMNS).agg(F.max(_checkpoint_struct()).alias("own"))
    )
    sources = routes.groupBy(*SOURCE_COLUMNS).agg(
        F.max("own").alias("shared"), F.count("*").alias("n_destinations")
    )
    own_date = F.col("own.cdc_max_date")
    shared_date = F.col("shared.cdc_max_date")
    return lookup(routes, sources, SOURCE_COLUMNS).select(
        *ROUTE_COLUMNS,
        F.col("own.task_key").alias("own_task_key"),
        own_date.alias("own_cdc_max_date"),
        F.col("shared.task_key").alias("shared_task_key"),
        shared_date.alias("shared_cdc_max_date"),
        "n_destinations",
        (
            shared_date.isNotNull() & (own_date.isNull() | (own_date < shared_date))
        ).alias("would_skip"),
    )


def checkpoint_as_of(runs: DataFrame) -> DataFrame:
    """Return the checkpoint as of each run's start time, and whether it matches the run's stored lower bound.

    Start events and successful stop events are sorted by time, stops first on ties, and a running max
    tracks the latest stop. A run that stopped at or before its start time could match itself, in which
    case the checkpoint as of its own stop event is used instead.
    """
    events = runs.select(
        *SOURCE_COLUMNS,
        "task_key",
        "cdc_min_date",
        "execution_start_date",
        stack_rows(
            ("moment", "is_start", "offered"),
            ("execution_stop_date", False, _checkpoint_struct()),
            ("execution_start_date", True, None),
        ),
    ).filter("is_start OR offered IS NOT NULL")
    as_of_checkpoints = (
        with_running_aggregates(
            events,
            SOURCE_COLUMNS,
            ["moment", "is_start", "task_key"],
            seen=running_max("offered"),
        )
        .filter("moment <= execution_start_date")
        .groupBy("task_key", "cdc_min_date")
        .agg(
            F.max(
                F.when(F.col("seen.task_key") != F.col("task_key"), F.col("seen"))
            ).alias("seen")
        )
    )
    expected_date = window_start_date("seen.cdc_max_date")
    return as_of_checkpoints.select(
        "task_key",
        F.col("seen.task_key").alias("checkpoint_task_key"),
        expected_date.alias("expected_cdc_min_date"),
        window_start_version("seen.sys_change_version_end").alias(
            "expected_version_start"
        ),
        (F.col("cdc_min_date") == expected_date).alias("date_matches"),
    )


def get_latest_runs(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the lower bounds and state of each source's latest run by task key, regardless of outcome."""
    output_columns = [
        *SOURCE_COLUMNS,
        "task_key",
        "sys_change_version_start",
        "cdc_min_date",
    ]
    outcomes = runs.select(
        *output_columns, "successful_processing_ind", "execution_stop_date"
    )
    return with_run_state(
        latest_per_key(outcomes, SOURCE_COLUMNS, ["task_key"]), messages
    ).select(*output_columns, "state")


def _checkpoint_struct() -> Column:
    """Return a struct that sorts in completion order for successful runs, and null for all other runs."""
    return F.when(is_success(), F.struct(*COMPLETION_ORDER, *_UPPER_BOUNDS))
