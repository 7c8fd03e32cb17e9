"""Run activity reports: timing, duration and row volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.audit.runs import (
    duration_seconds,
    is_success,
    filter_load_runs,
    filter_successful_runs,
    with_run_state,
)
from quayside.calendars.dimension import DEFAULT_CALENDAR, Calendar
from quayside.functions.dates import is_weekday
from quayside.functions.rows import stack_rows
from quayside.operators.aggregates import zero_if_null, total
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import (
    with_lookback_columns,
    with_running_aggregates,
    running_count,
)
from quayside.schemas import ROUTE_COLUMNS, SOURCE_COLUMNS
from quayside.session import run_concurrently

_BATCH_KEY = "pipeline_run_id"
_DURATION_PERCENTILES = {"median_seconds": 50, "p95_seconds": 95}


def run_outcomes(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each run's CDC window, success flag, final row counts and number of logged messages."""
    message_counts = messages.groupBy("task_key").agg(F.count("*").alias("n_messages"))
    return runs.join(message_counts, "task_key", "left").select(
        "task_key",
        *SOURCE_COLUMNS,
        "cdc_max_date",
        "cdc_min_date",
        "successful_processing_ind",
        "extract_row_count",
        "target_final_row_count",
        zero_if_null("n_messages").alias("n_messages"),
    )


def run_statistics(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return run counts by state, rows extracted and the exact median and p95 duration for each route.

    Successful runs are ranked by duration within each route and percentiles are selected by nearest
    rank, which avoids collecting all of a route's durations in a single partition.
    """
    state = F.col("state")
    runs_by_route = with_run_state(runs, messages).groupBy(*ROUTE_COLUMNS)
    outcome_counts = runs_by_route.agg(
        F.count("*").alias("n_runs"),
        F.count_if(state == "success").alias("n_successes"),
        F.count_if(state == "failed").alias("n_failed"),
        F.count_if(state == "open").alias("n_open"),
        _rows_extracted(),
    )
    durations = filter_successful_runs(runs).select(
        *ROUTE_COLUMNS, "task_key", duration_seconds().alias("seconds")
    )
    route_stats, ranked_durations = run_concurrently(
        runs.sparkSession,
        lambda: checkpoint_rows(outcome_counts),
        lambda: with_running_aggregates(
            durations,
            ROUTE_COLUMNS,
            ["seconds", "task_key"],
            n_faster=running_count(F.lit(True)),
        ),
    )

    def percentile(percent: int) -> Column:
        is_target_rank = F.col("n_faster") + 1 == F.ceil(
            F.col("n_successes") * percent / 100
        )
        return F.max(F.when(is_target_rank, F.col("seconds"))).cast("double")

    ranked_with_counts = lookup(
        ranked_durations,
        route_stats.select(*ROUTE_COLUMNS, "n_successes"),
        ROUTE_COLUMNS,
        "inner",
    )
    percentiles = ranked_with_counts.groupBy(*ROUTE_COLUMNS).agg(
        *(percentile(p).alias(name) for name, p in _DURATION_PERCENTILES.items())
    )
    return route_stats.join(percentiles, list(ROUTE_COLUMNS), "left")


def batch_summary(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Summarize each scheduler batch. ``finished_at`` is null unless all of its runs succeeded."""
    run_stats = runs.groupBy(_BATCH_KEY).agg(
        F.count("*").alias("n_runs"),
        F.count_if(is_success()).alias("n_successes"),
        _rows_extracted(),
        F.min("execution_start_date").alias("started_at"),
        F.when(F.bool_and(is_success()), F.max("execution_stop_date")).alias(
            "finished_at"
        ),
    )
    message_stats = messages.groupBy(_BATCH_KEY).agg(
        F.count("*").alias("n_messages"),
        F.min_by("message", F.struct("message_date", "message_log_key")).alias(
            "first_message"
        ),
    )
    batches = run_stats.dropna(subset=_BATCH_KEY).join(
        message_stats.dropna(subset=_BATCH_KEY), _BATCH_KEY, "full"
    )
    return batches.fillna(0, ["n_runs", "n_successes", "rows_extracted", "n_messages"])


def daily_load_calendar(
    runs: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per source and day from its first run to its last, including days with no runs."""
    daily_stats = (
        filter_load_runs(runs)
        .groupBy(*SOURCE_COLUMNS, F.to_date("execution_start_date").alias("day"))
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(is_success()).alias("n_successes"),
            _rows_extracted(),
        )
    )
    # Each window partition has at most one row per day, regardless of how many runs the source has.
    source_window = Window.partitionBy(*SOURCE_COLUMNS).orderBy("day")
    day = F.col("day")
    date = F.col("date")
    date_ranges = daily_stats.withColumns(
        {
            "quiet_until": F.coalesce(
                F.date_sub(F.lead(day).over(source_window), 1), day
            ),
            "last_success": F.max(F.when(F.col("n_successes") > 0, day)).over(
                source_window
            ),
        }
    )
    count_columns = ("n_runs", "n_successes", "rows_extracted")
    return date_ranges.withColumn(
        "date", F.explode(F.sequence(day, "quiet_until"))
    ).select(
        *SOURCE_COLUMNS,
        "date",
        calendar.key(date).alias("date_key"),
        is_weekday(date).alias("is_weekday"),
        *(
            F.when(date == day, F.col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
        F.datediff(date, "last_success").alias("days_since_success"),
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs that overlap other successful runs of the same source, with overlap counts.

    A run overlaps those that started before it stopped, minus those that had stopped by the time it
    started. Both are running counts, so no self-join is needed.
    """
    # Events with the same timestamp sort as stops, then starts, then probes that count the runs active at each start.
    event_times = F.array(
        "execution_stop_date", "execution_start_date", "execution_start_date"
    )
    is_stop, is_start, is_probe = (F.col("step") == step for step in range(3))
    events = (
        filter_successful_runs(runs)
        .filter("execution_stop_date > execution_start_date")
        .select(
            *SOURCE_COLUMNS,
            "task_key",
            F.posexplode(event_times).alias("step", "moment"),
        )
    )
    running_counts = with_running_aggregates(
        events,
        SOURCE_COLUMNS,
        ["moment", "step", "task_key"],
        started=running_count(is_start),
        stopped=running_count(is_stop),
    )
    n_started = F.col("started")
    n_stopped = F.col("stopped")
    return (
        running_counts.filter(~is_start)
        .groupBy("task_key", *SOURCE_COLUMNS)
        .agg(
            (F.sum(F.when(is_stop, n_started).otherwise(-n_stopped)) - 1).alias(
                "n_overlapping"
            ),
            (F.sum(F.when(is_probe, n_started - n_stopped)) - 1).alias(
                "n_active_at_start"
            ),
        )
        .filter("n_overlapping > 0")
    )


def unusual_runs(
    runs: DataFrame, *, history: int = 10, min_history: int = 5, factor: float = 3
) -> DataFrame:
    """Return successful runs whose row count or duration is over ``factor`` times above or below the route's rolling median."""
    metrics = {
        "rows": F.col("extract_row_count"),
        "milliseconds": F.floor(duration_seconds() * 1000).cast("bigint"),
    }
    order_by = ["execution_start_date", "task_key"]
    eligible_runs = filter_successful_runs(filter_load_runs(runs)).filter(
        "extract_row_count IS NOT NULL"
    )

    def collect_recent_values(window: WindowSpec) -> dict[str, Column]:
        return {
            f"recent_{name}": F.collect_list(name).over(
                window.rowsBetween(-history, -1)
            )
            for name in metrics
        }

    run_metrics = eligible_runs.withColumns(metrics).select(
        *ROUTE_COLUMNS, *order_by, *metrics
    )
    metric_rows = [
        (F.lit(name), name, F.sort_array(f"recent_{name}")) for name in metrics
    ]
    observed = F.col("observed").cast("double")
    baseline = F.col("usual")
    return (
        with_lookback_columns(
            run_metrics, ROUTE_COLUMNS, order_by, collect_recent_values, reach=history
        )
        .select("task_key", stack_rows(("measure", "observed", "recent"), *metric_rows))
        .filter(F.size("recent") >= min_history)
        .select(
            "task_key",
            "measure",
            "observed",
            _median_of_sorted("recent").alias("usual"),
        )
        .filter(
            (baseline > 0)
            & ((observed > factor * baseline) | (factor * observed < baseline))
        )
    )


def _rows_extracted() -> Column:
    return total(F.when(is_success(), F.col("extract_row_count"))).alias(
        "rows_extracted"
    )


def _median_of_sorted(array_column: str) -> Column:
    lower, upper = (
        F.get(array_column, (index / 2).cast("int"))
        for index in (F.size(array_column) - 1, F.size(array_column))
    )
    return (lower.cast("double") + upper) / 2
