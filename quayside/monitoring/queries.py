"""Entry points that run the monitoring reports on a directory of input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.audit.runs import read_runs
from quayside.monitoring import (
    activity,
    arrivals,
    coverage,
    failures,
    lineage,
    message_groups,
    targets,
    windows,
)
from quayside.sources.datasets import AS_OF, read_dataset


def failure_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failure message counts and the latest message per task name and source."""
    return failures.failure_report(
        _read_messages(spark, sf_dir), read_runs(spark, sf_dir)
    )


def failure_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages and affected sources for each error code and state in the log."""
    return failures.failure_codes(
        _read_messages(spark, sf_dir), read_runs(spark, sf_dir)
    )


def failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each streak of consecutive unsuccessful runs per route and when it recovered."""
    return failures.failure_streaks(
        read_runs(spark, sf_dir), _read_messages(spark, sf_dir)
    )


def failure_message_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group logged messages into templates, with names and values masked and stack traces removed."""
    return message_groups.failure_message_groups(_read_messages(spark, sf_dir))


def run_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return run counts by state, rows extracted, and median and p95 duration for each route."""
    return activity.run_statistics(
        read_runs(spark, sf_dir), _read_messages(spark, sf_dir)
    )


def batch_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scheduler batch's run counts, rows extracted, start and finish times, and first error."""
    return activity.batch_summary(
        read_runs(spark, sf_dir), _read_messages(spark, sf_dir)
    )


def daily_load_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily load activity per source, including days with no runs."""
    return activity.daily_load_calendar(read_runs(spark, sf_dir))


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return successful runs that ran concurrently on the same source and so raced on its checkpoint."""
    return activity.overlapping_runs(read_runs(spark, sf_dir))


def unusual_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return runs whose row count or duration is an outlier compared with recent runs of the same route."""
    return activity.unusual_runs(read_runs(spark, sf_dir))


def window_gaps_and_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps and overlaps between the CDC windows of each source's successful runs."""
    return windows.window_gaps_and_overlaps(read_runs(spark, sf_dir))


def replay_run_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the changes that each successful run should have extracted from the change feed."""
    return coverage.replay_run_windows(
        read_runs(spark, sf_dir), _changes(spark, sf_dir)
    )


def missed_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changes that date-based loads skipped and that need a backfill."""
    return coverage.missed_changes(read_runs(spark, sf_dir), _changes(spark, sf_dir))


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's load lag and number of pending changes."""
    return windows.source_freshness(
        read_runs(spark, sf_dir), _changes(spark, sf_dir), AS_OF
    )


def approx_arrival_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate percentiles of change arrival lag for each source."""
    return arrivals.approx_arrival_lag(_changes(spark, sf_dir))


def destination_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each destination's row count with the latest count recorded in the audit table."""
    return targets.destination_row_counts(
        _read_target_rows(spark, sf_dir), read_runs(spark, sf_dir)
    )


def run_load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the target rows still tagged with each run's task key."""
    return targets.run_load_counts(
        read_runs(spark, sf_dir), _read_target_rows(spark, sf_dir)
    )


def rows_of_latest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows written by each destination's latest successful load."""
    return targets.rows_of_latest_run(
        _read_target_rows(spark, sf_dir), read_runs(spark, sf_dir)
    )


def row_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each target row to the runs that wrote it."""
    return targets.row_lineage(
        _read_target_rows(spark, sf_dir),
        read_runs(spark, sf_dir),
        _read_messages(spark, sf_dir),
    )


def row_count_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return runs whose recorded row counts are inconsistent."""
    return targets.row_count_checks(read_runs(spark, sf_dir))


def source_target_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile destinations with their sources and return the mismatched keys."""
    return targets.source_target_reconciliation(
        read_runs(spark, sf_dir),
        _changes(spark, sf_dir),
        _read_target_rows(spark, sf_dir),
    )


def run_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the root run and depth of each run."""
    return lineage.run_hierarchy(read_runs(spark, sf_dir))


def table_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every table directly or transitively downstream of each source."""
    return lineage.table_lineage(read_runs(spark, sf_dir))


def load_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each table a topological level so that it loads after all of its upstream tables."""
    return lineage.load_order(read_runs(spark, sf_dir))


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "etl_message_log")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "source_changes")


def _read_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "target_rows")
