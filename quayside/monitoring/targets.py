"""Reconciliation of target tables against the audit log and their sources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.checkpoints import COMPLETION_ORDER, get_last_successful_runs
from quayside.audit.runs import (
    is_master,
    filter_load_runs,
    filter_successful_runs,
    with_run_state,
)
from quayside.functions.rows import stack_rows
from quayside.operators.aggregates import latest_per_key, zero_if_null
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import with_previous
from quayside.schemas import (
    CHANGE_ORDER_COLUMNS,
    DESTINATION_COLUMNS,
    PERSON_SCHEMA,
    ROUTE_COLUMNS,
    SOURCE_COLUMNS,
)
from quayside.session import run_concurrently


def destination_row_counts(target_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each destination's current row count with the count recorded by its last successful run."""
    actual_counts = target_rows.groupBy(*DESTINATION_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.count_if("is_deleted").alias("n_deleted")
    )
    recorded_counts = get_last_successful_runs(
        filter_load_runs(runs), DESTINATION_COLUMNS, ["target_final_row_count"]
    )
    return actual_counts.join(
        recorded_counts, list(DESTINATION_COLUMNS), "left"
    ).select(
        *actual_counts.columns,
        F.col("task_key").alias("last_task_key"),
        F.col("target_final_row_count").alias("recorded_row_count"),
        (F.col("n_rows") - F.col("target_final_row_count")).alias("difference"),
    )


def run_load_counts(runs: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Count the destination rows that still carry each run's task key, and those superseded since it finished."""
    audit_keys = stack_rows(
        ("task_key", "is_insert"), ("etl_task_key", False), ("insert_task_key", True)
    )
    run_counts = (
        target_rows.select(*DESTINATION_COLUMNS, audit_keys)
        .groupBy("task_key", *DESTINATION_COLUMNS)
        .agg(
            F.count_if(~F.col("is_insert")).alias("n_stamped"),
            F.count_if("is_insert").alias("n_inserted"),
        )
    )
    destination_counts = target_rows.groupBy(*DESTINATION_COLUMNS).agg(
        F.count("*").alias("n_destination_rows")
    )
    count_columns = ("n_stamped", "n_inserted", "n_destination_rows")
    return (
        lookup(
            runs.select(
                "task_key", *DESTINATION_COLUMNS, "source_type", "extract_row_count"
            ),
            destination_counts,
            DESTINATION_COLUMNS,
        )
        .join(run_counts, ["task_key", *DESTINATION_COLUMNS], "left")
        .withColumns(
            {
                name: F.when(is_master(), 0).otherwise(zero_if_null(name))
                for name in count_columns
            }
        )
        .select(
            "task_key",
            *count_columns,
            (F.col("extract_row_count") - F.col("n_stamped")).alias("n_superseded"),
        )
    )


def rows_of_runs(target_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows last written by the given runs in their own destinations, with the ``action`` applied to each."""
    join_keys = [*DESTINATION_COLUMNS, "etl_task_key"]
    written_rows = lookup(
        target_rows,
        runs.select(*DESTINATION_COLUMNS, "task_key").toDF(*join_keys),
        join_keys,
        "left_semi",
    )
    is_insert = F.col("insert_task_key") == F.col("etl_task_key")
    action = (
        F.when(F.col("is_deleted"), "deleted")
        .when(is_insert, "inserted")
        .otherwise("updated")
    )
    return written_rows.select(*join_keys, *PERSON_SCHEMA, action.alias("action"))


def rows_of_latest_run(target_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows written by each destination's last successful run, with no fallback to earlier runs."""
    return rows_of_runs(
        target_rows,
        get_last_successful_runs(filter_load_runs(runs), DESTINATION_COLUMNS),
    )


def row_lineage(
    target_rows: DataFrame, runs: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each target row's lineage: the batches that inserted and last wrote it, and the last load's source and state."""
    insert_runs = runs.select("task_key", "pipeline_run_id").toDF(
        "insert_task_key", "inserted_by_batch"
    )
    write_runs = with_run_state(runs, messages).select(
        F.col("task_key").alias("etl_task_key"),
        F.col("pipeline_run_id").alias("written_by_batch"),
        *SOURCE_COLUMNS,
        "state",
    )
    insert_lookup, write_lookup = run_concurrently(
        runs.sparkSession,
        partial(LookupTable, insert_runs, ["insert_task_key"]),
        partial(LookupTable, write_runs, ["etl_task_key"]),
    )
    state = (
        F.when(F.isnull("etl_task_key"), "unstamped")
        .when(F.isnull("state"), "unknown")
        .when(F.col("state") == "success", "committed")
        .otherwise(F.col("state"))
    )
    target_keys = target_rows.select(
        *DESTINATION_COLUMNS, "user_id", "insert_task_key", "etl_task_key"
    )
    return write_lookup.join(insert_lookup.join(target_keys)).select(
        *DESTINATION_COLUMNS,
        "user_id",
        "etl_task_key",
        "inserted_by_batch",
        "written_by_batch",
        *SOURCE_COLUMNS,
        state.alias("state"),
    )


def row_count_checks(runs: DataFrame) -> DataFrame:
    """Find successful runs whose row counts are inconsistent internally or with the destination's previous successful run."""
    count_columns = (
        "target_initial_row_count",
        "extract_row_count",
        "target_final_row_count",
    )
    initial_count, extract_count, final_count = map(F.col, count_columns)
    rules = stack_rows(
        ("rule", "difference"),
        (F.lit("shrunk"), F.least(final_count - initial_count, F.lit(0))),
        (
            F.lit("unstamped_growth"),
            F.greatest(final_count - initial_count - extract_count, F.lit(0)),
        ),
        (
            F.lit("changed_between_runs"),
            initial_count - F.col("previous_target_final_row_count"),
        ),
    )
    successful_runs = filter_successful_runs(filter_load_runs(runs)).select(
        *DESTINATION_COLUMNS, *COMPLETION_ORDER, *count_columns
    )
    return (
        with_previous(
            successful_runs,
            DESTINATION_COLUMNS,
            COMPLETION_ORDER,
            ["target_final_row_count"],
        )
        .select("task_key", *DESTINATION_COLUMNS, rules)
        .filter("difference <> 0")
        .select("task_key", "rule", *DESTINATION_COLUMNS, "difference")
    )


def source_target_reconciliation(
    runs: DataFrame, changes: DataFrame, target_rows: DataFrame
) -> DataFrame:
    """Find the keys for which a destination does not match the latest state of its sources.

    Each mismatch is ``extra``, ``missing``, ``duplicate`` or ``different``. Destinations whose sources have
    no change records are skipped. The two sides are unioned and aggregated, so duplicate keys cause no join fan-out.
    """
    routes = checkpoint_rows(
        lookup(
            runs.select(*ROUTE_COLUMNS).distinct(),
            changes.select(*SOURCE_COLUMNS).distinct(),
            SOURCE_COLUMNS,
            "left_semi",
        )
    )
    route_lookup, destination_lookup = run_concurrently(
        runs.sparkSession,
        partial(LookupTable, routes, SOURCE_COLUMNS),
        partial(
            LookupTable,
            routes.select(*DESTINATION_COLUMNS).distinct(),
            DESTINATION_COLUMNS,
        ),
    )

    def build_payload(is_deleted: Column) -> Column:
        return F.struct(
            "user_name", "email", is_deleted.eqNullSafe(True).alias("is_deleted")
        )

    source_changes = changes.filter("user_id IS NOT NULL").select(
        "user_id",
        *SOURCE_COLUMNS,
        *CHANGE_ORDER_COLUMNS,
        build_payload(F.col("operation") == "D").alias("content"),
    )
    expected = route_lookup.join(
        latest_per_key(
            source_changes, ["user_id", *SOURCE_COLUMNS], CHANGE_ORDER_COLUMNS
        ),
        "inner",
    ).select(
        *DESTINATION_COLUMNS,
        "user_id",
        F.struct(*CHANGE_ORDER_COLUMNS, "content").alias("change"),
    )
    actual = target_rows.filter("user_id IS NOT NULL").select(
        *DESTINATION_COLUMNS,
        "user_id",
        build_payload(F.col("is_deleted")).alias("stored"),
    )
    finding = (
        F.when(F.isnull("change"), "extra")
        .when(F.col("n_target_rows") == 0, "missing")
        .when(F.col("n_target_rows") > 1, "duplicate")
        .when(F.col("change.content") != F.col("stored"), "different")
    )
    return (
        expected.unionByName(
            destination_lookup.join(actual, "left_semi"), allowMissingColumns=True
        )
        .groupBy("user_id", *DESTINATION_COLUMNS)
        .agg(
            F.max("change").alias("change"),
            F.max("stored").alias("stored"),
            F.count("stored").alias("n_target_rows"),
        )
        .select(
            *DESTINATION_COLUMNS,
            "user_id",
            finding.alias("finding"),
            "change.change_id",
            "n_target_rows",
        )
        .filter("finding IS NOT NULL")
    )
