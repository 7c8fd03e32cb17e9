"""Scheduler batches: the loads that share a ``pipeline_run_id``, run under one Master run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.audit.messages import failure_calls
from quayside.audit.requests import (
    LOADS_NOTHING,
    filter_invalid_requests,
    make_requests,
)
from quayside.audit.runs import MASTER, is_master, filter_load_runs
from quayside.audit.stamps import TASK_ROW_COUNTS_SCHEMA
from quayside.operators.aggregates import zero_if_null, total
from quayside.operators.joins import lookup
from quayside.plans.audited import ChangeLoader
from quayside.schemas import ROUTE_COLUMNS
from quayside.sources.datasets import create_local_dataframe

_BATCH_KEY = "pipeline_run_id"

# What a Master run has for the names of its source and destination.
_NO_TABLE = "NA"


def run_batches(
    loader: ChangeLoader,
    requests: DataFrame,
    changes: DataFrame,
    at: datetime | None = None,
) -> DataFrame:
    """Append every batch's loads as children of a new Master run, and sum up each batch.

    A load that cannot be opened is logged under its Master's key and does not hold up the others,
    but that Master stays unclosed. A load is skipped if an earlier request has its destination.
    """
    ledger = loader.ledger
    no_rows = create_local_dataframe(requests.sparkSession, [], TASK_ROW_COUNTS_SCHEMA)
    batched = requests.filter(F.isnotnull(_BATCH_KEY))
    masters = ledger.open_runs(_build_master_requests(batched), no_rows, at)
    parents = masters.select(
        _BATCH_KEY, F.col("task_key").cast("string").alias("parent_task_key")
    )
    loads = lookup(
        filter_load_runs(batched).drop("parent_task_key"),
        parents,
        [_BATCH_KEY],
        "inner",
    )

    failed = filter_invalid_requests(loads)
    message = F.format_string("Request %s was not run: %s", "request_id", "reason")
    reports = failure_calls(
        failed.withColumnRenamed("parent_task_key", "task_key"),
        "request_id",
        message,
        at,
    )
    ledger.log.log_failures(reports)

    with ledger.log.reporting_errors(masters, at):
        children = loader.append(loads, changes, at)
        ledger.close_runs(
            masters.join(_count_per_batch(failed, "n_failed"), _BATCH_KEY, "left_anti"),
            no_rows,
            at,
        )

    opened = masters.select("task_key").union(children.select("task_key"))
    return _summarize_batches(
        ledger.runs().join(opened, "task_key", "left_semi"), loads, failed
    )


def _build_master_requests(batched: DataFrame) -> DataFrame:
    return make_requests(
        batched.groupBy(_BATCH_KEY).agg(F.min("request_id").alias("first_request")),
        F.col("first_request"),
        task_name="run batch",
        cdc_type=LOADS_NOTHING,
        source_type=MASTER,
        **dict.fromkeys(ROUTE_COLUMNS, _NO_TABLE),
    )


def _summarize_batches(
    runs: DataFrame, loads: DataFrame, failed: DataFrame
) -> DataFrame:
    """What became of each batch's loads, by its runs as the ledger now has them."""
    outcomes = runs.groupBy(_BATCH_KEY).agg(
        F.count_if(~is_master()).alias("n_loaded"),
        total("extract_row_count").alias("rows_loaded"),
        F.max(F.when(is_master(), F.col("successful_processing_ind"))).alias(
            "master_succeeded"
        ),
    )
    return (
        outcomes.join(_count_per_batch(loads, "n_requested"), _BATCH_KEY, "left")
        .join(_count_per_batch(failed, "n_failed"), _BATCH_KEY, "left")
        .select(
            _BATCH_KEY,
            "n_loaded",
            zero_if_null("n_failed").alias("n_failed"),
            (
                zero_if_null("n_requested")
                - zero_if_null("n_failed")
                - F.col("n_loaded")
            ).alias("n_skipped"),
            "rows_loaded",
            "master_succeeded",
        )
    )


def _count_per_batch(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(_BATCH_KEY).agg(F.count("*").alias(name))
