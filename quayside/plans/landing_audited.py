"""Incremental loads of a landing zone, with one audit ledger run per entity."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.ledger import Ledger
from quayside.audit.messages import failure_calls
from quayside.audit.requests import BY_DATE, make_requests
from quayside.audit.stamps import count_rows_by_task
from quayside.functions.times import time_or_now, timestamp_ntz_literal
from quayside.landing.ddl import Layers
from quayside.landing.delivery import LandingBatch
from quayside.landing.records import with_entity
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.plans.extract import BY_LANDING_TIME, ExtractWindows
from quayside.plans.landing_loads import LandingLoader
from quayside.schemas import ROUTE_COLUMNS
from quayside.session import run_concurrently
from quayside.sources.files import list_files, read_files


def load_new_files(
    loader: LandingLoader,
    ledger: Ledger,
    files: DataFrame,
    at: datetime | None = None,
    *,
    read: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge the files landed since each entity's checkpoint, and log every bad file.

    If ``files`` is only a listing, ``read`` loads the payloads of the selected files.
    Returns ``(task_key, entity, n_files, n_bad_files)`` for each run.
    """
    cutoff = time_or_now(at)
    route_columns = _source_and_destination_columns(loader.layers)
    landed_files = with_entity(
        files.filter(F.col("landed_at") <= timestamp_ntz_literal(cutoff))
    ).withColumns(route_columns)
    requests = make_requests(
        landed_files.select("entity", *ROUTE_COLUMNS).distinct(),
        F.col("entity"),
        task_name=F.concat(F.lit("load "), "entity"),
        cdc_type=BY_DATE,
        source_type="File",
    )

    def count_target_rows() -> DataFrame:
        return count_rows_by_task(loader.stored_versions().withColumns(route_columns))

    def log_bad_files(batch: LandingBatch) -> None:
        message = F.format_string("File set aside as %s: %s", "reason", "source_file")
        bad_files = lookup(batch.bad_files(), entity_runs, ["entity"], "inner")
        ledger.log.log_failures(failure_calls(bad_files, "source_file", message, at))

    runs = ledger.open_runs(requests, count_target_rows(), cutoff)
    entity_runs = runs.select(
        "task_key", F.col("source_tbl").alias("entity"), "task_name", "pipeline_run_id"
    )
    with ledger.log.reporting_errors(runs, at):
        new_files = (
            ExtractWindows(runs, BY_LANDING_TIME)
            .extract(landed_files)
            .select(*files.columns)
        )
        with loader.receive(read(new_files) if read else new_files) as (batch,):
            task_keys = dict(entity_runs.select("entity", "task_key").collect())
            file_counts, *_ = run_concurrently(
                loader.spark,
                lambda: checkpoint_rows(batch.file_counts()),
                partial(loader.merge_stamped, batch, task_keys),
                partial(log_bad_files, batch),
            )
        ledger.close_runs(runs, count_target_rows(), at)
    run_summary = entity_runs.join(file_counts, "entity", "left")
    return run_summary.select("task_key", "entity", "n_files", "n_bad_files").fillna(0)


def load_new_from_folder(
    loader: LandingLoader, ledger: Ledger, root: str, at: datetime | None = None
) -> DataFrame:
    """Run :func:`load_new_files` on a landing folder, reading only the new files."""
    cutoff = time_or_now(at)
    return load_new_files(
        loader,
        ledger,
        list_files(loader.spark, root),
        cutoff,
        read=partial(read_files, root),
    )


def _source_and_destination_columns(layers: Layers) -> dict[str, Column]:
    """Return the source and destination columns that identify an entity in the ledger."""
    database, _, schema = layers.target_namespace.partition("__")
    entity = F.col("entity")
    return dict(
        zip(
            ROUTE_COLUMNS,
            map(F.lit, ("landing", "files", entity, database, schema, entity)),
            strict=True,
        )
    )
