"""Propagate new rows through the layers of a warehouse database in dependency order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.audit.requests import get_first_request_per_destination
from quayside.audit.stamps import with_audit_columns
from quayside.operators.graphs import find_longest_path_lengths
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.plans.audited import ChangeLoader
from quayside.plans.extract import WindowAxis, ExtractWindows
from quayside.schemas import DESTINATION_COLUMNS, ROUTE_COLUMNS, SOURCE_COLUMNS

WAREHOUSE = "Warehouse"

_BY_UPDATE_TIME = WindowAxis("updated_at", "cdc_min_date", "cdc_max_date")


def load_downstream(
    loader: ChangeLoader, requests: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Run the requests that load one target table from another in the same database, and return the runs.

    The earliest request per source and destination appends the source rows written within its window, including
    those just appended upstream. All tables at the same dependency depth are loaded and closed together. A run
    in or downstream of a dependency cycle can never start; it is logged as a failure and stays open.
    """
    internal_requests = requests.filter(
        (F.col("source_type") == WAREHOUSE) & (F.col("source_db") == F.col("dest_db"))
    )
    runs = loader.open(
        get_first_request_per_destination(internal_requests, ROUTE_COLUMNS), at
    )
    planned_runs, metrics = checkpoint_with_metrics(
        _with_waves(runs), waves=F.collect_set("wave")
    )
    message = F.format_string(
        "The source %s.%s.%s is on a loop of loads, or is fed by one", *SOURCE_COLUMNS
    )
    loader.fail(planned_runs.filter("wave IS NULL"), message, at)
    for wave in sorted(metrics["waves"]):
        wave_runs = planned_runs.filter(F.col("wave") == wave)
        with loader.ledger.log.reporting_errors(
            planned_runs.filter(F.col("wave") >= wave), at
        ):
            loader.close(
                wave_runs,
                _with_destination_totals(
                    wave_runs, loader.add_rows(_extract_new_rows(loader, wave_runs))
                ),
                at,
            )
    return runs


def _with_waves(runs: DataFrame) -> DataFrame:
    """Add ``wave``, the maximum dependency depth of the destination's sources; null if a cycle blocks the run's source."""
    edges = runs.withColumns(
        {"origin": F.array(*SOURCE_COLUMNS), "target": F.array(*DESTINATION_COLUMNS)}
    )
    path_lengths = find_longest_path_lengths(edges.select("origin", "target")).select(
        "target", F.struct("length")
    )
    depth = F.when(F.isnull("chain"), 0).otherwise(F.col("chain.length"))
    runs_with_depth = lookup(
        edges, path_lengths.toDF("origin", "chain"), ["origin"]
    ).withColumn("depth", depth)
    max_depths = runs_with_depth.groupBy("target").agg(F.max("depth").alias("deepest"))
    wave = F.when(F.isnotnull("depth"), F.col("deepest")).alias("wave")
    return lookup(runs_with_depth, max_depths, ["target"]).select(*runs.columns, wave)


def _extract_new_rows(loader: ChangeLoader, runs: DataFrame) -> DataFrame:
    source_rows = loader.target.read(
        loader.target.scope(runs.select(*SOURCE_COLUMNS).toDF(*DESTINATION_COLUMNS))
    )
    feed = source_rows.withColumnsRenamed(
        dict(zip(DESTINATION_COLUMNS, SOURCE_COLUMNS, strict=True))
    )
    window_columns = _BY_UPDATE_TIME.window
    consumers = LookupTable(
        runs.select(
            *window_columns, *DESTINATION_COLUMNS, "task_key", "execution_start_date"
        ),
        window_columns,
    )
    new_rows = consumers.join(
        ExtractWindows(runs, _BY_UPDATE_TIME).extract(feed), "inner"
    )
    return with_audit_columns(
        new_rows, F.col("task_key"), F.col("execution_start_date"), loader.user
    )


def _with_destination_totals(runs: DataFrame, load_metrics: DataFrame) -> DataFrame:
    """Set each run's ``n_gained`` to the total rows added to its destination, since several runs may load one table."""
    written_counts = runs.select("task_key", *DESTINATION_COLUMNS).join(
        load_metrics.drop("n_gained"), "task_key", "left"
    )
    destination_totals = written_counts.groupBy(*DESTINATION_COLUMNS).agg(
        F.sum("n_written").alias("n_gained")
    )
    return written_counts.join(destination_totals, list(DESTINATION_COLUMNS)).drop(
        *DESTINATION_COLUMNS
    )
