"""Compare past CDC windows with the change feed to find expected change counts and missed changes.

Both reports are range joins of changes (points) to windows (intervals). Each has a direct strategy
for typical sources and a tiled one for sources with very many runs; see ``operators.intervals``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.checkpoints import get_last_successful_runs
from quayside.audit.requests import BY_VERSION
from quayside.audit.runs import filter_load_runs, filter_successful_runs
from quayside.functions.rows import stack_rows
from quayside.functions.times import epoch_micros
from quayside.operators.aggregates import total
from quayside.operators.intervals import (
    Tiling,
    dispatch_by_interval_count,
    contains_point,
)
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import with_running_aggregates, running_sum
from quayside.operators.skew import HotKeys
from quayside.schemas import SOURCE_COLUMNS

# Windows are bounded by either timestamp or change version, so the join key includes which axis applies.
_AXIS_KEY = (*SOURCE_COLUMNS, "by_version")
_COUNT_COLUMNS = ("n_changes", "n_deletes", "n_unseen")


def replay_run_windows(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the changes and deletes in each successful run's window, and the changes that arrived after it started."""

    def window_bound(version_column: str, time_column: str) -> Column:
        return F.when(_is_version_based(), F.col(version_column)).otherwise(
            epoch_micros(F.col(time_column))
        )

    windows = filter_successful_runs(filter_load_runs(runs)).select(
        *SOURCE_COLUMNS,
        _is_version_based().alias("by_version"),
        "task_key",
        F.col("execution_start_date").alias("started"),
        window_bound("sys_change_version_start", "cdc_min_date").alias("low"),
        window_bound("sys_change_version_end", "cdc_max_date").alias("high"),
    )
    is_delete = (F.col("operation") == "D").alias("is_delete")
    changes = changes.select(
        "change_id",
        *SOURCE_COLUMNS,
        "change_version",
        "modified_at",
        "arrived_at",
        is_delete,
    )
    counts = dispatch_by_interval_count(
        windows, changes, SOURCE_COLUMNS, direct=_count_directly, tiled=_count_by_tile
    )
    with_empty_windows = counts.unionByName(
        windows.select("task_key"), allowMissingColumns=True
    )
    return with_empty_windows.groupBy("task_key").agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS)
    )


def missed_changes(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes behind a date checkpoint that no successful run read and later loads will skip.

    ``reason`` is ``undated`` if the change has no ``modified_at``, ``late`` if it arrived after every
    run whose window contains it had started, or ``uncovered`` if no window contains it.
    """
    checkpoints = get_last_successful_runs(
        runs, SOURCE_COLUMNS, ["cdc_type", "cdc_max_date"]
    ).filter(~_is_version_based())
    points = changes.select(
        "change_id",
        *SOURCE_COLUMNS,
        "user_id",
        F.col("modified_at").alias("point"),
        "arrived_at",
    )
    is_behind_checkpoint = F.isnull("point") | (F.col("point") <= F.col("cdc_max_date"))
    hot = HotKeys(points, SOURCE_COLUMNS)
    checkpoint_lookup = LookupTable(
        checkpoints.select(*SOURCE_COLUMNS, "cdc_max_date"), SOURCE_COLUMNS
    )
    candidates = checkpoint_lookup.join(
        points, "left_semi", where=is_behind_checkpoint, hot=hot
    )
    windows = filter_successful_runs(runs).select(
        *SOURCE_COLUMNS,
        "task_key",
        "execution_start_date",
        "cdc_min_date",
        "cdc_max_date",
    )
    windows = windows.toDF(*SOURCE_COLUMNS, "task_key", "started", "low", "high")
    missed = dispatch_by_interval_count(
        windows,
        candidates,
        SOURCE_COLUMNS,
        direct=partial(_find_unseen_directly, hot),
        tiled=_find_unseen_by_tile,
    )
    reason = (
        F.when(F.isnull("point"), "undated")
        .when(F.isnull("last_look"), "uncovered")
        .otherwise("late")
    )
    return missed.select(*points.columns, reason.alias("reason")).withColumnRenamed(
        "point", "modified_at"
    )


def _is_version_based() -> Column:
    return F.equal_null("cdc_type", F.lit(BY_VERSION))


def _explode_by_axis(changes: DataFrame) -> DataFrame:
    axis_points = stack_rows(
        ("by_version", "point"),
        (True, "change_version"),
        (False, epoch_micros(F.col("modified_at"))),
    )
    return changes.distinct().select(
        "change_id", *SOURCE_COLUMNS, "arrived_at", "is_delete", axis_points
    )


def _count_directly(windows: DataFrame, changes: DataFrame) -> DataFrame:
    matched_changes = LookupTable(windows, _AXIS_KEY).join(
        _explode_by_axis(changes), "inner", where=contains_point()
    )
    is_late = F.col("arrived_at") > F.col("started")
    counts = matched_changes.groupBy("task_key").agg(
        F.count("*"), F.count_if("is_delete"), F.count_if(is_late)
    )
    return counts.toDF("task_key", *_COUNT_COLUMNS)


def _count_by_tile(windows: DataFrame, changes: DataFrame) -> DataFrame:
    """Pre-aggregate changes per tile, then join each run to the few tiles that make up its window."""
    tiling = Tiling(windows, _AXIS_KEY)
    axis_bounds = windows.groupBy(*_AXIS_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    points = LookupTable(axis_bounds, _AXIS_KEY).join(
        _explode_by_axis(changes), "left_semi", where=contains_point()
    )
    earliest_starts = tiling.pieces.groupBy("tile").agg(
        F.min("started").alias("first_start")
    )
    matched_tile = F.when(F.isnotnull("first_start"), F.struct("tile", "first_start"))
    tiled_points = tiling.locate(
        points, "change_id", earliest_starts, tiles=F.collect_list(matched_tile)
    )

    # Changes that arrived by the tile's earliest run start cannot be late, so most aggregate into one null-timestamp row.
    event_time = F.when(
        F.col("arrived_at") > F.col("first_start"), F.col("arrived_at")
    ).alias("moment")
    arrival_counts = checkpoint_rows(
        tiled_points.select("is_delete", "arrived_at", F.inline("tiles"))
        .groupBy("tile", event_time)
        .agg(F.count("*").alias("n"), F.count_if("is_delete").alias("n_deletes"))
    )
    start_events = tiling.pieces.withColumnRenamed("started", "moment")
    events = start_events.unionByName(
        arrival_counts.filter("moment IS NOT NULL").drop("n_deletes"),
        allowMissingColumns=True,
    )
    late_counts = with_running_aggregates(
        events,
        ["tile"],
        ["moment", "task_key"],
        descending=True,
        n_unseen=running_sum("n"),
    )
    tile_totals = arrival_counts.groupBy("tile").agg(
        F.sum("n").alias("n_changes"), F.sum("n_deletes").alias("n_deletes")
    )
    return lookup(
        late_counts.filter("task_key IS NOT NULL"), tile_totals, ["tile"], "inner"
    ).select("task_key", *_COUNT_COLUMNS)


def _find_unseen_directly(
    hot: HotKeys, windows: DataFrame, points: DataFrame
) -> DataFrame:
    """Return distinct missed changes, with ``last_look`` as the latest start of any run whose window contains them."""
    window_lookup = LookupTable(windows.drop("task_key"), SOURCE_COLUMNS)
    missed = window_lookup.join(
        points,
        "left_anti",
        where=contains_point() & (F.col("arrived_at") <= F.col("started")),
        hot=hot,
    )
    missed_with_windows = window_lookup.join(missed, where=contains_point(), hot=hot)
    return missed_with_windows.groupBy(*points.columns).agg(
        F.max("started").alias("last_look")
    )


def _find_unseen_by_tile(windows: DataFrame, points: DataFrame) -> DataFrame:
    tiling = Tiling(windows, SOURCE_COLUMNS)
    latest_starts = tiling.pieces.groupBy("tile").agg(F.max("started").alias("started"))
    tiled_points = tiling.locate(
        points.distinct(), "change_id", latest_starts, last_look=F.max("started")
    )
    return tiled_points.filter("last_look IS NULL OR arrived_at > last_look")
