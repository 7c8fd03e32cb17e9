"""Range joins between points and the intervals ``(low, high]`` that contain them, within each group.

For a group with few intervals, a join can compare each point with all of them. For a large group that
would be quadratic, and so may the number of matches, since intervals can overlap. Large groups' intervals
are therefore decomposed into tiles, as in a segment tree, and aggregated per tile before being matched to points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import checkpoint_rows, checkpoint_with_metrics
from quayside.operators.ordered import (
    assign_sequential_keys,
    with_running_aggregates,
    running_min,
)
from quayside.session import run_concurrently

# Session config for the maximum number of intervals per group that are joined directly, without tiling.
MAX_DIRECT_INTERVALS_CONF = "spark.quayside.maxDirectIntervals"
DEFAULT_MAX_DIRECT_INTERVALS = 1024

IntervalStrategy = Callable[[DataFrame, DataFrame], DataFrame]
"""A function that computes a result from intervals and points."""


def dispatch_by_interval_count(
    intervals: DataFrame,
    points: DataFrame,
    group_by: Sequence[str],
    *,
    direct: IntervalStrategy,
    tiled: IntervalStrategy,
) -> DataFrame:
    """Apply ``tiled`` to groups over the interval threshold and ``direct`` to the rest, then union the results."""
    spark = intervals.sparkSession
    threshold = int(
        spark.conf.get(MAX_DIRECT_INTERVALS_CONF, str(DEFAULT_MAX_DIRECT_INTERVALS))
    )
    large_groups = LookupTable(
        intervals.groupBy(*group_by)
        .count()
        .filter(F.col("count") > threshold)
        .drop("count"),
        group_by,
    )
    if large_groups.is_empty:
        return direct(intervals, points)
    run_direct = partial(
        direct,
        large_groups.join(intervals, "left_anti"),
        large_groups.join(points, "left_anti"),
    )
    large_group_points = large_groups.join(points, "left_semi")
    if large_group_points.isEmpty():
        return run_direct()
    direct_result, tiled_result = run_concurrently(
        spark,
        run_direct,
        partial(tiled, large_groups.join(intervals, "left_semi"), large_group_points),
    )
    return direct_result.unionByName(tiled_result)


def contains_point() -> Column:
    """Return the condition that ``point`` lies in the joined interval ``(low, high]``."""
    return (F.col("point") > F.col("low")) & (F.col("point") <= F.col("high"))


class Tiling:
    """A segment tree decomposition of the intervals in each ``group_by`` group.

    The interval endpoints split a group's axis into numbered *segments*. A *tile* is an aligned range
    of 1, 2, 4, ... segments. Every interval is the disjoint union of a logarithmic number of tiles,
    and every point lies in one tile of each size.

    ``pieces`` has one row per interval and ``tile``, with the interval's remaining columns, which must
    uniquely identify it. Empty intervals and those with a null endpoint have no rows in ``pieces``.
    """

    def __init__(self, intervals: DataFrame, group_by: Sequence[str]):
        self._by = list(group_by)
        id_columns = [
            name for name in intervals.columns if name not in (*group_by, "low", "high")
        ]
        endpoints = intervals.filter("low < high").select(
            *group_by, *id_columns, F.explode(F.array("low", "high")).alias("point")
        )
        # Each segment is numbered after its upper endpoint.
        self._ends = assign_sequential_keys(
            endpoints, [*group_by, "point", *id_columns], "_segment"
        )
        spans = self._ends.groupBy(*id_columns).agg(
            (F.min("_segment") + 1).alias("_from"),
            (F.max("_segment") + 1).alias("_until"),
        )
        spans, metrics = checkpoint_with_metrics(
            spans, longest=zero_if_null(F.max(F.col("_until") - F.col("_from")))
        )
        self._sizes = [
            2**level for level in range(max(metrics["longest"].bit_length(), 1))
        ]

        # Among the tiles of a given size that fit in a span, only the first and last can be missing their sibling.
        tile_size = F.col("_size")
        aligned_start = F.col("_from") + F.pmod(-F.col("_from"), tile_size)
        aligned_end = F.col("_until") - F.col("_until") % tile_size
        unpaired_tiles = F.array(
            F.when(
                aligned_start % (2 * tile_size) != 0, _tile_id(aligned_start, tile_size)
            ),
            F.when(
                aligned_end % (2 * tile_size) != 0,
                _tile_id(aligned_end - tile_size, tile_size),
            ),
        )
        aligned_spans = self._with_sizes(spans).filter(aligned_start < aligned_end)
        self.pieces = aligned_spans.select(
            *id_columns, F.explode(unpaired_tiles).alias("tile")
        ).filter("tile IS NOT NULL")

    def locate(
        self,
        points: DataFrame,
        point_id: str,
        tiles: DataFrame,
        /,
        **aggregates: Column,
    ) -> DataFrame:
        """Enrich each point with aggregates over the tiles that contain it.

        ``tiles`` has one row per ``tile``, usually aggregated from ``pieces``. The aggregates are null or
        empty for a point outside every interval. They are computed once per segment and propagated to
        the points in a single descending sweep.
        """
        segment = F.col("_segment")
        tile_size = F.col("_size")
        # Among equal endpoints, only the first closes a non-empty segment.
        segment_tiles = self._with_sizes(
            self._ends.groupBy(*self._by, "point").agg(F.min(segment).alias("_segment"))
        )
        segment_tiles = lookup(
            segment_tiles.withColumn(
                "tile", _tile_id(segment - segment % tile_size, tile_size)
            ),
            tiles,
            ["tile"],
        )
        summary = F.struct(
            "_segment",
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        segment_summaries = segment_tiles.groupBy(*self._by, "point", "_segment").agg(
            summary.alias("_mark")
        )
        events = points.unionByName(
            segment_summaries.withColumnRenamed("_segment", point_id),
            allowMissingColumns=True,
        )
        events = checkpoint_rows(events.withColumn("_is_end", F.isnotnull("_mark")))
        filled_events = with_running_aggregates(
            events,
            self._by,
            ["point", "_is_end", point_id],
            descending=True,
            _held=running_min("_mark"),
        )
        aggregate_columns = [
            F.when(F.isnotnull("point"), F.col("_held")[name]).alias(name)
            for name in aggregates
        ]
        return filled_events.filter("NOT _is_end").select(
            *points.columns, *aggregate_columns
        )

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_size", F.explode(F.lit(self._sizes).cast("array<bigint>"))
        )


def _tile_id(first_segment: Column, tile_size: Column) -> Column:
    """Return the tile ID: twice the tile's midpoint, which is unique among aligned tiles."""
    return 2 * first_segment + tile_size
