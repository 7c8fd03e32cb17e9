"""Extract each run's incremental window from a feed that holds many sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import LookupTable
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.skew import HotKeys
from quayside.schemas import SOURCE_COLUMNS
from quayside.session import run_concurrently

# When there are too many windows to broadcast, one lower bound per hash bucket is broadcast instead (a few megabytes).
SOURCE_BUCKETS = 1 << 19


@dataclass(frozen=True)
class WindowAxis:
    """The feed's watermark column and the run columns that bound it: ``low < column <= high``."""

    column: str
    low: str
    high: str | None = None

    @property
    def window(self) -> list[str]:
        """The run columns that identify a window."""
        return (
            [*SOURCE_COLUMNS, self.low, self.high]
            if self.high
            else [*SOURCE_COLUMNS, self.low]
        )

    def between(self, low: Column, high: Column) -> Column:
        """Return a predicate for ``low < column <= high``. ``high`` is ignored if the axis has no upper bound."""
        is_above_low = F.col(self.column) > low
        return (
            is_above_low & (F.col(self.column) <= high) if self.high else is_above_low
        )


BY_TIME = WindowAxis("modified_at", "cdc_min_date", "cdc_max_date")
BY_LANDING_TIME = WindowAxis("landed_at", "cdc_min_date", "cdc_max_date")
BY_CHANGE_VERSION = WindowAxis("change_version", "sys_change_version_start")


class ExtractWindows:
    """The distinct extract windows of runs that were opened together.

    Such runs share their source's window, so a source with a thousand destinations is extracted
    once. :class:`WindowConsumers` fans the result out to the runs, after any reduction. Runs that differ in
    ``group_columns`` get separate windows, and those columns are included in the extracted rows.
    """

    def __init__(
        self, runs: DataFrame, axis: WindowAxis, group_columns: Sequence[str] = ()
    ):
        self._axis = axis
        self._bounds = F.col(axis.low), F.col(axis.high or axis.low)
        self._windows = LookupTable(
            runs.select(*axis.window, *group_columns).distinct(),
            SOURCE_COLUMNS,
            lowest=F.min(self._bounds[0]).cast("string"),
            highest=F.max(self._bounds[1]).cast("string"),
        )

    def extract(self, feed: DataFrame) -> DataFrame:
        """Return the feed rows in each window, with that window's bounds."""
        return self._windows.join(
            self.candidates(feed), "inner", where=self._axis.between(*self._bounds)
        )

    def gather(self, candidates: DataFrame) -> DataFrame:
        """Extract each window's rows, partitioned by source. ``candidates`` must not contain hot sources."""
        extracted = self._windows.join(
            candidates, "inner", where=self._axis.between(*self._bounds), is_even=True
        )
        return (
            extracted.repartition(*SOURCE_COLUMNS)
            if self._windows.is_broadcast
            else extracted
        )

    def candidates(self, feed: DataFrame) -> DataFrame:
        """Prefilter the feed to rows that may fall in a window, without shuffling it.

        The overall bounds are applied as literals, so predicate pushdown can skip files and row groups. However,
        a single initial load makes the lower bound match all history. So when the rows are about to be shuffled,
        each must also be above the minimum lower bound of the sources in its hash bucket.
        """
        data_type = feed.schema[self._axis.column].dataType
        overall_bounds = (
            F.lit(self._windows.measured[bound]).cast(data_type)
            for bound in ("lowest", "highest")
        )
        in_range = feed.filter(self._axis.between(*overall_bounds))
        if self._windows.is_broadcast:
            return in_range
        bucket = F.pmod(F.xxhash64(*SOURCE_COLUMNS), SOURCE_BUCKETS)
        lower_bounds = checkpoint_rows(
            self._windows.pinned.groupBy(bucket.alias("_bucket")).agg(
                F.min(self._bounds[0]).alias("_floor")
            )
        )
        is_above_bound = (bucket == F.col("_bucket")) & (
            F.col(self._axis.column) > F.col("_floor")
        )
        return in_range.join(F.broadcast(lower_bounds), is_above_bound, "left_semi")


class WindowConsumers:
    """Applies ``reduce_fn`` to each window's rows and fans the result out to the runs that use that window.

    Runs with the same window and the same ``group_columns`` values share the extraction and reduction.
    ``reduce_fn`` must process each source independently.
    """

    def __init__(
        self,
        runs: DataFrame,
        axis: WindowAxis,
        reduce_fn: Callable[[DataFrame], DataFrame],
        group_columns: Sequence[str] = (),
    ):
        self._runs = runs
        self._axis = axis
        self._condense = reduce_fn
        self._condensed_by = group_columns
        self._choice = [
            name
            for name in (*axis.window, *group_columns)
            if name not in SOURCE_COLUMNS
        ]
        self._windows, self._takers = run_concurrently(
            runs.sparkSession,
            lambda: ExtractWindows(runs, axis, group_columns),
            lambda: LookupTable(
                runs.withColumn("_choice", F.struct(*self._choice)).drop(*self._choice),
                SOURCE_COLUMNS,
            ),
        )

    def take(self, feed: DataFrame) -> DataFrame:
        """Return the reduced rows for each run, with that run's columns.

        When there are too many runs to broadcast, one shuffle by source covers the extraction, the reduction
        and the fan-out. A hot source would overload a single task, but there are few, so they are handled separately.
        """
        if self._takers.is_broadcast:
            return self._take_spread(feed)
        candidates = self._windows.candidates(feed)
        hot_keys = HotKeys(candidates, SOURCE_COLUMNS)
        (regular_rows, hot_rows), (_, hot_runs) = hot_keys.split(
            candidates
        ), hot_keys.split(self._runs)
        regular_result = self._copied(self._windows.gather(regular_rows), is_even=True)
        if not hot_keys.exist:
            return regular_result
        hot_consumers = WindowConsumers(
            hot_runs, self._axis, self._condense, self._condensed_by
        )
        return regular_result.unionByName(hot_consumers._take_spread(hot_rows))

    def _take_spread(self, feed: DataFrame) -> DataFrame:
        return self._copied(self._windows.extract(feed), is_even=False)

    def _copied(self, extracted: DataFrame, *, is_even: bool) -> DataFrame:
        # An equality would become part of the join key and make Spark reshuffle rows already partitioned by source.
        is_same_group = F.struct(*self._choice).between(
            F.col("_choice"), F.col("_choice")
        )
        return self._takers.join(
            self._condense(extracted), "inner", where=is_same_group, is_even=is_even
        ).drop("_choice")
