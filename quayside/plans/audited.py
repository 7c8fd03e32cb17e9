"""Audited loads from a change feed into stamped targets.

The feed holds many sources and the target many destinations, so one pass serves every request: open
all runs, move all windows, close all runs. A load reads and rewrites only its own destinations, which
change all at once or not at all, and its closing counts come from the rows that it moved.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.audit.ledger import Ledger
from quayside.audit.messages import failure_calls
from quayside.audit.requests import (
    BY_VERSION,
    get_first_request_per_destination,
    is_full_load,
)
from quayside.audit.runs import is_master, is_success
from quayside.audit.stamps import (
    DEFAULT_USER,
    INSERT_AUDIT_COLUMNS,
    count_rows_by_task,
    with_audit_columns,
)
from quayside.functions.text import quote
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.aggregates import latest_per_key, zero_if_null, total
from quayside.operators.joins import LookupTable, null_safe_join, lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.merge import split_by_keys
from quayside.operators.skew import get_hot_key_threshold
from quayside.plans.extract import (
    BY_CHANGE_VERSION,
    BY_TIME,
    WindowAxis,
    WindowConsumers,
)
from quayside.plans.named_keys import MergeKeyMasks
from quayside.plans.rollback import Rollback
from quayside.schemas import (
    CHANGE_ORDER_COLUMNS,
    DESTINATION_COLUMNS,
    PERSON_SCHEMA,
    AUDIT_COLUMNS_SCHEMA,
)
from quayside.sources.destinations import (
    PARTITION_COLUMN,
    DestinationTable,
    DestinationScope,
)
from quayside.sources.tables import DEFAULT_PARTITIONS, Namespace

LoadFunction = Callable[[DataFrame], DataFrame]
"""Moves the data of opened runs, and gives a tally: for each run that moved any, its ``task_key``, ``n_written``
and ``n_gained``, the growth of its destination; and ``end_version`` if it loads by version."""


class ChangeLoader:
    """Loads a change feed into the table ``name``, beside which it keeps a stage and a quarantine.

    ``columns`` are the feed columns to carry over, and ``keys`` those that identify a row. Each
    method runs a destination's earliest valid request, and returns the runs it opened. If a load
    fails, the error is logged for each of its runs, they stay unclosed, and the error is raised.
    """

    def __init__(
        self,
        ledger: Ledger,
        namespace: Namespace,
        name: str = "target_rows",
        *,
        columns: Mapping[str, str] = PERSON_SCHEMA,
        keys: Sequence[str] = ("user_id",),
        user: str = DEFAULT_USER,
        n_partitions: int = DEFAULT_PARTITIONS,
    ):
        self.ledger, self.user = ledger, user
        self._columns = [quote(column) for column in columns]
        self._keys = list(keys)
        self._named_keys = MergeKeyMasks(columns)
        stamped = {
            **dict.fromkeys(DESTINATION_COLUMNS, "string"),
            **columns,
            **AUDIT_COLUMNS_SCHEMA,
            "is_deleted": "boolean",
        }
        self.target = DestinationTable(namespace, name, stamped, n_partitions)
        self.stage = namespace.table(f"{name}_stage").create(
            {**stamped, "change_version": "bigint"}
        )
        self.quarantine = namespace.table(f"{name}_rolled_back").create(stamped)

    def open(self, requests: DataFrame, at: datetime | None = None) -> DataFrame:
        """Open a run for each of these requests, with its destination's row count."""
        requests = checkpoint_rows(requests)
        return self.ledger.open_runs(
            requests,
            count_rows_by_task(self.target.read(self.target.scope(requests))),
            at,
        )

    def close(
        self, runs: DataFrame, tally: DataFrame, at: datetime | None = None
    ) -> None:
        """Close runs with the tally of their load."""
        counted = runs.join(tally, "task_key", "left").withColumns(
            {
                "extract_row_count": zero_if_null("n_written"),
                "target_final_row_count": F.col("target_initial_row_count")
                + zero_if_null("n_gained"),
            }
        )
        version = (
            F.greatest("end_version", "sys_change_version_start")
            if "end_version" in tally.columns
            else 0
        )
        self.ledger.close_runs(counted, None, at, end_version=version)

    def fail(
        self, runs: DataFrame, message: Column, at: datetime | None = None
    ) -> None:
        """Log a message for each of these runs, which stay unclosed."""
        self.ledger.log.log_failures(failure_calls(runs, "task_key", message, at))

    def run(
        self,
        requests: DataFrame,
        load: LoadFunction,
        at: datetime | None = None,
        fault: Column | None = None,
    ) -> DataFrame:
        """Open a run for each of these requests, call ``load`` with the runs, and close them.

        A run for which ``fault`` gives a message fails with that instead, without holding up the others.
        """
        runs = sound = self.open(requests, at)
        if fault is not None:
            self.fail(runs.filter(fault.isNotNull()), fault, at)
            sound = runs.filter(fault.isNull())
        with self.ledger.log.reporting_errors(sound, at):
            self.close(sound, load(sound), at)
        return runs

    def add_rows(self, stamped: DataFrame) -> DataFrame:
        """Append stamped rows to the target, and give their tally."""
        stamped = checkpoint_rows(stamped)
        self.target.append(stamped)
        written = stamped.groupBy(F.col("etl_task_key").alias("task_key")).agg(
            F.count("*").alias("n_written")
        )
        return written.withColumn("n_gained", F.col("n_written"))

    def append(
        self, requests: DataFrame, changes: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Append one stamped row for each distinct change in a run's time window."""

        def load(runs: DataFrame) -> DataFrame:
            return self.add_rows(
                self._stamped(changes, runs, BY_TIME, lambda taken: taken.distinct())
            )

        return self.run(get_first_request_per_destination(requests), load, at)

    def resume(
        self, requests: DataFrame, changes: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Append after a possible stop, so that nothing is lost or loaded twice; see :meth:`take_back_unclosed`."""
        self.take_back_unclosed(get_first_request_per_destination(requests))
        return self.append(requests, changes, at)

    def take_back_unclosed(
        self, requests: DataFrame, started_at: datetime | None = None
    ) -> None:
        """Quarantine what unclosed runs added to the requests' destinations, since their windows are taken again."""
        runs = self.ledger.runs(
            **(
                {"execution_start_date": timestamp_ntz_literal(started_at)}
                if started_at
                else {}
            )
        )
        unclosed = lookup(
            runs.filter(~is_success()),
            requests.select(*DESTINATION_COLUMNS),
            DESTINATION_COLUMNS,
            "left_semi",
        )
        Rollback(unclosed).apply(self.target, self.quarantine)

    def upsert(
        self, requests: DataFrame, changes: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Let each key's latest change in a run's time window replace or add its target row."""

        def load(runs: DataFrame) -> DataFrame:
            return self._merge(
                runs, self._latest_changes(changes, runs, BY_TIME), self._keys
            ).drop("end_version")

        return self.run(get_first_request_per_destination(requests), load, at)

    def upsert_by_version(
        self, requests: DataFrame, changes: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Upsert for the requests that load by change version, which misses no late or undated change."""

        def load(runs: DataFrame) -> DataFrame:
            return self._merge(
                runs, self._latest_changes(changes, runs, BY_CHANGE_VERSION), self._keys
            )

        return self.run(
            get_first_request_per_destination(
                requests.filter(F.col("cdc_type") == str(BY_VERSION))
            ),
            load,
            at,
        )

    def upsert_on_named_keys(
        self, requests: DataFrame, changes: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Upsert each destination on the columns in its request's ``primary_join_keys``.

        A deletion carries only the feed's own key, so it counts only where that is the key named. A Master
        merges nothing, and any other run without usable key columns is logged as a failure.
        """
        named = self._named_keys
        choice = [*BY_TIME.window, "key_mask"]
        counts = (F.col("operation") != "D") | (
            F.col("key_mask") == named.mask_of(self._keys)
        )

        def load(runs: DataFrame) -> DataFrame:
            runs = runs.filter(~is_master()).withColumn(
                "key_mask", named.requested_mask()
            )

            def condense(taken: DataFrame) -> DataFrame:
                counted = named.with_match_columns(taken.filter(counts))
                return latest_per_key(
                    counted, [*choice, *named.matched_on], CHANGE_ORDER_COLUMNS
                )

            latest = self._stamped(changes, runs, BY_TIME, condense, ["key_mask"])
            return self._merge(runs, latest, named.matched_on).drop("end_version")

        return self.run(
            get_first_request_per_destination(requests),
            load,
            at,
            fault=F.when(~is_master(), named.fault()),
        )

    def reload(
        self, requests: DataFrame, changes: DataFrame, at: datetime | None = None
    ) -> DataFrame:
        """Empty the destinations that ask for a full load, and refill them with each key's latest change."""

        def load(runs: DataFrame) -> DataFrame:
            self.stage.replace(self._latest_changes(changes, runs, BY_TIME))
            self.target.replace(self.stage.read(), self.target.scope(runs))
            written = (
                self.stage.read()
                .groupBy(F.col("etl_task_key").alias("task_key"))
                .count()
            )
            n_gained = (
                zero_if_null("count") - F.col("target_initial_row_count")
            ).alias("n_gained")
            counted = runs.join(written, "task_key", "left")
            return counted.select(
                "task_key", F.col("count").alias("n_written"), n_gained
            )

        return self.run(
            get_first_request_per_destination(requests).filter(is_full_load()), load, at
        )

    def _stamped(
        self,
        changes: DataFrame,
        runs: DataFrame,
        axis: WindowAxis,
        condense: Callable[[DataFrame], DataFrame],
        condensed_by: Sequence[str] = (),
    ) -> DataFrame:
        """Target rows for the changes in the runs' windows that ``condense`` keeps, located in the target.

        Runs that agree in their window and in the columns ``condensed_by`` share that work.
        """
        located = self.target.locate(
            runs.select(
                *axis.window,
                *condensed_by,
                *DESTINATION_COLUMNS,
                "task_key",
                "execution_start_date",
            )
        )
        carried = [
            *axis.window,
            *condensed_by,
            *CHANGE_ORDER_COLUMNS,
            "operation",
            *self._columns,
        ]
        takers = WindowConsumers(
            located, axis, lambda taken: condense(taken.select(*carried)), condensed_by
        )
        copied = takers.take(changes).withColumn(
            "is_deleted", F.col("operation") == "D"
        )
        stamped = with_audit_columns(
            copied, F.col("task_key"), F.col("execution_start_date"), self.user
        )
        return stamped.select(
            *DESTINATION_COLUMNS,
            *self._columns,
            *AUDIT_COLUMNS_SCHEMA,
            "is_deleted",
            "change_version",
            PARTITION_COLUMN,
        )

    def _latest_changes(
        self, changes: DataFrame, runs: DataFrame, axis: WindowAxis
    ) -> DataFrame:
        keys = [*self._keys, *axis.window]
        return self._stamped(
            changes,
            runs,
            axis,
            lambda taken: latest_per_key(taken, keys, CHANGE_ORDER_COLUMNS),
        )

    def _merge(
        self, runs: DataFrame, latest: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Stage rows, and let each replace all of its destination's rows that agree with it in the ``keys``.

        Where the destinations are too many to broadcast, every join would shuffle their rows again. Only the
        large ones, which are few, are then merged by joins; each of the others is merged inside one task.
        """
        self.stage.replace(latest)
        keys = [*DESTINATION_COLUMNS, *keys]
        staged = self.stage.read()
        scope = self.target.scope(staged)
        if scope.homes.is_broadcast:
            untouched, merged = self._merged_by_joins(runs, staged, scope, keys)
        else:
            sizes = (
                staged.groupBy("etl_task_key")
                .count()
                .join(runs, F.col("etl_task_key") == F.col("task_key"))
            )
            is_large = F.col("count") + F.col(
                "target_initial_row_count"
            ) > get_hot_key_threshold(runs.sparkSession)
            large = LookupTable(
                sizes.filter(is_large).select(*DESTINATION_COLUMNS), DESTINATION_COLUMNS
            )
            small = (
                large.join(rows, "left_anti")
                for rows in (self.target.read(scope), staged)
            )
            parts = [self._merged_in_tasks(runs, *small, keys)]
            if not large.is_empty:
                of_large = large.join(staged, "left_semi"), self.target.scope(
                    large.pinned
                )
                parts.append(self._merged_by_joins(runs, *of_large, keys))
            untouched, merged = (
                reduce(DataFrame.unionByName, sides)
                for sides in zip(*parts, strict=True)
            )
        self.target.replace(
            untouched.unionByName(merged.drop("change_version", "n_replaced")), scope
        )
        return merged.groupBy(F.col("etl_task_key").alias("task_key")).agg(
            F.count("*").alias("n_written"),
            (F.count("*") - total("n_replaced")).alias("n_gained"),
            F.max("change_version").alias("end_version"),
        )

    def _merged_by_joins(
        self,
        runs: DataFrame,
        staged: DataFrame,
        scope: DestinationScope,
        keys: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """The scope's rows that stay, and the staged rows with what they inherit. Destinations may be of any size."""
        with_keys = self._key_maker(
            scope.homes.pinned.join(runs, list(DESTINATION_COLUMNS))
        )
        keyed = with_keys(staged)
        untouched, replaced = split_by_keys(
            with_keys(self.target.read(scope)), keyed, keys
        )
        return untouched, checkpoint_rows(_inherit_insert_stamps(keyed, replaced, keys))

    def _merged_in_tasks(
        self, runs: DataFrame, stored: DataFrame, staged: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """The same in a single shuffle, for destinations that each fit in a task."""
        is_staged = F.isnotnull("_is_staged")
        same_key = Window.partitionBy(*map(quote, keys))
        rows = stored.unionByName(
            staged.withColumn("_is_staged", F.lit(True)), allowMissingColumns=True
        )
        judged = self._key_maker(runs, is_even=True)(rows).withColumns(
            {
                "_is_touched": F.bool_or(is_staged).over(same_key),
                "_origin": F.min(F.when(~is_staged, _insert_stamp())).over(same_key),
                "n_replaced": F.count_if(~is_staged).over(same_key),
            }
        )
        inherited = judged.withColumn("_origin", F.when(is_staged, F.col("_origin")))
        kept = checkpoint_rows(
            _restore_insert_stamp(inherited)
            .filter(is_staged | ~F.col("_is_touched"))
            .drop("_is_touched")
        )
        untouched = kept.filter(~is_staged).drop(
            "_is_staged", "change_version", "n_replaced"
        )
        return untouched, kept.filter(is_staged).drop("_is_staged")

    def _key_maker(
        self, runs: DataFrame, *, is_even: bool = False
    ) -> Callable[[DataFrame], DataFrame]:
        """What adds the columns to match on to the rows of these runs' destinations, if the runs name their keys."""
        if "key_mask" not in runs.columns:
            return lambda rows: rows
        masks = LookupTable(
            runs.select(*DESTINATION_COLUMNS, "key_mask"), DESTINATION_COLUMNS
        )
        return lambda rows: self._named_keys.with_match_columns(
            masks.join(rows, is_even=is_even)
        )


def _inherit_insert_stamps(
    staged: DataFrame, replaced: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Give each staged row the earliest insert stamp of the rows that it replaces, and their number."""
    origins = replaced.groupBy(*map(quote, keys)).agg(
        F.min(_insert_stamp()).alias("_origin"), F.count("*").alias("n_replaced")
    )
    return _restore_insert_stamp(null_safe_join(staged, origins, keys))


def _insert_stamp() -> Column:
    """A row's insert stamp, or null if it names no run."""
    return F.when(F.isnotnull("insert_task_key"), F.struct(*INSERT_AUDIT_COLUMNS))


def _restore_insert_stamp(rows: DataFrame) -> DataFrame:
    """Make ``_origin`` the insert stamp of the rows that have one."""
    stamp = F.coalesce("_origin", F.struct(*INSERT_AUDIT_COLUMNS))
    return rows.withColumns({name: stamp[name] for name in INSERT_AUDIT_COLUMNS}).drop(
        "_origin"
    )
