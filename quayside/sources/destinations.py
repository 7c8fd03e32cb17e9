"""Store many logical destination tables in one physical table, where a load rewrites only its own destinations.

One partition per destination would create thousands of small files, while fixed shared partitions would force
each load to rewrite unrelated destinations. Instead, destinations start in a few hash partitions, and those
rewritten together move to one new partition. A small moves table maps each to its current partition.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import LookupTable, KeyFilter, lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.schemas import DESTINATION_COLUMNS
from quayside.sources.tables import DEFAULT_PARTITIONS, Namespace, Partitioning

PARTITION_COLUMN = "_home"
_MOVES_SCHEMA = {**dict.fromkeys(DESTINATION_COLUMNS, "string"), "_moved_to": "bigint"}


class DestinationScope(NamedTuple):
    """A set of destinations and their current partitions. Valid until those destinations are rewritten."""

    homes: LookupTable
    partitions: list[int]


class DestinationTable:
    """The view ``name``, backed by the tables ``<name>_stored`` and ``<name>_moves``.

    Writing the moves table commits a rewrite, so all its destinations change atomically.
    Stale rows in the old partitions are no longer read, and are removed when the partition is vacated or compacted.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        n_partitions: int = DEFAULT_PARTITIONS,
    ):
        self._columns = dict(columns)
        self._n_hashed = n_partitions
        self._hashed = Partitioning.hashed(DESTINATION_COLUMNS, n_partitions)
        partitioning = Partitioning(
            f"home_of_{n_partitions}", F.col(PARTITION_COLUMN), self._hashed.gathered
        )
        self._stored = namespace.table(f"{name}_stored").create(
            {**columns, PARTITION_COLUMN: "bigint"}, partitioning=partitioning
        )
        self._moves = namespace.table(f"{name}_moves").create(_MOVES_SCHEMA)
        namespace.table(name).create_view(
            self._current_rows(self._stored.name, self._moves.name)
        )

    def columns(self) -> dict[str, str]:
        """Return the column names and types, in order."""
        return dict(self._columns)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN``, the partition of each row's destination. Valid until the destination is rewritten."""
        moves_df = self._moves.read()
        if not moves_df.inputFiles():
            return df.withColumn(PARTITION_COLUMN, self._hashed.value)
        located_df = lookup(df, moves_df, DESTINATION_COLUMNS).withColumn(
            PARTITION_COLUMN, F.coalesce("_moved_to", self._hashed.value)
        )
        return located_df.drop("_moved_to")

    def scope(self, df: DataFrame) -> DestinationScope:
        """Return the distinct destinations in ``df`` and their partitions."""
        destinations_df = self.locate(df.select(*DESTINATION_COLUMNS).distinct())
        partition_lookup = LookupTable(
            destinations_df,
            [*DESTINATION_COLUMNS, PARTITION_COLUMN],
            partitions=F.collect_set(PARTITION_COLUMN),
        )
        return DestinationScope(
            partition_lookup, sorted(partition_lookup.measured["partitions"])
        )

    def place(self, df: DataFrame) -> tuple[DataFrame, DestinationScope]:
        """Checkpoint ``df`` and return it with its destination scope."""
        df = checkpoint_rows(df)
        return df, self.scope(df)

    def read(self, scope: DestinationScope | None = None) -> DataFrame:
        """Read the current rows of all destinations, or only those in ``scope`` using partition pruning."""
        if scope is None:
            tables = {"stored": self._stored.read(), "moves": self._moves.read()}
            return self._stored.spark.sql(
                self._current_rows("{stored}", "{moves}"), **tables
            )
        df = self._stored.read(scope.partitions)
        return (
            KeyFilter(df, [*DESTINATION_COLUMNS, PARTITION_COLUMN], scope.homes)
            .keep(df)
            .drop(PARTITION_COLUMN)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their destinations. Rows returned by :meth:`locate` skip the partition lookup."""
        self._stored.append(df if PARTITION_COLUMN in df.columns else self.locate(df))

    def replace(self, df: DataFrame, scope: DestinationScope | None = None) -> None:
        """Overwrite all destinations with ``df``, or only those in ``scope`` without touching the others' files."""
        if scope is None:
            self._stored.replace(self.locate(df))
        elif scope.partitions:
            new_partition = time.time_ns() // 1000
            self._stored.replace(
                df.withColumn(PARTITION_COLUMN, F.lit(new_partition)), [new_partition]
            )
            new_moves_df = scope.homes.pinned.select(
                *DESTINATION_COLUMNS, F.lit(new_partition).alias("_moved_to")
            )
            self._moves.rewrite(
                lambda moves_df: moves_df.join(
                    new_moves_df, list(DESTINATION_COLUMNS), "left_anti"
                ).union(new_moves_df)
            )
            self._empty_vacated(
                {
                    partition
                    for partition in scope.partitions
                    if partition >= self._n_hashed
                }
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        scope: DestinationScope | None = None,
    ) -> None:
        """Overwrite all destinations, or only those in ``scope``, with ``transform`` applied to their rows."""
        if scope is None or scope.partitions:
            self.replace(transform(self.read(scope)), scope)

    def compact(self) -> None:
        """Compact the current rows into fewer files, dropping stale rows left by moves."""
        self._stored.replace(
            self.locate(self.read()).hint("rebalance", PARTITION_COLUMN)
        )

    def _current_rows(self, stored_table: str, moves_table: str) -> str:
        return f"""
            SELECT * EXCEPT (_home, _moved_to) FROM {stored_table} LEFT JOIN {moves_table} USING (dest_db, dest_schema, dest_tbl)
            WHERE coalesce(_home = _moved_to, _home < {self._n_hashed})"""

    def _empty_vacated(self, old_partitions: set[int]) -> None:
        if old_partitions:
            active_partitions_df = (
                self._moves.read()
                .filter(F.col("_moved_to").isin(*old_partitions))
                .agg(F.collect_set("_moved_to"))
            )
            self._stored.rewrite(
                lambda df: df.limit(0),
                sorted(old_partitions - set(active_partitions_df.first()[0])),
            )
