"""Maintain the latest state of each source row from a CDC stream.

Rewriting a large table for every micro-batch is too expensive. Batches are therefore buffered in a
pending table until they exceed a fraction of the main table's size, and are then merged in one pass.
A merge-on-read view over both tables is up to date after every batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import quote
from quayside.operators.aggregates import latest_per_key
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.operators.merge import merge_latest
from quayside.schemas import CHANGE_ORDER_COLUMNS, PERSON_SCHEMA, SOURCE_COLUMNS
from quayside.session import run_concurrently
from quayside.sources.tables import DEFAULT_PARTITIONS, Namespace, Partitioning
from quayside.streaming.options import StreamOptions

_CURRENT_ROWS_SQL = """
SELECT {columns} FROM {merged} AS merged LEFT ANTI JOIN {pending} AS pending ON {same_key}
UNION ALL
SELECT latest.*
FROM (
    SELECT max_by(struct(*), struct(change_version, change_id)) AS latest
    FROM (
        SELECT {columns} FROM {merged} AS merged LEFT SEMI JOIN {pending} AS pending ON {same_key}
        UNION ALL
        SELECT * FROM {pending}
    )
    GROUP BY {keys}
)
"""


class LatestStateSink:
    """A ``foreachBatch`` sink that maintains the view ``name``, with one row per source and key, including soft deletes.

    A row is only replaced by a higher version, so duplicate, replayed and out-of-order changes are
    safe. With a ``pending_share`` of 0, every batch is merged immediately.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        *,
        columns: Mapping[str, str] = PERSON_SCHEMA,
        keys: Sequence[str] = ("user_id",),
        n_partitions: int = DEFAULT_PARTITIONS,
        pending_share: float = 0.1,
    ):
        self._columns = {
            **dict.fromkeys(SOURCE_COLUMNS, "string"),
            **columns,
            **dict.fromkeys(CHANGE_ORDER_COLUMNS, "bigint"),
            "is_deleted": "boolean",
        }
        self._keys = [*keys, *SOURCE_COLUMNS]
        self._pending_share = pending_share
        self._sizes: tuple[int, int] | None = None
        self._by_source = Partitioning.hashed(SOURCE_COLUMNS, n_partitions)
        self.merged = namespace.table(f"{name}_merged").create(
            self._columns, partitioning=self._by_source
        )
        self.pending = namespace.table(f"{name}_pending").create(self._columns)
        self._view = namespace.table(name)
        self._view.create_view(
            _CURRENT_ROWS_SQL.format(
                merged=self.merged.name,
                pending=self.pending.name,
                columns=", ".join(map(quote, self._columns)),
                keys=", ".join(map(quote, self._keys)),
                same_key=" AND ".join(
                    f"merged.{key} <=> pending.{key}" for key in map(quote, self._keys)
                ),
            )
        )

    def read(self) -> DataFrame:
        """Return the latest state of every row."""
        return self._view.read()

    def start(self, changes_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the streaming query that upserts ``changes_df``."""
        updates_df = changes_df.withColumn(
            "is_deleted", F.col("operation") == "D"
        ).select(*map(quote, self._columns))
        return options.start(
            changes_df.sparkSession,
            updates_df.writeStream.foreachBatch(self._load_batch),
        )

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        (latest_df, metrics), (n_merged, n_pending) = run_concurrently(
            batch_df.sparkSession,
            lambda: checkpoint_with_metrics(
                self._latest(batch_df),
                n=F.count("*"),
                touched=F.collect_set(self._by_source.value),
            ),
            lambda: self._sizes
            or (self.merged.read().count(), self.pending.read().count()),
        )
        self._sizes, n_unmerged, partitions = (
            None,
            n_pending + metrics["n"],
            sorted(metrics["touched"]),
        )
        if n_unmerged <= self._pending_share * n_merged:
            self.pending.append(latest_df)
            self._sizes = n_merged, n_unmerged
            return
        if n_pending:
            latest_df, partitions = self.merged.place(
                self._latest(self.pending.read().unionByName(latest_df))
            )
        self.merged.rewrite(
            lambda existing_df: merge_latest(
                existing_df, latest_df, self._keys, CHANGE_ORDER_COLUMNS
            ),
            partitions,
        )
        if n_pending:
            self.pending.replace(latest_df.filter(F.lit(False)))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, CHANGE_ORDER_COLUMNS)
