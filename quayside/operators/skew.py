"""Detection of hot keys, which have too many rows for a single task.

Detection uses sampling. The sample affects only how work is partitioned, never which rows are processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import quote
from quayside.operators.aggregates import total
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.session import get_shuffle_partitions

# Session config for the maximum number of rows a key can have before it is split across tasks.
HOT_KEY_ROWS_CONF = "spark.quayside.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 200


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have without being split."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


class HotKeys:
    """The hot keys of a DataFrame, each with the number of tasks to split it across.

    A hot key has more than a quarter of the average number of hot rows per shuffle partition. There are
    therefore fewer than four hot keys per shuffle partition, so the list is safe to broadcast. The rows are
    sampled lazily and only once, however many joins share the instance.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._columns = rows, keys
        self._names = [f"_hot_{index}" for index in range(len(keys))]

    @property
    def exist(self) -> bool:
        """Whether any key is hot."""
        return self._keys is not None

    @cached_property
    def _keys(self) -> DataFrame | None:
        spark = self._rows.sparkSession
        threshold = get_hot_key_threshold(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = (
            self._rows.select(*map(quote, self._columns))
            .toDF(*self._names)
            .sample(fraction, seed=0)
        )
        row_count = F.col("count")
        candidates, metrics = checkpoint_with_metrics(
            sample.groupBy(*self._names)
            .count()
            .filter(row_count > threshold * fraction),
            n_rows=total(row_count),
        )
        sampled_rows_per_task = max(
            threshold * fraction,
            metrics["n_rows"] / (4 * get_shuffle_partitions(spark)),
        )
        hot_keys = candidates.filter(row_count > sampled_rows_per_task).select(
            *self._names, F.ceil(row_count / sampled_rows_per_task).alias("_ways")
        )
        return hot_keys if metrics["n_rows"] else None

    def mark(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_ways``, the number of tasks to split each row's key across; it is 1 unless the key is hot."""
        joined = rows.join(
            F.broadcast(self._keys),
            keys_equal(keys, self._names, nulls_match=True),
            "left",
        )
        return joined.drop(*self._names).withColumn(
            "_ways", F.coalesce("_ways", F.lit(1))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split any rows with these key columns into ``(regular, hot)``; the latter is None if no key is hot."""
        if not self.exist:
            return rows, None
        marked = self.mark(rows, self._columns)
        return marked.filter("_ways = 1").drop("_ways"), marked.filter(
            "_ways > 1"
        ).drop("_ways")


def split_hot_groups(
    rows: DataFrame, group_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, hot)`` groups; the latter is None if no group is hot."""
    return HotKeys(rows, group_by).split(rows)


def row_hash(rows: DataFrame) -> Column:
    """Return a hash for salting that is stable across task retries and spreads duplicates from different partitions."""
    hashable_columns = [
        quote(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*hashable_columns, F.spark_partition_id())


def keys_equal(
    left: Sequence[str], right: Sequence[str], *, nulls_match: bool
) -> Column:
    """Build a join condition that compares two lists of columns pairwise for equality."""
    operator = "<=>" if nulls_match else "="
    return F.expr(
        " AND ".join(
            f"{quote(a)} {operator} {quote(b)}"
            for a, b in zip(left, right, strict=True)
        )
    )
