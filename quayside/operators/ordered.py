"""Window functions that handle skewed groups.

A Spark window processes each group in a single task, which is fine except for hot groups. Those are
range-partitioned by their sort order across many tasks, and the small amount of state that a range
needs from earlier ranges is carried forward. The ``order_by`` columns should be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.aggregates import zero_if_null
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.operators.skew import split_hot_groups

BLOCK_ROWS = 4096


def assign_sequential_keys(
    rows: DataFrame, order_by: Sequence[str], key_column: str, *, after: int = 0
) -> DataFrame:
    """Assign consecutive keys to all rows in ``order_by`` order, starting at ``after + 1``.

    Each partition of a distributed sort numbers its own rows, offset by the row counts of the preceding
    partitions. The sorted rows are checkpointed, so the keys are stable across reads.
    """
    # The ID holds the partition ID in its upper bits and the row's index within the partition in the lower 33.
    indexed, n_partitions = _checkpoint_range_partitions(
        rows.orderBy(*order_by).withColumn(
            "_place", F.monotonically_increasing_id() % 2**33
        )
    )
    partition_sizes = (
        dict(indexed.groupBy("_range").count().collect()) if n_partitions > 1 else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(n_partitions - 1)),
        initial=after + 1,
    )
    first_key = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[F.col("_range")]
    return indexed.withColumn(key_column, first_key + F.col("_place")).drop(
        "_range", "_place"
    )


def get_max_key(rows: DataFrame, key_column: str) -> int:
    """Return the highest existing key, or 0 if there are no rows."""
    return rows.agg(zero_if_null(F.max(key_column))).first()[0]


def with_lookback_columns(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    reach: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows within the group.

    ``build_columns`` receives the ordered window spec. Hot groups are processed in blocks, each
    prefixed with a copy of the previous block's last ``reach`` rows.
    """
    regular_rows, hot_rows = split_hot_groups(rows, partition_by)
    result = regular_rows.withColumns(
        build_columns(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    if hot_rows is None:
        return result
    block_size = max(block_rows, reach)
    row_number = F.col("_row")
    block_id = F.floor(row_number / block_size)
    block_ids = F.when(
        row_number % block_size >= block_size - reach, F.array(block_id, block_id + 1)
    ).otherwise(F.array(block_id))
    rows_with_blocks = assign_sequential_keys(
        hot_rows, [*partition_by, *order_by], "_row"
    ).withColumn("_block", F.explode(block_ids))
    windowed = rows_with_blocks.withColumns(
        build_columns(Window.partitionBy("_block", *partition_by).orderBy("_row"))
    )
    return result.unionByName(
        windowed.filter(F.col("_block") == block_id).drop("_row", "_block")
    )


def with_previous(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous_<name>`` lag column for each of ``columns``; it is null in a group's first row."""
    return with_lookback_columns(
        rows,
        partition_by,
        order_by,
        lambda window: {
            f"previous_{name}": F.lag(name).over(window) for name in columns
        },
    )


class RunningAggregate(NamedTuple):
    """An aggregate and the function that combines its partial results over two adjacent row ranges."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Define a count of the preceding rows that satisfy the condition."""
    return running_sum(condition.cast("int"))


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the preceding rows; null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over all preceding rows in the group, excluding the current row."""
    sort_columns = [F.desc(name) if descending else F.asc(name) for name in order_by]

    def apply_window(
        subset: DataFrame,
        window_keys: Sequence[str],
        get_offset: Callable[[str], Column],
    ) -> DataFrame:
        window = _preceding_rows_window(window_keys, sort_columns)
        return subset.withColumns(
            {
                name: combine(aggregate(value).over(window), get_offset(name))
                for name, (value, aggregate, combine) in aggregates.items()
            }
        )

    regular_rows, hot_rows = split_hot_groups(rows, partition_by)
    result = apply_window(regular_rows, partition_by, lambda name: F.lit(None))
    if hot_rows is None:
        return result
    partitioned, n_partitions = _checkpoint_range_partitions(
        hot_rows.repartitionByRange(*partition_by, *sort_columns)
    )
    join_condition = (F.col("_range") == F.col("_into")) & (
        F.struct(*partition_by) == F.col("_group")
    )
    # Hash partitioning would assign several ranges to some tasks and none to others.
    repartitioned = partitioned.repartitionById(n_partitions, "_range")
    rows_with_offsets = repartitioned.join(
        F.broadcast(_compute_partition_offsets(partitioned, partition_by, aggregates)),
        join_condition,
        "left",
    )
    hot_result = apply_window(
        rows_with_offsets,
        ["_range", *partition_by],
        lambda name: F.col("_carried")[name],
    )
    return result.unionByName(hot_result.drop("_range", "_into", "_group", "_carried"))


def _checkpoint_range_partitions(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint range-partitioned rows with their partition ID as ``_range``, and also return the partition count."""
    partitioned, metrics = checkpoint_with_metrics(
        rows.withColumn("_range", F.spark_partition_id()),
        last=zero_if_null(F.max("_range")),
    )
    return partitioned, metrics["last"] + 1


def _compute_partition_offsets(
    partitioned: DataFrame,
    partition_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the partial aggregates that each group carries forward from earlier range partitions.

    Only a partition's first group can have started in an earlier one, so there is at most one row per partition.
    """
    partial_aggregates = partitioned.groupBy("_range", *partition_by).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    window = _preceding_rows_window(partition_by, ["_range"])
    offsets = partial_aggregates.select(
        F.col("_range").alias("_into"),
        F.struct(*partition_by).alias("_group"),
        F.struct(
            *(
                spec.aggregate(name).over(window).alias(name)
                for name, spec in aggregates.items()
            )
        ).alias("_carried"),
        F.count("*").over(window).alias("_ranges_before"),
    )
    return offsets.filter("_ranges_before > 0").drop("_ranges_before")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
