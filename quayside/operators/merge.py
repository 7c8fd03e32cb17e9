"""Updates and upserts as DataFrame transformations; tables persist the result as a new snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import quote
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import LookupTable
from quayside.operators.skew import HotKeys


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the assignments to rows where the condition is true; null counts as false.

    The condition and all assignments are evaluated against the original row, and column types are preserved.
    """
    unknown_columns = sorted(set(assignments) - set(rows.columns))
    if unknown_columns:
        raise ValueError(
            f"Cannot assign to unknown columns: {', '.join(unknown_columns)}."
        )
    return rows.withColumns(
        {
            name: F.when(condition, value.cast(rows.schema[name].dataType)).otherwise(
                F.col(quote(name))
            )
            for name, value in assignments.items()
        }
    )


def split_by_keys(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into ``(unmatched, matched)`` rows by whether their key appears in ``staged``.

    Staged keys must be unique, and the comparison is null-safe. Only the key columns are joined, so a small
    batch is broadcast and the target is not shuffled.
    """
    staged_keys = LookupTable(staged.select(*map(quote, keys)), keys, nulls_match=True)
    hot_keys = HotKeys(target, keys)
    return staged_keys.join(target, "left_anti", hot=hot_keys), staged_keys.join(
        target, "left_semi", hot=hot_keys
    )


def merge_latest(
    target: DataFrame, staged: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``staged`` into ``target``, keeping the latest row by ``order_by`` from either side for each staged key.

    An older row never replaces a newer one, so batches can be replayed or merged out of order.
    """
    unmatched, matched = split_by_keys(target, staged, keys)
    return unmatched.unionByName(
        latest_per_key(matched.unionByName(staged), keys, order_by)
    )
