"""Helpers for stacking and exploding rows and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_rows(
    column_names: Sequence[str], *rows: Sequence[Column | str | int | None]
) -> Column:
    """Build a ``stack`` expression that emits each of ``rows`` with the given ``column_names``.

    Strings are treated as column references, and other Python values as literals.
    """
    values = [
        value if isinstance(value, (Column, str)) else F.lit(value)
        for row in rows
        for value in row
    ]
    return F.stack(F.lit(len(rows)), *values).alias(*column_names)


def explode_with_null_sentinel(array_col: Column | str) -> Column:
    """Explode an array with a trailing null sentinel that represents the parent row.

    This lets a single aggregation count both the rows and their elements.
    """
    return F.explode(F.concat(array_col, F.array(F.lit(None))))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by position, as a balanced tree to avoid quadratic plan analysis time."""
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]
