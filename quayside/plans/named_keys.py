"""Merge keys that are configured per request.

Rows are joined on all candidate columns, with those outside the destination's merge key set to null.
This lets a single join handle every combination of key columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import quote, string_array_literal


class MergeKeyMasks:
    """Encodes a merge key as a ``key_mask`` bitmask, with one bit per candidate column."""

    def __init__(self, columns: Iterable[str]):
        self._columns = list(columns)
        self.matched_on = [f"_match_{index}" for index in range(len(self._columns))]

    def mask_of(self, key_columns: Iterable[str]) -> int:
        """Return the bitmask for the given key columns."""
        return sum(1 << self._columns.index(name) for name in set(key_columns))

    def requested_mask(self) -> Column:
        """Return the bitmask for a request's ``primary_join_keys``."""
        bits = [
            F.array_contains(_names(), name).cast("int") * (1 << bit)
            for bit, name in enumerate(self._columns)
        ]
        return sum(bits).cast("bigint")

    def fault(self) -> Column:
        """Return the validation error for a request's ``primary_join_keys``, or null if they are valid."""
        unknown_columns = F.array_except(_names(), string_array_literal(self._columns))
        return F.when(_names().isNull(), "No key columns are named").when(
            F.size(unknown_columns) > 0,
            F.concat(F.lit("Unknown key columns: "), F.to_json(unknown_columns)),
        )

    def with_match_columns(self, df: DataFrame) -> DataFrame:
        """Add the ``matched_on`` join columns to a DataFrame that has a ``key_mask`` column."""
        return df.withColumns(
            {
                self.matched_on[bit]: F.when(
                    F.getbit("key_mask", F.lit(bit)) == 1, F.col(quote(name))
                )
                for bit, name in enumerate(self._columns)
            }
        )


def _names() -> Column:
    return F.transform(
        F.split(F.lower("primary_join_keys"), ","), lambda name: F.trim(name)
    )
