"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.functions.text import quote
from quayside.operators.aggregates import total
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.operators.skew import HotKeys, get_hot_key_threshold, keys_equal, row_hash

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


class LookupTable:
    """A lookup table that can be reused across joins on the same keys.

    The table is checkpointed and its size estimated once. If it is within Spark's broadcast threshold it is
    broadcast, so the input rows are not shuffled. Otherwise a shuffle join is used and the input's hot keys
    are salted, as are the table's in an inner join. Any additional ``metrics`` are computed
    in the same pass and stored in ``measured``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        *,
        nulls_match: bool = False,
        **metrics: Column,
    ):
        self.pinned, self.measured = checkpoint_with_metrics(
            table,
            n_rows=F.count("*"),
            n_text_bytes=total(_variable_length_bytes(table)),
            **metrics,
        )
        estimated_bytes = (
            8 * (len(table.columns) + 1) * self.measured["n_rows"]
            + self.measured["n_text_bytes"]
        )
        self.is_empty = self.measured["n_rows"] == 0
        self.is_broadcast = estimated_bytes <= _get_broadcast_threshold(
            table.sparkSession
        )
        self._keys = list(keys)
        self._nulls_match = nulls_match
        self._table, self._aliases = _with_aliased_keys(self.pinned, keys)

    def join(
        self,
        rows: DataFrame,
        how: str = "left",
        *,
        on: Sequence[str] | None = None,
        where: Column | None = None,
        hot: HotKeys | None = None,
        is_even: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table.

        ``on`` names the join keys in ``rows`` if they differ from the table's, and ``where`` is an additional
        join condition. Joins over similar rows can share their ``hot`` keys, which saves each one
        a sampling pass. ``is_even`` declares that the rows are not skewed, which skips sampling them entirely.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}.")
        keys = on or self._keys
        condition = keys_equal(keys, self._aliases, nulls_match=self._nulls_match)
        if where is not None:
            condition &= where
        if self.is_broadcast:
            return rows.join(F.broadcast(self._table), condition, how).drop(
                *self._aliases
            )
        table, salt_columns = self._table, []
        if not is_even:
            rows, table, salt_columns = _salt_hot_keys(
                rows, keys, table, self._aliases, "_row", hot
            )
        if how == "inner" and self.measured["n_rows"] > get_hot_key_threshold(
            rows.sparkSession
        ):
            table, rows, table_salt_columns = _salt_hot_keys(
                table, self._aliases, rows, keys, "_table"
            )
            salt_columns += table_salt_columns
        if salt_columns:
            condition &= keys_equal(
                salt_columns[::2], salt_columns[1::2], nulls_match=False
            )
        return rows.join(table, condition, how).drop(*self._aliases, *salt_columns)


class KeyFilter:
    """Filters ``rows``, or any subset of them, by whether their key is in ``chosen``.

    If the chosen keys are too large to broadcast but their complement is not, the complement is used to avoid a shuffle.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], chosen: LookupTable):
        self._listed = chosen
        self._lists_chosen = True
        self._hot = HotKeys(rows, keys)
        if not chosen.is_broadcast:
            distinct_keys = rows.select(*map(quote, keys)).distinct()
            complement = LookupTable(
                chosen.join(distinct_keys, "left_anti", is_even=True),
                keys,
                nulls_match=True,
            )
            if complement.is_broadcast:
                self._listed = complement
                self._lists_chosen = False

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``chosen``."""
        return self._listed.join(
            rows, "left_semi" if self._lists_chosen else "left_anti", hot=self._hot
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``chosen``."""
        return self._listed.join(
            rows, "left_anti" if self._lists_chosen else "left_semi", hot=self._hot
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join rows to a single-use lookup table; see :class:`LookupTable`."""
    return LookupTable(table, keys, nulls_match=nulls_match).join(rows, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality and no skew handling, for inputs with roughly one row per key."""
    right, aliases = _with_aliased_keys(right, keys)
    return left.join(right, keys_equal(keys, aliases, nulls_match=True), how).drop(
        *aliases
    )


def _salt_hot_keys(
    skewed: DataFrame,
    skewed_keys: Sequence[str],
    replicated: DataFrame,
    replicated_keys: Sequence[str],
    prefix: str,
    known_hot_keys: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on the skewed side, and replicate the other side's matching rows once per salt value.

    Also returns the names of the two salt columns to join on, or an empty list if no key is hot.
    """
    hot_keys = known_hot_keys or HotKeys(skewed, skewed_keys)
    salt_column = f"{prefix}_salt"
    replica_column = f"{prefix}_copy"
    if not hot_keys.exist:
        return skewed, replicated, []
    skewed = hot_keys.mark(skewed, skewed_keys).withColumn(
        salt_column, F.pmod(row_hash(skewed), "_ways") + 1
    )
    replicated = hot_keys.mark(replicated, replicated_keys).withColumn(
        replica_column, F.explode(F.sequence(F.lit(1), "_ways"))
    )
    return skewed.drop("_ways"), replicated.drop("_ways"), [salt_column, replica_column]


def _with_aliased_keys(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    aliases = [f"_key_{index}" for index in range(len(keys))]
    return table.withColumnsRenamed(dict(zip(keys, aliases, strict=True))), aliases


def _variable_length_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of each row's variable-length values."""
    string_columns = [
        quote(field.name)
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    json_columns = [
        F.to_json(quote(field.name))
        for field in rows.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return F.octet_length(F.concat_ws("", *string_columns, *json_columns))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
