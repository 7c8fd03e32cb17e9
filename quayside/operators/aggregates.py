"""Grouped aggregations. Spark runs a partial aggregation in each task first, so skewed groups stay cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import quote


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, for example after an outer join."""
    return F.coalesce(value, F.lit(0))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any ``aggregates`` over all of the key's rows."""
    value_columns = [quote(name) for name in rows.columns if name not in keys]
    latest = rows.groupBy(*map(quote, keys)).agg(
        F.max_by(F.struct(*value_columns), F.struct(*map(quote, order_by))).alias(
            "_latest"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = [
        quote(name) if name in keys else f"_latest.{quote(name)}"
        for name in rows.columns
    ]
    return latest.select(*output_columns, *aggregates)
