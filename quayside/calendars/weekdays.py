"""Filters and aggregations on weekday occurrences within a month, such as "the last Monday of May".

Weekdays are numbered from 1 (Sunday) to 7 (Saturday). Input invoices must already be deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.calendars.dimension import DEFAULT_CALENDAR, Calendar
from quayside.calendars.totals import total_amount, with_invoice_totals
from quayside.functions.dates import date_key
from quayside.functions.text import quote

_MONTH_WEEKDAY_KEYS = ("year", "month", "day_of_week_usa")


def summarize_weekdays_by_month(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the first and last date keys, day count and invoice totals for each month and weekday."""
    days = calendar.days(
        invoices.sparkSession, ["date", "date_key", *_MONTH_WEEKDAY_KEYS]
    )
    in_range_invoices = invoices.withColumnRenamed("invoice_date", "date").filter(
        calendar.covers(F.col("date"))
    )
    summary_df = (
        with_invoice_totals(days, in_range_invoices, ["date"])
        .groupBy(*_MONTH_WEEKDAY_KEYS)
        .agg(
            F.min("date_key").alias("first_key"),
            F.max("date_key").alias("last_key"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_invoices").alias("n_invoices"),
            total_amount(),
        )
    )
    return summary_df.withColumn(
        "amount_per_day", F.col("amount").cast("double") / F.col("n_days")
    )


def rank_weekdays(
    spark: SparkSession, month: int, weekday: int, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return ``(date, date_key, year, n)`` for each occurrence of a weekday in a month, with ``n`` restarting each year."""
    if not (1 <= month <= 12 and 1 <= weekday <= 7):
        raise ValueError(
            f"Expected a month of 1 to 12 and a weekday of 1 to 7, got {month} and {weekday}."
        )
    days = calendar.days(
        spark, ["date", "date_key", "day_of_week_in_month", *_MONTH_WEEKDAY_KEYS]
    )
    matching_days = days.filter(
        (F.col("month") == month) & (F.col("day_of_week_usa") == weekday)
    )
    return matching_days.select(
        "date", "date_key", "year", F.col("day_of_week_in_month").alias("n")
    )


def get_first_or_last_weekday(
    spark: SparkSession,
    month: int,
    weekday: int,
    which: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return ``(date, date_key)`` for the ``"first"`` or ``"last"`` occurrence of a weekday in a month, for each year."""
    if which not in ("first", "last"):
        raise ValueError(f"which must be 'first' or 'last', not {which!r}.")
    is_match = (
        F.col("n") == 1
        if which == "first"
        else F.date_add("date", 7) > F.last_day("date")
    )
    return (
        rank_weekdays(spark, month, weekday, calendar)
        .filter(is_match)
        .select("date", "date_key")
    )


def filter_facts_by_weekday(
    facts: DataFrame,
    date_col: str,
    selections: Mapping[str, tuple[int, int, str]],
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the facts matching each named ``(month, weekday, "first" | "last")`` selection, in a single scan."""
    selection_dfs = [
        get_first_or_last_weekday(facts.sparkSession, *selection, calendar).withColumn(
            "selection", F.lit(name)
        )
        for name, selection in selections.items()
    ]
    days = reduce(DataFrame.union, selection_dfs).withColumnRenamed("date", date_col)
    return facts.filter(calendar.covers(F.col(quote(date_col)))).join(
        calendar.for_join(days), date_col
    )


def aggregate_day_after_nth_weekday(
    invoices: DataFrame, month: int, weekday: int, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate invoices for the day after each occurrence of a weekday in a month, by year and occurrence number."""
    next_days = rank_weekdays(
        invoices.sparkSession, month, weekday, calendar
    ).withColumn("date", F.date_add("date", 1))
    next_day_invoices = invoices.withColumnRenamed("invoice_date", "date").filter(
        F.dayofweek("date") == weekday % 7 + 1
    )
    return with_invoice_totals(next_days, next_day_invoices, ["date"]).select(
        "year",
        "n",
        F.col("date_key").alias("anchor_key"),
        date_key(F.col("date")).alias("next_key"),
        "n_invoices",
        "amount",
    )
