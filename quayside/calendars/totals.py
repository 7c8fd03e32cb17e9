"""Aggregate facts by calendar period. Input invoices must already be deduplicated.

Facts are pre-aggregated by day or week before any window function is applied, so window partition
size is bounded by the calendar no matter how many facts an account or country has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.calendars.dimension import DEFAULT_CALENDAR, UNKNOWN_KEY, Calendar
from quayside.functions.dates import with_date_attributes
from quayside.functions.rows import stack_rows
from quayside.functions.text import string_array_literal
from quayside.operators.aggregates import zero_if_null, total
from quayside.operators.materialize import checkpoint_rows
from quayside.sources.datasets import create_local_dataframe

MONEY_TYPE = "decimal(24,2)"

_REVENUE_TYPE = "decimal(28,2)"
_PERIOD_COLUMNS = ("year", "quarter", "month")
_WEEK_KEYS = ("year", "week_of_year")


def total_amount() -> Column:
    """Return the sum of ``amount``, ignoring nulls."""
    return total("amount").cast(MONEY_TYPE).alias("amount")


def with_invoice_totals(
    days: DataFrame, invoices: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join ``n_invoices`` and ``amount`` totals onto calendar rows, defaulting to 0 where no invoices match."""
    totals = invoices.groupBy(*join_keys).agg(
        F.count("*").alias("n_invoices"), total_amount()
    )
    return days.join(totals, join_keys, "left").withColumns(
        {name: zero_if_null(name) for name in ("n_invoices", "amount")}
    )


def aggregate_by_dimension_member(
    invoices: DataFrame, dimension: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add invoice totals to every row of a stored date dimension, including the unknown member."""
    keyed_invoices = invoices.withColumn(
        "date_key", calendar.key(F.col("invoice_date"))
    )
    return with_invoice_totals(dimension, keyed_invoices, ["date_key"])


def find_holiday_corrections(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find dates whose holiday status changes when a dimension with fixed-date holidays is rebuilt with the actual rules.

    Each row includes the invoice totals for that date and country, to show the impact on reports.
    """
    holiday_cols = ("holiday_uk", "holiday_usa")
    days = with_date_attributes(
        calendar.days(invoices.sparkSession, ["date"]), "date", holiday_cols
    )
    days = with_date_attributes(
        days, "date", holiday_cols, prefix="literal_", literal_holidays=True
    )
    country_rows = [
        (F.lit(country), name, f"literal_{name}")
        for country, name in zip(("UK", "US"), holiday_cols, strict=True)
    ]
    holidays = days.select(
        "date", stack_rows(("country", "holiday", "literal_holiday"), *country_rows)
    )
    changed_days = holidays.filter(F.isnull("holiday") != F.isnull("literal_holiday"))
    return with_invoice_totals(
        changed_days,
        invoices.withColumnRenamed("invoice_date", "date"),
        ["date", "country"],
    )


def aggregate_revenue_by_day_type(
    orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate order count and revenue by year and day type (US holiday, weekday, weekend or unknown).

    Prices are rounded to cents and summed as exact decimals. Null, NaN and infinite prices add no revenue.
    """
    daily_totals = orders.groupBy(F.to_date("o_orderdate").alias("day")).agg(
        F.count("*").alias("n_orders"),
        F.sum(F.col("o_totalprice").try_cast(_REVENUE_TYPE)).alias("revenue"),
    )
    day_type = (
        F.when(F.col("date_key") == UNKNOWN_KEY, "unknown")
        .when(F.col("is_holiday_usa"), "holiday")
        .when(F.col("is_weekday"), "weekday")
        .otherwise("weekend")
    )
    return (
        calendar.attach(daily_totals, "day", ["year", "is_holiday_usa", "is_weekday"])
        .groupBy("year", day_type.alias("day_type"))
        .agg(
            F.sum("n_orders").alias("n_orders"),
            total("revenue").cast(_REVENUE_TYPE).alias("revenue"),
        )
    )


def build_calendar_rollup(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up invoice count, exact distinct account count and amount by month, quarter and year, plus a grand total."""
    account_totals = (
        calendar.attach(invoices, "invoice_date", _PERIOD_COLUMNS)
        .groupBy(*_PERIOD_COLUMNS, "account_id")
        .agg(F.count("*").alias("n_invoices"), total_amount())
    )
    # A rollup over empty input returns no rows, so add a zero-count placeholder to guarantee a grand total.
    placeholder_df = create_local_dataframe(
        invoices.sparkSession, [{"n_invoices": 0}], dict(account_totals.dtypes)
    )
    rollup_df = (
        account_totals.union(placeholder_df)
        .rollup(*_PERIOD_COLUMNS)
        .agg(
            string_array_literal(["month", "quarter", "year", "all"])[
                F.bit_count(F.grouping_id())
            ].alias("grain"),
            F.sum("n_invoices").alias("n_invoices"),
            F.count_distinct("account_id").alias("n_accounts"),
            total_amount(),
        )
    )
    filtered_df = rollup_df.filter("n_invoices > 0 OR grain = 'all'")
    return filtered_df.select(
        "grain", *_PERIOD_COLUMNS, "n_invoices", "n_accounts", "amount"
    )


def compute_period_to_date(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute month-, quarter- and year-to-date totals for each account and invoice date."""
    daily_totals = (
        invoices.filter(calendar.covers(F.col("invoice_date")))
        .groupBy("account_id", "invoice_date")
        .agg(total_amount().alias("day_amount"))
    )

    def running_total(period: str) -> Column:
        window = Window.partitionBy("account_id", "year", period).orderBy(
            "invoice_date"
        )
        return (
            F.sum("day_amount").over(window).cast(MONEY_TYPE).alias(f"{period}_to_date")
        )

    # Repartition by account and year (at most 366 rows per key) so all three windows share one shuffle.
    partitioned_df = with_date_attributes(
        daily_totals, "invoice_date", _PERIOD_COLUMNS
    ).repartition("account_id", "year")
    return partitioned_df.select(
        *daily_totals.columns, *map(running_total, reversed(_PERIOD_COLUMNS))
    )


def weekly_year_over_year(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute weekly totals and year-over-year growth per country, including weeks with no invoices."""
    totals = checkpoint_rows(
        calendar.attach(invoices, "invoice_date", _WEEK_KEYS)
        .groupBy("country", *_WEEK_KEYS)
        .agg(total_amount())
    )
    weeks = (
        calendar.days(invoices.sparkSession, _WEEK_KEYS)
        .groupBy(*_WEEK_KEYS)
        .agg(F.count("*").cast("int").alias("n_days"))
    )
    years = F.explode(F.sequence(F.lit(calendar.start.year), F.lit(calendar.end.year)))
    week_spine = (
        totals.select("country")
        .distinct()
        .withColumn("year", years)
        .join(calendar.for_join(weeks), "year")
    )
    gap_filled_df = (
        week_spine.unionByName(totals, allowMissingColumns=True)
        .groupBy("country", *_WEEK_KEYS)
        .agg(F.max("n_days").alias("n_days"), total_amount())
        .filter("n_days IS NOT NULL")
    )
    prior_year_window = (
        Window.partitionBy("country", "week_of_year")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    prior_amount = F.col("prior_amount")
    growth = F.try_divide(
        (F.col("amount") - prior_amount).cast("double"),
        F.abs(prior_amount).cast("double"),
    )
    return gap_filled_df.withColumn(
        "prior_amount", F.max("amount").over(prior_year_window)
    ).withColumn("growth", growth)
