"""Calendar report queries that read from a directory of input datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.calendars import business_days, totals, weekdays
from quayside.calendars.dimension import DEFAULT_CALENDAR
from quayside.functions import dates
from quayside.functions.holidays import MONDAY, UK_LITERAL_HOLIDAYS, holiday_name
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import Warehouse


def date_keys_and_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date keys, date parts and English labels for each invoice date."""
    return _read_invoice_date_attributes(
        spark, sf_dir, [*dates.DATE_KEYS, *dates.PARTS_AND_LABELS]
    )


def week_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekday numbers, weekday ordinals and Sunday-based week numbers for each invoice date."""
    return _read_invoice_date_attributes(spark, sf_dir, dates.WEEK_NUMBERS)


def period_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last day of each invoice's month, quarter and year."""
    return _read_invoice_date_attributes(spark, sf_dir, dates.PERIOD_BOUNDS)


def us_holidays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the US holiday or observance, if any, for each invoice date."""
    return _read_invoice_date_attributes(
        spark, sf_dir, ["holiday_usa", "is_holiday_usa"]
    )


def uk_holidays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the UK holiday for each invoice date under both the actual and the fixed-date rules."""
    invoices = _read_distinct_invoices(spark, sf_dir, "invoice_date")
    enriched_df = dates.with_date_attributes(
        invoices, "invoice_date", ["holiday_uk", "is_holiday_uk"]
    )
    literal_holiday = holiday_name(F.col("invoice_date"), UK_LITERAL_HOLIDAYS)
    return enriched_df.withColumn("holiday_uk_literal", literal_holiday).drop(
        "invoice_date"
    )


def attach_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join every invoice row to the date dimension on both its invoice date and its payment date."""
    facts = read_dataset(spark, sf_dir, "invoice_facts").select(
        "invoice_id", "invoice_date", "paid_date"
    )
    for date_col, prefix in (("invoice_date", "issued_"), ("paid_date", "paid_")):
        facts = DEFAULT_CALENDAR.attach(
            facts, date_col, ["year", "month_year", "is_weekday"], prefix=prefix
        )
    return facts.drop("invoice_date", "paid_date")


def invoices_by_calendar_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full date dimension to a table and return its rows with their invoice totals."""
    table = Warehouse.scratch(spark).table("dw", "core", "dim_date")
    DEFAULT_CALENDAR.publish(table)
    return totals.aggregate_by_dimension_member(
        _read_distinct_invoices(spark, sf_dir, "invoice_date", "amount"), table.read()
    )


def holiday_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dates whose holiday status differs between the actual and fixed-date rules, with invoice totals."""
    return totals.find_holiday_corrections(
        _read_distinct_invoices(spark, sf_dir, "country", "invoice_date", "amount")
    )


def weekday_extents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first date, last date, day count and average daily amount for each month and weekday."""
    return weekdays.summarize_weekdays_by_month(
        _read_distinct_invoices(spark, sf_dir, "invoice_date", "amount")
    )


def first_last_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices dated on the last Monday of May or the first Monday of September."""
    selections = {
        "last_monday_may": (5, MONDAY, "last"),
        "first_monday_september": (9, MONDAY, "first"),
    }
    matched_df = weekdays.filter_facts_by_weekday(
        read_dataset(spark, sf_dir, "invoice_facts"), "invoice_date", selections
    )
    return matched_df.select("invoice_id", "selection", "date_key", "amount").distinct()


def day_after_nth_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoice totals for the day after each Monday in November. The first of these is US Election Day."""
    return weekdays.aggregate_day_after_nth_weekday(
        _read_distinct_invoices(spark, sf_dir, "invoice_date", "amount"), 11, MONDAY
    )


def revenue_by_day_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order revenue by year and day type (US holiday, weekday or weekend)."""
    return totals.aggregate_revenue_by_day_type(read_dataset(spark, sf_dir, "orders"))


def calendar_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoice totals by month, quarter and year, plus a grand total."""
    return totals.build_calendar_rollup(
        _read_distinct_invoices(spark, sf_dir, "account_id", "invoice_date", "amount")
    )


def period_to_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date totals for each account and invoice date."""
    return totals.compute_period_to_date(
        _read_distinct_invoices(spark, sf_dir, "account_id", "invoice_date", "amount")
    )


def weekly_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each country's weekly totals with the same week of the prior year."""
    return totals.weekly_year_over_year(
        _read_distinct_invoices(spark, sf_dir, "country", "invoice_date", "amount")
    )


def business_days_to_pay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of business days taken to pay each invoice and whether the payment was late."""
    invoices = _read_distinct_invoices(
        spark, sf_dir, "country", "invoice_date", "paid_date", "terms_days"
    )
    return business_days.with_business_days_to_pay(invoices).select(
        "invoice_id", "business_days", "is_late"
    )


def business_day_due_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice's due date, counting payment terms in business days."""
    invoices = _read_distinct_invoices(
        spark, sf_dir, "country", "invoice_date", "terms_days"
    )
    return business_days.with_due_date(invoices).select("invoice_id", "due_date")


def _read_distinct_invoices(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    """Read one row per invoice. Duplicates are exact copies, so deduplicating on the selected columns is enough."""
    return (
        read_dataset(spark, sf_dir, "invoice_facts")
        .select("invoice_id", *columns)
        .distinct()
    )


def _read_invoice_date_attributes(
    spark: SparkSession, sf_dir: str, attributes: Iterable[str]
) -> DataFrame:
    invoices = _read_distinct_invoices(spark, sf_dir, "invoice_date")
    return dates.with_date_attributes(invoices, "invoice_date", attributes).drop(
        "invoice_date"
    )
