"""Business-day arithmetic using the holiday calendar of each invoice's country.

Each date is indexed by the cumulative count of business days up to and including it. Date differences
and offsets then reduce to subtraction and addition, so invoices are never exploded into one row per
day. The index is only a few times the size of the calendar, which bounds the broadcast size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.calendars.dimension import DEFAULT_CALENDAR, Calendar
from quayside.functions.text import string_array_literal
from quayside.operators.aggregates import zero_if_null

# Holiday flag column for each country. For other countries, only weekends are non-business days.
HOLIDAY_FLAGS = {"US": "is_holiday_usa", "UK": "is_holiday_uk"}


def build_business_day_index(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return ``(scheme, date, is_open, number)`` for each date and holiday scheme. Scheme 0 has no holidays."""
    flag_cols = list(HOLIDAY_FLAGS.values())
    days = calendar.days(spark, ["date", "is_weekday", *flag_cols])
    scheme_days = days.select(
        "*",
        F.posexplode(F.array(F.lit(False), *flag_cols)).alias("scheme", "is_holiday"),
    )
    flagged_days = scheme_days.select(
        "scheme", "date", (F.col("is_weekday") & ~F.col("is_holiday")).alias("is_open")
    )
    return flagged_days.withColumn(
        "number",
        F.count_if("is_open").over(Window.partitionBy("scheme").orderBy("date")),
    )


def with_business_days_to_pay(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add ``business_days`` from invoice date (exclusive) to payment date (inclusive) and an ``is_late`` flag.

    A payment is late if ``business_days`` exceeds ``terms_days``. Both columns are null if either date
    is null or outside the calendar, or if the payment date precedes the invoice date.
    """
    index_df = build_business_day_index(invoices.sparkSession, calendar)
    issued_df = _with_business_day_number(
        _with_holiday_scheme(invoices),
        index_df,
        calendar,
        "invoice_date",
        "issued_number",
    )
    paid_df = _with_business_day_number(
        issued_df, index_df, calendar, "paid_date", "paid_number"
    )
    elapsed = F.when(
        F.col("paid_date") >= F.col("invoice_date"),
        F.col("paid_number") - F.col("issued_number"),
    )
    return paid_df.select(
        *invoices.columns,
        elapsed.cast("int").alias("business_days"),
        (elapsed > F.col("terms_days")).alias("is_late"),
    )


def with_due_date(
    invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add ``due_date``, which is ``terms_days`` business days after the invoice date.

    If ``terms_days`` is 0, the due date is the invoice date. It is null if ``terms_days`` is null or
    negative, or if either date is outside the calendar.
    """
    index_df = build_business_day_index(invoices.sparkSession, calendar)
    terms_days = F.col("terms_days")
    issued_df = _with_business_day_number(
        _with_holiday_scheme(invoices),
        index_df,
        calendar,
        "invoice_date",
        "issued_number",
    )
    business_days = index_df.filter("is_open").select(
        "scheme", "number", F.col("date").alias("open_day")
    )
    due_df = issued_df.withColumn("number", F.col("issued_number") + terms_days)
    due_date = F.when(terms_days > 0, F.col("open_day")).when(
        (terms_days == 0) & F.isnotnull("number"), F.col("invoice_date")
    )
    return due_df.join(
        calendar.for_join(business_days), ["scheme", "number"], "left"
    ).select(*invoices.columns, due_date.alias("due_date"))


def _with_holiday_scheme(invoices: DataFrame) -> DataFrame:
    scheme = zero_if_null(
        F.array_position(string_array_literal(HOLIDAY_FLAGS), F.col("country"))
    )
    return invoices.withColumn("scheme", scheme.cast("int"))


def _with_business_day_number(
    invoices: DataFrame,
    index_df: DataFrame,
    calendar: Calendar,
    date_col: str,
    output_col: str,
) -> DataFrame:
    lookup_df = index_df.select("scheme", "date", "number").toDF(
        "scheme", date_col, output_col
    )
    return invoices.join(calendar.for_join(lookup_df), ["scheme", date_col], "left")
