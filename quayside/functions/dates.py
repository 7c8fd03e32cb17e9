"""Calendar attributes computed as column expressions on a single date.

No attribute depends on other rows, so the same expressions can populate the date dimension or
enrich a sparse fact table without a join or a shuffle. ``date_format`` is avoided because it
depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import holidays
from quayside.functions.holidays import Holidays, holiday_name
from quayside.functions.text import quote, string_array_literal

DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()
QUARTER_NAMES = "First Second Third Fourth".split()

Attributes = dict[str, Callable[[Column], Column]]


def date_key(date: Column) -> Column:
    """Return the date as an integer key in ``yyyyMMdd`` format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)


def is_weekday(date: Column) -> Column:
    """Return whether the date falls on Monday through Friday, ignoring holidays."""
    return F.weekday(date) < 5


def day_suffix(date: Column) -> Column:
    """Return the day of the month with its English ordinal suffix, e.g. ``1st``, ``2nd``, ``11th``."""
    day = F.day(date)
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def weekday_ordinal(date: Column, period: str) -> Column:
    """Return the 1-based occurrence of the date's weekday within its ``"month"``, ``"quarter"`` or ``"year"``."""
    return (F.datediff(date, F.trunc(date, period)) / 7).cast("int") + 1


def week_number(date: Column, period: str) -> Column:
    """Return the week number within the period.

    Unlike ISO weeks, week 1 contains the first day of the period and later weeks start on Sunday.
    """
    return (F.datediff(date, start_of_week(F.trunc(date, period))) / 7).cast("int") + 1


def start_of_week(date: Column) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def _zero_pad(number: Column, width: int = 2) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _four_digit_year(date: Column) -> Column:
    return _zero_pad(F.year(date), 4)


def _named(index: Column, names: Sequence[str]) -> Column:
    return F.element_at(string_array_literal(names), index)


def _build_holiday_attributes(
    uk_holidays: Holidays, us_holidays: Holidays
) -> Attributes:
    return {
        "holiday_uk": lambda date: holiday_name(date, uk_holidays),
        "is_holiday_uk": lambda date: holiday_name(date, uk_holidays).isNotNull(),
        "holiday_usa": lambda date: holiday_name(date, us_holidays),
        "is_holiday_usa": lambda date: holiday_name(date, us_holidays).isNotNull(),
    }


DATE_KEYS: Attributes = {
    "date_key": date_key,
    "date": lambda date: date,
    "full_date_uk": lambda date: F.concat(
        _zero_pad(F.day(date)),
        F.lit("/"),
        _zero_pad(F.month(date)),
        F.lit("/"),
        _four_digit_year(date),
    ),
    "full_date_usa": lambda date: F.concat(
        _zero_pad(F.month(date)),
        F.lit("/"),
        _zero_pad(F.day(date)),
        F.lit("/"),
        _four_digit_year(date),
    ),
}

PARTS_AND_LABELS: Attributes = {
    "day_of_month": F.day,
    "day_suffix": day_suffix,
    "day_name": lambda date: _named(F.dayofweek(date), DAY_NAMES),
    "day_of_year": F.dayofyear,
    "month": F.month,
    "month_name": lambda date: _named(F.month(date), MONTH_NAMES),
    "month_of_quarter": lambda date: ((F.month(date) - 1) % 3 + 1).cast("string"),
    "quarter": F.quarter,
    "quarter_name": lambda date: _named(F.quarter(date), QUARTER_NAMES),
    "year": F.year,
    "year_name": lambda date: F.concat(F.lit("CY "), F.year(date).cast("string")),
    "month_year": lambda date: F.concat(
        _named(F.month(date), [name[:3] for name in MONTH_NAMES]),
        F.lit("-"),
        _four_digit_year(date),
    ),
    "mmyyyy": lambda date: F.concat(_zero_pad(F.month(date)), _four_digit_year(date)),
}

# Despite their names, day_of_quarter and week_of_quarter are both the weekday's ordinal within the quarter.
WEEK_NUMBERS: Attributes = {
    "day_of_week_usa": F.dayofweek,
    "day_of_week_uk": lambda date: F.weekday(date) + 1,
    "is_weekday": is_weekday,
    "day_of_week_in_month": lambda date: weekday_ordinal(date, "month"),
    "day_of_quarter": lambda date: weekday_ordinal(date, "quarter"),
    "day_of_week_in_year": lambda date: weekday_ordinal(date, "year"),
    "week_of_month": lambda date: week_number(date, "month"),
    "week_of_quarter": lambda date: weekday_ordinal(date, "quarter"),
    "week_of_year": lambda date: week_number(date, "year"),
}

PERIOD_BOUNDS: Attributes = {
    "first_day_of_month": lambda date: F.trunc(date, "month"),
    "last_day_of_month": F.last_day,
    "first_day_of_quarter": lambda date: F.trunc(date, "quarter"),
    "last_day_of_quarter": lambda date: F.last_day(
        F.add_months(F.trunc(date, "quarter"), 2)
    ),
    "first_day_of_year": lambda date: F.trunc(date, "year"),
    "last_day_of_year": lambda date: F.make_date(F.year(date), F.lit(12), F.lit(31)),
}

HOLIDAYS = _build_holiday_attributes(holidays.UK_HOLIDAYS, holidays.US_HOLIDAYS)
LITERAL_HOLIDAYS = _build_holiday_attributes(
    holidays.UK_LITERAL_HOLIDAYS, holidays.US_LITERAL_HOLIDAYS
)

ATTRIBUTES = DATE_KEYS | PARTS_AND_LABELS | WEEK_NUMBERS | PERIOD_BOUNDS | HOLIDAYS


def with_date_attributes(
    df: DataFrame,
    date_col: str,
    attribute_names: Iterable[str],
    *,
    prefix: str = "",
    literal_holidays: bool = False,
) -> DataFrame:
    """Add the requested :data:`ATTRIBUTES` derived from a date or timestamp column. Valid for any year.

    A null date yields null attributes, except for the holiday flags, which are false.
    """
    attributes = ATTRIBUTES | LITERAL_HOLIDAYS if literal_holidays else ATTRIBUTES
    date = F.col(quote(date_col)).cast("date")
    new_columns = {}
    for name in attribute_names:
        if name not in attributes:
            raise ValueError(
                f"Unknown calendar attribute {name!r}; choose from {', '.join(attributes)}."
            )
        new_columns[prefix + name] = attributes[name](date)
    return df.withColumns(new_columns)
