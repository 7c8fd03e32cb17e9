"""UK and US holiday rules, valid for any Gregorian year.

Observances such as Halloween count as holidays. Substitute days for weekend holidays and one-off
date changes are not modeled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

# The earliest day of the month on which a weekday's first, second, ... occurrence can fall.
FIRST = 1
SECOND = 8
THIRD = 15
FOURTH = 22
LAST_OF_31 = 25


@dataclass(frozen=True)
class FixedHoliday:
    """A holiday that falls on the same date every year."""

    month: int
    day: int

    def falls_on(self, date: Column) -> Column:
        """Return whether the holiday falls on the given date."""
        return (F.month(date) == self.month) & (F.day(date) == self.day)


@dataclass(frozen=True)
class FloatingHoliday:
    """A holiday on the first ``weekday`` on or after ``earliest_day``, starting in the year ``since`` if set."""

    month: int
    earliest_day: int
    weekday: int
    since: int | None = None

    def falls_on(self, date: Column) -> Column:
        """Return whether the holiday falls on the given date."""
        in_day_range = F.day(date).between(self.earliest_day, self.earliest_day + 6)
        matches = (
            (F.dayofweek(date) == self.weekday)
            & (F.month(date) == self.month)
            & in_day_range
        )
        return matches if self.since is None else matches & (F.year(date) >= self.since)


@dataclass(frozen=True)
class EasterRelativeHoliday:
    """A holiday offset from Easter Sunday by ``days``; negative offsets fall before Easter."""

    days: int

    def falls_on(self, date: Column) -> Column:
        """Return whether the holiday falls on the given date."""
        weekday_matches = F.dayofweek(date) == self.days % 7 + SUNDAY
        return weekday_matches & (
            F.datediff(date, easter_sunday(F.year(date))) == self.days
        )


Holidays = Mapping[str, FixedHoliday | FloatingHoliday | EasterRelativeHoliday]

# Each country's holidays in calendar order, keyed by the display name used in the date dimension.
UK_HOLIDAYS: Holidays = {
    "New Year's Day": FixedHoliday(1, 1),
    "Good Friday": EasterRelativeHoliday(-2),
    "Easter Monday": EasterRelativeHoliday(1),
    "Early May Bank Holiday": FloatingHoliday(5, FIRST, MONDAY),
    "Spring Bank Holiday": FloatingHoliday(5, LAST_OF_31, MONDAY),
    "Summer Bank Holiday": FloatingHoliday(8, LAST_OF_31, MONDAY),
    "Christmas Day": FixedHoliday(12, 25),
    "Boxing Day": FixedHoliday(12, 26),
}

US_HOLIDAYS: Holidays = {
    "New Year's Day": FixedHoliday(1, 1),
    "Martin Luther King Jr Day": FloatingHoliday(1, THIRD, MONDAY, since=1983),
    "Valentine's Day": FixedHoliday(2, 14),
    "President's Day": FloatingHoliday(2, THIRD, MONDAY),
    "Saint Patrick's Day": FixedHoliday(3, 17),
    "Mother's Day": FloatingHoliday(5, SECOND, SUNDAY),
    "Memorial Day": FloatingHoliday(5, LAST_OF_31, MONDAY),
    "Father's Day": FloatingHoliday(6, THIRD, SUNDAY),
    "Independence Day": FixedHoliday(7, 4),
    "Labor Day": FloatingHoliday(9, FIRST, MONDAY),
    "Halloween": FixedHoliday(10, 31),
    "Election Day": FloatingHoliday(11, 2, TUESDAY),
    "Thanksgiving Day": FloatingHoliday(11, FOURTH, THURSDAY),
    "Christmas Day": FixedHoliday(12, 25),
}

# Names and dates as stored in legacy date dimensions: all dates are fixed, and one name is misspelled.
UK_LITERAL_HOLIDAYS: Holidays = {
    "New Year's Day": FixedHoliday(1, 1),
    "Good Friday": FixedHoliday(4, 18),
    "Easter Monday": FixedHoliday(4, 21),
    "Early May Bank Holiday": FixedHoliday(5, 5),
    "Spring Bank Holiday": FixedHoliday(5, 26),
    "Summer Bank Holiday": FixedHoliday(8, 25),
    "Christmas Day": FixedHoliday(12, 25),
    "Boxing Day": FixedHoliday(12, 26),
}

US_LITERAL_HOLIDAYS: Holidays = {
    "New Year's Day": FixedHoliday(1, 1),
    "Valentine's Day": FixedHoliday(2, 14),
    "Saint Patrick's Day": FixedHoliday(3, 17),
    "Independance Day": FixedHoliday(7, 4),
    "Halloween": FixedHoliday(10, 31),
    "Christmas Day": FixedHoliday(12, 25),
}


def holiday_name(date: Column, holidays: Holidays) -> Column:
    """Return the name of the holiday on the date, or null if there is none."""
    return F.coalesce(
        *(F.when(rule.falls_on(date), name) for name, rule in holidays.items())
    )


def easter_sunday(year: Column) -> Column:
    """Compute Easter Sunday for a Gregorian year using Lichtenberg's form of Gauss's algorithm."""
    century = F.floor(year / 100)
    metonic_year = year % 19
    skipped_leap_days = F.floor((3 * century + 3) / 4)
    lunar_offset = F.pmod(
        19 * metonic_year + 15 + skipped_leap_days - F.floor((8 * century + 13) / 25),
        30,
    )
    days_after_equinox = lunar_offset - F.floor(
        (lunar_offset + F.floor(metonic_year / 11)) / 29
    )
    paschal_full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
    )
    return F.next_day(paschal_full_moon, "Sunday")
