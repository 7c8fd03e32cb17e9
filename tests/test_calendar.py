"""Test the date dimension against a reference calendar built day by day in Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from quayside.calendars import queries, weekdays
from quayside.calendars.dimension import COLUMNS, DEFAULT_CALENDAR, Calendar
from quayside.functions.dates import with_date_attributes
from quayside.functions.holidays import MONDAY
from tests.helpers import assert_same_rows, query_duckdb, make_df, get_query_plan

TWO_CENTURY_CALENDAR = Calendar(date(1900, 1, 1), date(2101, 1, 1))

# Published Easter Sundays, including the earliest and latest possible dates and the formula's two special cases.
EASTER_DATES = "1818-03-22 1943-04-25 1954-04-18 1981-04-19 2000-04-23 2008-03-23 2019-04-21 2049-04-18 2285-03-22".split()


def build_expected_year(year: int) -> list[dict]:
    days = [
        day for n in range(366) if (day := date(year, 1, 1) + timedelta(n)).year == year
    ]
    rows = {day: build_expected_labels(day) for day in days}
    for period, key in (
        ("month", lambda d: d.month),
        ("quarter", lambda d: (d.month + 2) // 3),
        ("year", lambda d: 0),
    ):
        days_by_period = defaultdict(list)
        for day in days:
            days_by_period[key(day)].append(day)
        for period_days in days_by_period.values():
            weekday_counts, week = Counter(), 0
            for day in period_days:
                weekday_counts[day.weekday()] += 1
                week += day == period_days[0] or day.isoweekday() == 7
                rows[day] |= {
                    f"first_day_of_{period}": period_days[0],
                    f"last_day_of_{period}": period_days[-1],
                }
                if period == "quarter":
                    rows[day] |= {
                        "day_of_quarter": weekday_counts[day.weekday()],
                        "week_of_quarter": weekday_counts[day.weekday()],
                    }
                else:
                    rows[day] |= {
                        f"day_of_week_in_{period}": weekday_counts[day.weekday()],
                        f"week_of_{period}": week,
                    }
    return list(rows.values())


def build_expected_labels(day: date) -> dict:
    quarter = (day.month + 2) // 3
    suffix = (
        "th"
        if day.day in (11, 12, 13)
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "date": day,
        "full_date_uk": f"{day:%d/%m/%Y}",
        "full_date_usa": f"{day:%m/%d/%Y}",
        "day_of_month": day.day,
        "day_suffix": f"{day.day}{suffix}",
        "day_name": f"{day:%A}",
        "day_of_week_usa": day.isoweekday() % 7 + 1,
        "day_of_week_uk": day.isoweekday(),
        "day_of_year": int(f"{day:%j}"),
        "month": day.month,
        "month_name": f"{day:%B}",
        "month_of_quarter": str(day.month - 3 * (quarter - 1)),
        "quarter": quarter,
        "quarter_name": ("First", "Second", "Third", "Fourth")[quarter - 1],
        "year": day.year,
        "year_name": f"CY {day.year}",
        "month_year": f"{day:%b-%Y}",
        "mmyyyy": f"{day:%m%Y}",
        "is_weekday": day.isoweekday() < 6,
    }


def collect_holidays(spark, calendar: Calendar, column: str) -> dict[str, str]:
    holidays_df = calendar.days(spark, ["date", column, f"is_{column}"]).filter(
        f"is_{column}"
    )
    return {f"{row.date:%m-%d}": row[column] for row in holidays_df.collect()}


def test_date_attributes_match_reference_over_two_centuries(cluster):
    expected = [row for year in range(1900, 2101) for row in build_expected_year(year)]
    assert (
        TWO_CENTURY_CALENDAR.days(cluster, list(expected[0])).toArrow().to_pylist()
        == expected
    )


def test_labels_are_correct_for_date_skipped_by_session_time_zone(cluster):
    cluster.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    skipped_day = Calendar(date(2011, 12, 30), date(2011, 12, 31)).days(cluster).first()
    assert (skipped_day.full_date_uk, skipped_day.day_name) == ("30/12/2011", "Friday")


def test_easter_holidays_match_published_dates(spark):
    sundays = [date.fromisoformat(text) for text in EASTER_DATES]
    surrounding_days = [
        {"day": sunday + timedelta(n)} for sunday in sundays for n in range(-9, 6)
    ]
    holidays_df = with_date_attributes(
        make_df(spark, {"day": "date"}, *surrounding_days), "day", ["holiday_uk"]
    ).dropna()
    offsets = {"Good Friday": -2, "Easter Monday": 1}
    assert_same_rows(
        holidays_df,
        [
            (sunday + timedelta(n), name)
            for sunday in sundays
            for name, n in offsets.items()
        ],
    )


def test_us_holidays_for_2016(spark):
    holidays = collect_holidays(
        spark, Calendar(date(2016, 1, 1), date(2017, 1, 1)), "holiday_usa"
    )
    assert (
        list(holidays)
        == "01-01 01-18 02-14 02-15 03-17 05-08 05-30 06-19 07-04 09-05 10-31 11-08 11-24 12-25".split()
    )
    assert holidays["11-08"] == "Election Day"


def test_literal_holidays_use_fixed_dates(spark):
    calendar = Calendar(date(2016, 1, 1), date(2017, 1, 1), literal_holidays=True)
    assert (
        list(collect_holidays(spark, calendar, "holiday_uk"))
        == "01-01 04-18 04-21 05-05 05-26 08-25 12-25 12-26".split()
    )
    assert (
        list(collect_holidays(spark, calendar, "holiday_usa"))
        == "01-01 02-14 03-17 07-04 10-31 12-25".split()
    )


@pytest.mark.parametrize(
    ("month", "which", "holiday"),
    [(5, "last", "Memorial Day"), (9, "first", "Labor Day")],
)
def test_first_and_last_weekdays_match_holiday_rules(spark, month, which, holiday):
    days_df = TWO_CENTURY_CALENDAR.days(spark, ["date", "date_key", "holiday_usa"])
    mondays_df = weekdays.get_first_or_last_weekday(
        spark, month, MONDAY, which, TWO_CENTURY_CALENDAR
    )
    assert_same_rows(
        mondays_df, days_df.filter(days_df.holiday_usa == holiday).drop("holiday_usa")
    )


def test_empty_calendar_contains_only_unknown_member(spark):
    (member,) = Calendar(date(2020, 1, 1), date(2019, 1, 1)).dimension(spark).collect()
    assert member[:4] == (-1, date(1990, 1, 1), "1/1/1990", "1/1/1990")
    assert set(member[4:]) == {0, "NA", date(1990, 1, 1)}


def test_attach_maps_null_and_out_of_range_timestamps_to_unknown_member(spark):
    timestamps = [
        datetime(2019, 12, 31, 23, 59),
        datetime(2020, 1, 1),
        datetime(1990, 1, 1),
        None,
    ]
    facts_df = make_df(
        spark,
        {"sold.at": "timestamp_ntz"},
        *({"sold.at": timestamp} for timestamp in timestamps),
    )
    enriched_df = DEFAULT_CALENDAR.attach(
        facts_df, "sold.at", ["year"], prefix="sold_"
    ).select("sold_date_key", "sold_year")
    assert_same_rows(enriched_df, [(20191231, 2019), *[(-1, 0)] * 3])


def test_publish_overwrites_existing_dimension(warehouse):
    table = warehouse.table("dw", "core", "dim_date")
    Calendar(date(1980, 1, 1), date(1981, 1, 1)).publish(table)
    DEFAULT_CALENDAR.publish(table)
    assert (table.read().count(), table.read().columns) == (9132, list(COLUMNS))


def test_each_invoice_maps_to_exactly_one_date_key(spark, awkward_dir):
    counts, amounts = Counter(), Counter()
    for _, day, amount in query_duckdb(
        awkward_dir,
        "SELECT DISTINCT invoice_id, invoice_date, amount FROM invoice_facts",
    ):
        key = int(f"{day:%Y%m%d}") if day and 1995 <= day.year <= 2019 else -1
        counts[key] += 1
        amounts[key] += amount or 0
    daily_totals = (
        queries.invoices_by_calendar_day(spark, awkward_dir)
        .select("date_key", "n_invoices", "amount")
        .collect()
    )
    assert len(daily_totals) == 9132
    assert_same_rows(
        [row for row in daily_totals if row.n_invoices],
        [(key, counts[key], amounts[key]) for key in counts],
    )


def test_attach_does_not_broadcast_large_calendar(cluster):
    facts_df = cluster.sql("SELECT DATE '2345-06-07' + int(id) AS day FROM range(1)")
    enriched_df = Calendar(date(1900, 1, 1), date(2400, 1, 1)).attach(
        facts_df, "day", ["year"]
    )
    assert "Broadcast" not in get_query_plan(enriched_df) and enriched_df.first()[
        1:
    ] == (23450607, 2345)


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="Unknown calendar attribute"):
        DEFAULT_CALENDAR.days(spark, ["season"])
    with pytest.raises(ValueError, match="month of 1 to 12"):
        weekdays.rank_weekdays(spark, 13, MONDAY)
    with pytest.raises(ValueError, match="'first' or 'last'"):
        weekdays.get_first_or_last_weekday(spark, 1, MONDAY, "middle")
