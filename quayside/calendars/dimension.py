"""The date dimension: one row per day with 36 attributes, and one row for unknown dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import date_key, with_date_attributes
from quayside.functions.text import quote
from quayside.sources.tables import Table

# Dimension columns, in output order.
COLUMNS = (
    "date_key",
    "date",
    "full_date_uk",
    "full_date_usa",
    "day_of_month",
    "day_suffix",
    "day_name",
    "day_of_week_usa",
    "day_of_week_uk",
    "day_of_week_in_month",
    "day_of_week_in_year",
    "day_of_quarter",
    "day_of_year",
    "week_of_month",
    "week_of_quarter",
    "week_of_year",
    "month",
    "month_name",
    "month_of_quarter",
    "quarter",
    "quarter_name",
    "year",
    "year_name",
    "month_year",
    "mmyyyy",
    "first_day_of_month",
    "last_day_of_month",
    "first_day_of_quarter",
    "last_day_of_quarter",
    "first_day_of_year",
    "last_day_of_year",
    "is_holiday_usa",
    "is_weekday",
    "holiday_usa",
    "is_holiday_uk",
    "holiday_uk",
)

# The unknown member's key, its default values by data type, and per-column overrides.
UNKNOWN_KEY = -1
_UNKNOWN_BY_TYPE = {
    "int": 0,
    "string": "NA",
    "boolean": False,
    "date": date(1990, 1, 1),
}
_UNKNOWN_BY_NAME = {
    "date_key": UNKNOWN_KEY,
    "full_date_uk": "1/1/1990",
    "full_date_usa": "1/1/1990",
}

# 400 Gregorian years. Calendars up to this length are safe to broadcast without a size estimate.
MAX_BROADCAST_DAYS = 146_097


@dataclass(frozen=True)
class Calendar:
    """A calendar covering ``start`` (inclusive) to ``end`` (exclusive).

    With ``literal_holidays``, holidays fall on the same date every year, as in legacy date dimensions.
    """

    start: date = date(1995, 1, 1)
    end: date = date(2020, 1, 1)
    literal_holidays: bool = False

    @property
    def n_days(self) -> int:
        """The number of days in the calendar, or 0 if ``end`` is not after ``start``."""
        return max((self.end - self.start).days, 0)

    def covers(self, date_expr: Column) -> Column:
        """Return true if the date is within the calendar range."""
        return (date_expr >= _date_literal(self.start)) & (
            date_expr < _date_literal(self.end)
        )

    def key(self, date_expr: Column) -> Column:
        """Return the date key, or ``UNKNOWN_KEY`` if the date is null or out of range."""
        return F.when(self.covers(date_expr), date_key(date_expr)).otherwise(
            UNKNOWN_KEY
        )

    def days(self, spark: SparkSession, columns: Sequence[str] = COLUMNS) -> DataFrame:
        """Generate one row per day with the requested columns."""
        offsets = spark.range(0, self.n_days, numPartitions=1)
        date_spine = offsets.select(
            F.date_add(_date_literal(self.start), F.col("id").cast("int")).alias("_day")
        )
        return with_date_attributes(
            date_spine, "_day", columns, literal_holidays=self.literal_holidays
        ).drop("_day")

    def dimension(
        self, spark: SparkSession, columns: Sequence[str] = COLUMNS
    ) -> DataFrame:
        """Build the date dimension, including the unknown member.

        The unknown member's placeholder date is a valid date, so join on ``date_key`` rather than ``date``.
        """
        days = self.days(spark, columns)
        unknown_values = [
            F.lit(_UNKNOWN_BY_NAME.get(name, _UNKNOWN_BY_TYPE[dtype]))
            for name, dtype in days.dtypes
        ]
        return days.union(spark.range(0, 1, numPartitions=1).select(*unknown_values))

    def for_join(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a calendar-sized DataFrame, unless the calendar exceeds ``MAX_BROADCAST_DAYS``."""
        return F.broadcast(df) if self.n_days <= MAX_BROADCAST_DAYS else df

    def attach(
        self,
        facts: DataFrame,
        date_col: str,
        columns: Sequence[str],
        *,
        prefix: str = "",
    ) -> DataFrame:
        """Join ``date_key`` and the requested calendar columns onto facts by a date or timestamp column.

        The join never drops or duplicates fact rows. Use ``prefix`` to distinguish role-playing
        dimensions when a fact has several dates.
        """
        attributes = [name for name in columns if name != "date_key"]
        dim_df = self.dimension(facts.sparkSession, ["date_key", *attributes]).toDF(
            "_member", *(prefix + n for n in attributes)
        )
        join_key = prefix + "date_key"
        keyed_facts = facts.withColumn(
            join_key, self.key(F.col(quote(date_col)).cast("date"))
        )
        return keyed_facts.join(
            self.for_join(dim_df), F.col(quote(join_key)) == F.col("_member"), "left"
        ).drop("_member")

    def publish(self, table: Table) -> None:
        """Overwrite ``table`` with the full date dimension."""
        dimension = self.dimension(table.spark)
        table.create(dict(dimension.dtypes)).replace(dimension)


DEFAULT_CALENDAR = Calendar()


def _date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")
