"""Forecast the daily change volume of each source.

The baseline is the source's total volume multiplied by the daily share for that day type, pooled across
all sources. It is then adjusted by the source's own weekly seasonality, which gets more weight as the
source's volume grows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.calendars.dimension import Calendar
from quayside.functions.dates import is_weekday
from quayside.functions.holidays import US_HOLIDAYS, holiday_name
from quayside.operators.aggregates import zero_if_null, total
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.schemas import SOURCE_COLUMNS

# US holidays on which most businesses are closed.
SHUTDOWN_HOLIDAYS = (
    "New Year's Day",
    "Memorial Day",
    "Independence Day",
    "Labor Day",
    "Thanksgiving Day",
    "Christmas Day",
)

# Shrinkage prior: a source's own seasonality gets half the weight at this many expected changes for a day type.
PRIOR_CHANGES = 200


def forecast_change_volume(
    changes_df: DataFrame, start: date, cutoff: date, end: date
) -> DataFrame:
    """Train on ``[start, cutoff)`` and return actual and predicted daily volumes for ``[cutoff, end)``.

    Only sources with at least one change in the training period are forecast.
    """
    if not start < cutoff < end:
        raise ValueError(
            f"Expected start < cutoff < end, got {start}, {cutoff} and {end}."
        )
    full_period = Calendar(start, end)
    training_period = Calendar(start, cutoff)
    day = F.col("date")
    is_training = training_period.covers(day)
    training_changes = F.when(is_training, F.col("n_changes"))
    arrivals_df = changes_df.select(
        "change_id", *SOURCE_COLUMNS, F.to_date("arrived_at").alias("date")
    ).filter(full_period.covers(day))
    daily_df, metrics = checkpoint_with_metrics(
        arrivals_df.distinct()
        .groupBy(*SOURCE_COLUMNS, "date")
        .agg(F.count("*").alias("n_changes")),
        n_past=total(training_changes),
    )
    source_dates_df = (
        daily_df.filter(is_training)
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.sum("n_changes").alias("volume"))
        .withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(
            F.broadcast(
                _compute_daily_shares(
                    daily_df, full_period, training_period, metrics["n_past"]
                )
            ),
            "date",
        )
        .join(daily_df, [*SOURCE_COLUMNS, "date"], "left")
    )
    # Each window partition holds one source's dates of one day type, so the date range bounds its size.
    day_type_window = Window.partitionBy(*SOURCE_COLUMNS, "kind")
    baseline = F.col("volume") * F.col("share")
    observed = zero_if_null(F.sum(training_changes).over(day_type_window))
    expected = baseline * F.count_if(is_training).over(day_type_window)
    predicted = baseline * (observed + PRIOR_CHANGES) / (expected + PRIOR_CHANGES)
    forecast_df = source_dates_df.withColumns(
        {"actual_changes": zero_if_null("n_changes"), "predicted_changes": predicted}
    )
    return forecast_df.filter(~is_training).select(
        *SOURCE_COLUMNS, "date", "actual_changes", "predicted_changes"
    )


def _compute_daily_shares(
    daily_df: DataFrame,
    full_period: Calendar,
    training_period: Calendar,
    n_training_changes: int,
) -> DataFrame:
    """Return ``(date, kind, share)``, where ``share`` is the day type's mean daily fraction of all training changes.

    Day types absent from the training period fall back to the day-of-week mean, then to the overall mean.
    """
    days_df = full_period.days(
        daily_df.sparkSession, ["date", "day_of_week_usa"]
    ).withColumn("kind", _day_type(F.col("date")))
    volumes_df = days_df.join(
        daily_df.groupBy("date").agg(F.sum("n_changes").alias("n_changes")),
        "date",
        "left",
    )
    mean = F.avg(
        F.when(training_period.covers(F.col("date")), zero_if_null("n_changes"))
    )
    day_type_mean = mean.over(Window.partitionBy("kind"))
    weekday_mean = mean.over(Window.partitionBy("day_of_week_usa"))
    share = F.coalesce(
        day_type_mean, weekday_mean, F.lit(n_training_changes / training_period.n_days)
    ) / max(n_training_changes, 1)
    return volumes_df.select("date", "kind", share.alias("share"))


def _day_type(day: Column) -> Column:
    """Classify a date as ``shutdown`` (a weekday shutdown holiday), ``bridge`` (a weekday next to a shutdown) or its day of week."""

    def is_shutdown(date_col: Column) -> Column:
        return holiday_name(
            date_col, {name: US_HOLIDAYS[name] for name in SHUTDOWN_HOLIDAYS}
        ).isNotNull()

    is_bridge = F.exists(F.array(F.date_sub(day, 1), F.date_add(day, 1)), is_shutdown)
    holiday_type = F.when(is_shutdown(day), "shutdown").when(is_bridge, "bridge")
    return F.coalesce(
        F.when(is_weekday(day), holiday_type), F.dayofweek(day).cast("string")
    )
