"""Arrival lag of source changes, used to size the lookback of date-based CDC windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import seconds_between
from quayside.schemas import SOURCE_COLUMNS

PERCENTILES = (50, 90, 99)


def approx_arrival_lag(changes: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Return approximate lag percentiles in seconds per source, with a relative rank error of ``1 / accuracy``."""
    lag = seconds_between(F.col("modified_at"), F.col("arrived_at")).cast("double")
    lags = (
        changes.filter("modified_at IS NOT NULL")
        .select("change_id", *SOURCE_COLUMNS, lag.alias("lag"))
        .distinct()
    )
    lag_percentiles = F.percentile_approx(
        "lag", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return lags.groupBy(*SOURCE_COLUMNS).agg(
        F.count("*").alias("n_changes"),
        *(
            lag_percentiles[index].alias(f"lag_p{percent}")
            for index, percent in enumerate(PERCENTILES)
        ),
    )
