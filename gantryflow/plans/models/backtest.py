"""Shared model utilities: the train/test cutoff and calendar features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantryflow.functions import clock

HORIZON = 3 * clock.DAY
# Day type (weekday or weekend) and hour of day capture traffic seasonality.
CALENDAR_COLUMNS = ["weekend", "hour_of_day"]


def backtest_cutoff(passages: DataFrame) -> int:
    """Return the start of the last three UTC arrival days, in epoch seconds."""
    latest_arrival = passages.agg(F.max(clock.arrival_second())).first()[0] or 0
    return (latest_arrival // clock.DAY + 1) * clock.DAY - HORIZON


def calendar_features(epoch_seconds: Column | str) -> dict[str, Column]:
    """Derive the ``CALENDAR_COLUMNS`` expressions from a time in epoch seconds."""
    return {
        "weekend": clock.is_weekend(epoch_seconds),
        "hour_of_day": clock.hour_of_day(epoch_seconds),
    }
