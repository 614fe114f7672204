"""Core feed metrics computed from decoded messages, shared by streaming jobs and batch exports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from gantryflow.functions import clock, usable
from gantryflow.operators.sliding import SlidingWindow, sliding_sums

FLOW_WINDOWS = SlidingWindow(length=5 * clock.MINUTE, step=clock.MINUTE)
SPEED_WINDOWS = SlidingWindow(length=10 * clock.MINUTE, step=10)

# Speeds beyond this threshold could overflow a sum, so they are scaled down by a power of two and summed separately.
_HUGE_SPEED, _HUGE_UNIT = 1e280, 2.0**64
SPEED_SUM_COLUMNS = ("sum_car", "sum_speed", "sum_huge")


def day_flow(messages: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Count messages per event day and checkpoint, with each count's expiry time."""
    return messages.groupBy(
        clock.to_local_date("time", time_zone).alias("day"), "card"
    ).agg(
        count("*").alias("flux"),
        clock.expiration_time(F.max("arrived_at")).alias("expires_at"),
    )


def road_visits(messages: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Return the event day, road, plate and arrival time of messages with a non-null plate."""
    day = clock.to_local_date("time", time_zone).alias("day")
    return messages.filter(usable.all_not_null("car")).select(
        day, "road_id", "car", "arrived_at"
    )


def day_vehicles(messages: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Count distinct plates per event day and road, with each count's expiry time."""
    grouped_visits = road_visits(messages, time_zone).groupBy("day", "road_id")
    return grouped_visits.agg(
        count_distinct("car").alias("flux"),
        clock.expiration_time(F.max("arrived_at")).alias("expires_at"),
    )


def window_flow(
    df: DataFrame,
    epoch_second: Column,
    windows: SlidingWindow = FLOW_WINDOWS,
    zeros_in: DataFrame | None = None,
) -> DataFrame:
    """Count rows per checkpoint and sliding window over ``epoch_second``.

    Empty windows are emitted only within ``zeros_in``, which has the schema of :func:`reported_window_bounds`.
    """
    return sliding_sums(
        df, ["card"], epoch_second, windows, {"flux": count("*")}, zeros_in
    )


def reported_window_bounds(
    messages: DataFrame,
    windows: SlidingWindow = FLOW_WINDOWS,
    previous_bounds: DataFrame | None = None,
) -> DataFrame:
    """Return, per ``card``, the end of its first window (``first_s``) and of the last window of any card (``last_s``).

    ``previous_bounds`` is an earlier result of this function, to be extended with ``messages``.
    """
    pane_start = clock.slot_start(clock.arrival_second(), windows.step)
    bounds = messages.select(
        "card",
        (pane_start + windows.step).alias("first_s"),
        (pane_start + windows.length).alias("last_s"),
    )
    if previous_bounds is not None:
        bounds = bounds.unionByName(previous_bounds)
    (last_end_s,) = bounds.agg(F.max("last_s")).first()
    return bounds.groupBy("card").agg(
        F.min("first_s").alias("first_s"), lit(last_end_s).cast("long").alias("last_s")
    )


def window_speed_sums(
    df: DataFrame, epoch_second: Column, windows: SlidingWindow = SPEED_WINDOWS
) -> DataFrame:
    """Compute ``SPEED_SUM_COLUMNS`` per road and sliding window over ``epoch_second``.

    These are the row count, the sum of normal speeds and the scaled sum of speeds beyond ``_HUGE_SPEED``.
    """
    speed = col("speed")
    is_huge = F.abs("speed") > _HUGE_SPEED
    sums = (
        count("*"),
        F.sum(when(~is_huge, speed)),
        F.sum(when(is_huge, speed / _HUGE_UNIT)),
    )
    return sliding_sums(
        df, ["road_id"], epoch_second, windows, dict(zip(SPEED_SUM_COLUMNS, sums))
    )


def mean_speed(total_fn: Callable[[str], Column] = col) -> Column:
    """Compute ``avg_speed`` from a :func:`window_speed_sums` row. Pass ``F.sum`` to aggregate over several rows."""
    row_count, speed_sum, huge_speed_sum = map(total_fn, SPEED_SUM_COLUMNS)
    return (speed_sum / row_count + huge_speed_sum / row_count * _HUGE_UNIT).alias(
        "avg_speed"
    )
