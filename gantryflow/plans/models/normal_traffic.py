"""Traffic baselines per road and time of day, and anomaly scores for windows of traffic.

The baseline speed is a median and its spread is measured above the median only, so historical traffic jams
do not skew the baseline, while the daily rush hour counts as normal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from gantryflow.functions import clock, usable
from gantryflow.operators.percentiles import exact_percentiles, histogram
from gantryflow.plans.models.backtest import CALENDAR_COLUMNS, calendar_features
from gantryflow.storage.workspace import materialize

WINDOW_SECONDS = 10 * clock.MINUTE
BASELINE_KEY = ["road_id", "weekend", "window_no"]

# Slowdown: speed is under this fraction of the baseline and at least this many standard errors below the baseline.
SLOW_SHARE, SLOW_SCORE = 0.45, 3.0
# Blockage: flow is under this fraction of the baseline and at least this many standard errors below the baseline.
EMPTY_SHARE, EMPTY_SCORE = 0.2, 4.0

# Hours with fewer readings fall back to the road's all-day speed statistics.
_MIN_READINGS = 8
# Lower bound on the spread, as a fraction of the baseline speed.
_MIN_SPREAD = 0.1
# Days below this fraction of the typical daily volume contain only stray rows and are excluded from training.
_FULL_DAY_SHARE = 0.2


def window_start(time_col: str) -> Column:
    """Return ``window_s``, the start of the window containing a time in epoch seconds."""
    return clock.slot_start(time_col, WINDOW_SECONDS).alias("window_s")


def _time_of_week() -> dict[str, Column]:
    window_no = clock.slot(col("window_s") % clock.DAY, WINDOW_SECONDS)
    return {"weekend": clock.is_weekend("window_s"), "window_no": window_no}


def fit_baseline(passages: DataFrame) -> DataFrame:
    """Compute ``usual_speed``, its ``spread`` and ``usual_passages`` per road and weekday or weekend window."""
    valid_passages = passages.filter(usable.all_not_null("road_id") & usable.time())
    readings = valid_passages.filter(usable.is_moving()).withColumns(
        calendar_features("time_s")
    )
    hourly = materialize(
        histogram(readings, ["road_id", *CALENDAR_COLUMNS], ceil("speed"))
    )
    daily = hourly.groupBy("road_id", "value").agg(F.sum("count").alias("count"))

    def compute_speed_stats(
        counts: DataFrame, keys: list[str], output_col: str, min_readings: int
    ) -> DataFrame:
        stats = exact_percentiles(counts, keys, {"median": 50, "fast": 84}).filter(
            col("total") >= min_readings
        )
        spread = greatest(col("fast") - col("median"), col("median") * _MIN_SPREAD)
        return stats.select(
            *keys,
            struct(col("median").alias("usual_speed"), spread.alias("spread")).alias(
                output_col
            )
        )

    return (
        compute_speed_stats(daily, ["road_id"], "all_day", 1)
        .withColumn("weekend", explode(lit([False, True])))
        .withColumn(
            "window_no", explode(sequence(lit(0), lit(clock.DAY // WINDOW_SECONDS - 1)))
        )
        .withColumn(
            "hour_of_day", clock.slot("window_no", clock.HOUR // WINDOW_SECONDS)
        )
        .join(
            compute_speed_stats(
                hourly, ["road_id", *CALENDAR_COLUMNS], "this_hour", _MIN_READINGS
            ),
            ["road_id", *CALENDAR_COLUMNS],
            "left",
        )
        .join(_baseline_flow(valid_passages), BASELINE_KEY, "left")
        .withColumn("speed", coalesce("this_hour", "all_day"))
        .select(
            *BASELINE_KEY,
            "speed.*",
            coalesce("usual_passages", lit(0.0)).alias("usual_passages")
        )
    )


def _baseline_flow(passages: DataFrame) -> DataFrame:
    windows = passages.groupBy("road_id", window_start("time_s")).count()
    windows = windows.withColumns(
        {**_time_of_week(), "day": clock.to_local_date("window_s")}
    )
    daily_volumes = windows.groupBy("weekend", "day").agg(
        F.sum("count").cast("double").alias("volume")
    )
    typical_volume = daily_volumes.agg(
        F.sum(col("volume") ** 2) / F.sum("volume")
    ).scalar()
    full_days = daily_volumes.filter(
        col("volume") >= typical_volume * _FULL_DAY_SHARE
    ).select("day", count("*").over(Window.partitionBy("weekend")).alias("days"))
    daily_mean = (F.sum("count") / F.max("days")).alias("usual_passages")
    return windows.join(full_days, "day").groupBy(*BASELINE_KEY).agg(daily_mean)


def score_windows(windows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score traffic windows against the result of :func:`fit_baseline` and classify the ``incident``, if any.

    ``windows`` must have ``road_id``, ``window_s``, ``passages``, ``readings``, ``sum_speed`` and ``elapsed``.
    Flow is scored only once a window has elapsed. Roads without history get null scores.
    """
    avg_speed = try_divide("sum_speed", "readings")
    baseline_flow = col("usual_passages")
    scores = {
        "avg_speed": avg_speed,
        "speed_score": (avg_speed - col("usual_speed"))
        / col("spread")
        * sqrt("readings"),
        "flow_score": when(
            col("elapsed"), (col("passages") - baseline_flow) / sqrt(baseline_flow + 1)
        ),
    }
    is_slowdown = (avg_speed < SLOW_SHARE * col("usual_speed")) & (
        col("speed_score") <= -SLOW_SCORE
    )
    is_blockage = (col("passages") < EMPTY_SHARE * baseline_flow) & (
        col("flow_score") <= -EMPTY_SCORE
    )
    scored = (
        windows.withColumns(_time_of_week())
        .join(baseline, BASELINE_KEY, "left")
        .withColumns(scores)
    )
    return scored.withColumn(
        "incident", when(is_slowdown, "slowdown").when(is_blockage, "blockage")
    )
