"""Traffic speed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, percentile_approx

from gantryflow.functions import clock, usable
from gantryflow.operators.percentiles import (
    roll_up_histogram,
    exact_percentiles,
    histogram,
)
from gantryflow.operators.sliding import SlidingWindow, window_end
from gantryflow.plans.feed.metrics import SPEED_WINDOWS, mean_speed, window_speed_sums
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import stage_as_parquet

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def window_speeds(
    passages: DataFrame, windows: SlidingWindow = SPEED_WINDOWS
) -> DataFrame:
    """Compute each road's mean speed over sliding event-time windows, excluding invalid speeds."""
    readings = passages.filter(
        usable.all_not_null("road_id") & usable.time() & usable.is_valid_speed()
    )
    speed_sums = window_speed_sums(readings, col("time_s"), windows)
    return speed_sums.select(window_end(), "road_id", mean_speed(), "sum_car")


def speed_profile(passages: DataFrame) -> DataFrame:
    """Compute exact speed percentiles and a congestion index per road, weekend flag and UTC hour.

    The congestion index is the free-flow speed (the road's 85th percentile over all hours) divided by the median.
    """
    readings = passages.filter(
        usable.all_not_null("road_id") & usable.time() & usable.is_moving()
    ).select(
        "road_id",
        clock.is_weekend("time_s").alias("weekend"),
        clock.hour_of_day("time_s").alias("hour_of_day"),
        "speed",
    )
    group_cols = ["road_id", "weekend", "hour_of_day"]
    bucket = floor("value")
    counts = stage_as_parquet(histogram(readings, group_cols, col("speed")))
    free_flow = exact_percentiles(
        roll_up_histogram(counts, ["road_id"]), ["road_id"], {"free_speed": 85}, bucket
    )
    return (
        exact_percentiles(
            counts,
            group_cols,
            {"p15_speed": 15, "p50_speed": 50, "p85_speed": 85},
            bucket,
        )
        .withColumnRenamed("total", "passages")
        .join(free_flow.drop("total"), "road_id")
        .withColumn("congestion_index", col("free_speed") / col("p50_speed"))
    )


def speed_quantiles(
    passages: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p85 and p99 speed per day and checkpoint using mergeable, bounded-size sketches."""
    quantiles = {"p50_speed": 0.5, "p85_speed": 0.85, "p99_speed": 0.99}
    estimates = percentile_approx("speed", list(quantiles.values()), accuracy)
    return (
        passages.filter(
            usable.all_not_null("card") & usable.time() & usable.is_valid_speed()
        )
        .groupBy(clock.to_local_date("time_s").alias("day"), "card")
        .agg(
            count("*").alias("passages"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def road_event_window_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each road's sliding ten-minute mean speed by event time, to provide a corrected history.

    Returns one row per ``window_end`` (every ten seconds) and road with stored passages in the preceding ten
    minutes. Invalid speeds are excluded, and ``sum_car`` counts the valid readings.
    """
    return window_speeds(read_passages(spark, data_dir))


def road_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each road's typical hourly speeds on weekdays and weekends, to show when it is congested.

    Returns one row per ``road_id``, ``weekend`` and UTC ``hour_of_day``, with exact percentiles for moving traffic.
    ``free_speed`` is the road's 85th percentile over all hours, and ``congestion_index`` is ``free_speed`` divided
    by the median.
    """
    return speed_profile(read_passages(spark, data_dir))


def checkpoint_speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed per checkpoint and day, as a basis for speed limits.

    Returns one row per ``day`` and ``card``. ``passages`` is exact, and each estimate has a rank error of at most
    0.05%.
    """
    return speed_quantiles(read_passages(spark, data_dir))
