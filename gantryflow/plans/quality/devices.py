"""Reports that identify checkpoints and cameras with invalid, late or missing data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lead,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from gantryflow.functions import clock, usable
from gantryflow.operators.percentiles import (
    roll_up_histogram,
    exact_percentiles,
    histogram,
)
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import stage_as_parquet

OUTAGE_SECONDS = 2 * clock.HOUR
# Minimum sample size per camera, and the relative deviation of its median above which it is flagged.
BIAS_MIN_READINGS = 20
BIAS_TOLERANCE = 0.25


def _fault_conditions() -> dict[str, Column]:
    return {
        "no_plate": usable.is_null_or_empty("car"),
        "no_place": col("road_id").isNull()
        | usable.is_null_or_empty("city_code")
        | usable.is_null_or_empty("county_code"),
        "bad_time": ~usable.time().eqNullSafe(True),
        "future_time": usable.time()
        & (col("time_s") > clock.arrival_second() + usable.CLOCK_SKEW_TOLERANCE),
        "bad_speed": ~usable.is_valid_speed().eqNullSafe(True),
    }


def count_faults(passages: DataFrame) -> DataFrame:
    """Count rows, duplicates and faults per arrival day and checkpoint. A row can have several faults."""
    faults = _fault_conditions()
    arrival_day = clock.to_local_date(clock.arrival_second()).alias("arrival_day")
    fault_flags = (condition.alias(name) for name, condition in faults.items())
    return (
        passages.groupBy(arrival_day, "card", "passage_id", *fault_flags)
        .count()
        .groupBy("arrival_day", "card")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("copies"),
            *(
                F.sum(when(col(name), col("count")).otherwise(0)).alias(name)
                for name in faults
            ),
        )
    )


def delay_profile(passages: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles per checkpoint, in seconds. Clock skew can make delays negative."""
    valid_passages = passages.filter(usable.all_not_null("card") & usable.time())
    delay_histogram = histogram(
        valid_passages, ["card"], clock.arrival_second() - col("time_s")
    )
    delay = col("value")
    log_bucket = floor(signum(delay) * log1p(F.abs(delay)) * 32)
    percentiles = {"p50_delay_s": 50, "p95_delay_s": 95, "p99_delay_s": 99}
    tail_stats = delay_histogram.groupBy("card").agg(
        F.max(delay).alias("max_delay_s"),
        F.sum(when(delay > clock.MINUTE, col("count")).otherwise(0)).alias(
            "over_minute"
        ),
        F.sum(when(delay > clock.DAY, col("count")).otherwise(0)).alias("over_day"),
    )
    profile = exact_percentiles(delay_histogram, ["card"], percentiles, log_bucket)
    return profile.withColumnRenamed("total", "passages").join(tail_stats, "card")


def detect_outages(passages: DataFrame, threshold_s: int = OUTAGE_SECONDS) -> DataFrame:
    """Find event-time gaps longer than ``threshold_s`` at each checkpoint, including ongoing ones.

    An outage cannot fit within a time bucket of the threshold's length, so only the first and last
    timestamp of each bucket are shuffled.
    """
    start_s, end_s = passages.agg(
        F.min(clock.arrival_second()), F.max(clock.arrival_second())
    ).first()
    buckets = (
        passages.filter(
            usable.all_not_null("card")
            & col("time_s").between(lit(start_s), lit(end_s))
        )
        .groupBy("card", clock.slot("time_s", threshold_s))
        .agg(F.min("time_s").alias("first"), F.max("time_s").alias("silent_from_s"))
    )
    gap_end = lead("first").over(Window.partitionBy("card").orderBy("first"))
    gaps = buckets.select(
        "card",
        "silent_from_s",
        coalesce(gap_end, lit(end_s)).alias("silent_to_s"),
        gap_end.isNull().alias("ongoing"),
    )
    return gaps.filter(col("silent_to_s") - col("silent_from_s") > threshold_s)


def speed_bias(
    passages: DataFrame,
    min_readings: int = BIAS_MIN_READINGS,
    tolerance: float = BIAS_TOLERANCE,
) -> DataFrame:
    """Compare each camera's exact median speed with the overall median at its checkpoint."""
    readings = passages.filter(
        usable.all_not_null("card", "camera_id") & usable.is_valid_speed()
    )
    counts = stage_as_parquet(histogram(readings, ["card", "camera_id"], col("speed")))
    bucket = floor("value")
    card_medians = exact_percentiles(
        roll_up_histogram(counts, ["card"]), ["card"], {"card_median": 50}, bucket
    )
    median = col("camera_median")
    baseline = col("card_median")
    return (
        exact_percentiles(counts, ["card", "camera_id"], {"camera_median": 50}, bucket)
        .withColumnRenamed("total", "passages")
        .filter(col("passages") >= min_readings)
        .join(card_medians.drop("total"), "card")
        .withColumns(
            {
                "ratio": try_divide(median, baseline),
                "suspect": F.abs(median - baseline) > baseline * tolerance,
            }
        )
    )


def passage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values and duplicates per checkpoint and day, to identify faulty devices.

    Returns one row per ``arrival_day`` and ``card``, including null cards. ``copies`` counts duplicate rows beyond
    the first for each passage. The fault columns count rows with a missing plate, a missing location, an invalid
    event time, an event time more than a minute after arrival, or an invalid speed.
    """
    return count_faults(read_passages(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each checkpoint's arrival delay, to help choose the allowed lateness for results.

    Returns one row per ``card`` with exact percentiles and the maximum of the delay in seconds, plus counts of
    passages delayed by more than a minute and by more than a day.
    """
    return delay_profile(read_passages(spark, data_dir))


def checkpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than two hours in which a checkpoint recorded nothing, for repair crews.

    Returns one row per outage, with bounds in epoch seconds of event time, so delayed uploads do not count as
    outages. An ``ongoing`` outage ends at the latest arrival time among the stored passages.
    """
    return detect_outages(read_passages(spark, data_dir))


def camera_speed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each camera's median speed with its checkpoint's, to find cameras that need calibration.

    Returns one row per ``card`` and ``camera_id`` with at least 20 readings. A camera is ``suspect`` if its median
    deviates from the checkpoint's by more than 25%.
    """
    return speed_bias(read_passages(spark, data_dir))
