"""Traffic volumes by region, hour and week."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    grouping_id,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from gantryflow.functions import clock, usable
from gantryflow.sources.dataset import read_passages

# Absolute z-score above which a difference between counts is flagged as anomalous.
ANOMALY_THRESHOLD = 3.0

_AREA_LEVELS = {
    "all": [],
    "city": ["city_code"],
    "county": ["city_code", "county_code"],
    "checkpoint": ["city_code", "county_code", "card"],
}


def area_rollup(passages: DataFrame) -> DataFrame:
    """Compute daily passages, exact distinct vehicles and mean speed per checkpoint, county, city and overall.

    Rows are pre-aggregated by day, plate and checkpoint. Each plate is counted only at its first checkpoint in an
    area, which makes vehicle counts additive like passage counts, so only checkpoint totals need to be rolled up.
    """
    codes = {
        code: when(usable.is_null_or_empty(code), "unknown").otherwise(col(code))
        for code in _AREA_LEVELS["county"]
    }
    cleaned_cols = {
        "day": clock.to_local_date("time_s"),
        "speed": when(usable.is_valid_speed(), col("speed")),
        **codes,
    }
    cleaned_passages = passages.filter(usable.time()).withColumns(cleaned_cols)
    area_cols = _AREA_LEVELS["checkpoint"]
    speed_aggs = F.sum("speed").alias("sum_speed"), count("speed").alias("speeds")
    visits = cleaned_passages.groupBy("day", "car", *area_cols).agg(
        count("*").alias("flux"), *speed_aggs
    )
    visits = visits.withColumn(
        "before",
        lag(struct(*area_cols)).over(
            Window.partitionBy("day", "car").orderBy(*area_cols)
        ),
    )

    def count_first_visits(columns: list[str]) -> Column:
        is_first = reduce(
            or_,
            (~col("before")[name].eqNullSafe(col(name)) for name in columns),
            isnull("before"),
        )
        return count_if(usable.all_not_null("car") & is_first)

    checkpoint_totals = visits.groupBy("day", *area_cols).agg(
        *(F.sum(name).alias(name) for name in ("flux", "sum_speed", "speeds")),
        *(
            count_first_visits(columns).alias(f"new_to_{level}")
            for level, columns in _AREA_LEVELS.items()
        ),
    )
    level_index = len(area_cols) - bit_count(grouping_id())
    return (
        checkpoint_totals.groupingSets(
            [["day", *columns] for columns in _AREA_LEVELS.values()], "day", *area_cols
        )
        .agg(
            lit(list(_AREA_LEVELS))[level_index].alias("area_level"),
            F.sum("flux").alias("flux"),
            array(*(F.sum(f"new_to_{level}") for level in _AREA_LEVELS))[
                level_index
            ].alias("vehicles"),
            try_divide(F.sum("sum_speed"), F.sum("speeds")).alias("avg_speed"),
        )
        .select("day", "area_level", *area_cols, "flux", "vehicles", "avg_speed")
    )


def peak_hours(passages: DataFrame) -> DataFrame:
    """Find each checkpoint's daily peak UTC hour (the earliest on ties) and that hour's main direction."""
    counts = (
        passages.filter(usable.all_not_null("card") & usable.time())
        .groupBy(
            clock.to_local_date("time_s").alias("day"),
            "card",
            clock.hour_of_day("time_s").alias("hour"),
            "orientation",
        )
        .count()
    )
    direction_key = when(
        col("orientation") != "",
        struct((-col("count")).alias("minus_count"), "orientation"),
    )
    hourly = counts.groupBy("day", "card", "hour").agg(
        F.sum("count").alias("flux"), F.min(direction_key).alias("main")
    )
    daily = hourly.groupBy("day", "card").agg(
        F.sum("flux").alias("flux"),
        F.min(struct(-col("flux"), "hour", "flux", "main")).alias("peak"),
    )
    return daily.select(
        "day",
        "card",
        "flux",
        col("peak.hour").alias("peak_hour"),
        col("peak.flux").alias("peak_flux"),
        col("peak.main.orientation").alias("main_orientation"),
        coalesce(-col("peak.main.minus_count"), lit(0)).alias("main_flux"),
    )


def rolling_vehicles(passages: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact distinct plate counts per road: daily, rolling, first-time and returning from the previous day.

    A visit counts towards the rolling total until ``window_days`` have passed or the plate returns. The total is
    therefore a cumulative sum of new minus expired visits, which avoids exploding each visit into one row per day.
    """
    visits = (
        passages.filter(usable.all_not_null("car", "road_id") & usable.time())
        .select("road_id", "car", clock.slot("time_s", clock.DAY).alias("day_no"))
        .distinct()
    )
    plate_window = Window.partitionBy("road_id", "car").orderBy("day_no")
    day_no = col("day_no")
    interval_counts = (
        visits.select(
            "road_id",
            "day_no",
            least(day_no + window_days, lead("day_no").over(plate_window)).alias(
                "until"
            ),
            (day_no - lag("day_no").over(plate_window) == 1).alias("yesterday"),
        )
        .groupBy("road_id", "day_no", "until", "yesterday")
        .count()
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_start = col("at") == day_no
    daily_deltas = (
        interval_counts.withColumn("at", explode(array("day_no", "until")))
        .groupBy("road_id", "at")
        .agg(
            sum_counts_if(is_start).alias("vehicles"),
            sum_counts_if(~is_start).alias("ended"),
            sum_counts_if(is_start & col("yesterday").isNull()).alias("new_vehicles"),
            sum_counts_if(is_start & col("yesterday")).alias("from_yesterday"),
        )
    )
    rolling_count = F.sum(col("vehicles") - col("ended")).over(
        Window.partitionBy("road_id").orderBy("at")
    )
    day = date_from_unix_date(col("at").cast("int")).alias("day")
    count_cols = (
        "vehicles",
        rolling_count.alias("week_vehicles"),
        "new_vehicles",
        "from_yesterday",
    )
    report = daily_deltas.select(day, "road_id", *count_cols)
    return report.filter(col("vehicles") > 0)


def hourly_flow(passages: DataFrame) -> DataFrame:
    """Count passages as ``flux`` per ``card`` and ``hour_s``, the start of the event-time hour."""
    hour_start = clock.slot_start("time_s", clock.HOUR).alias("hour_s")
    return (
        passages.filter(usable.all_not_null("card"))
        .groupBy("card", hour_start)
        .agg(count("*").alias("flux"))
    )


def detect_flow_anomalies(
    passages: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compare each checkpoint's hourly flow with the same hour a week earlier, within the arrival date range.

    ``score`` is the z-score of the difference between two Poisson counts.
    """
    arrival_day_start = clock.slot_start(clock.arrival_second(), clock.DAY)
    bounds = passages.agg(
        F.min(arrival_day_start), F.max(arrival_day_start) + clock.DAY
    ).first()
    start_s, end_s = (lit(bound).cast("long") for bound in bounds)
    hourly = hourly_flow(
        passages.filter((col("time_s") >= start_s) & (col("time_s") < end_s))
    )
    current = struct("hour_s", "flux", lit(0).alias("week_before"))
    next_week_baseline = struct(
        (col("hour_s") + clock.WEEK).alias("hour_s"),
        lit(0).alias("flux"),
        col("flux").alias("week_before"),
    )
    z_score = (col("flux") - col("week_before")) / sqrt(
        col("flux") + col("week_before")
    )
    return (
        hourly.select("card", inline(array(current, next_week_baseline)))
        .filter((col("hour_s") >= start_s + clock.WEEK) & (col("hour_s") < end_s))
        .groupBy("card", timestamp_seconds("hour_s").alias("hour_start"))
        .agg(F.sum("flux").alias("flux"), F.sum("week_before").alias("week_before"))
        .withColumns({"score": z_score, "anomalous": F.abs(z_score) > threshold})
    )


def region_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily passages, vehicles and mean speed for checkpoints, counties, cities and the whole network.

    Returns one row per ``day`` and area. ``area_level`` is ``all``, ``city``, ``county`` or ``checkpoint``, and
    finer-grained area columns are null. Blank codes become ``unknown``. ``vehicles`` is an exact distinct count,
    so it is not additive across areas.
    """
    return area_rollup(read_passages(spark, data_dir))


def checkpoint_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each checkpoint's daily peak hour and its main direction, to schedule signals and reversible lanes.

    Returns one row per ``day`` and ``card``. ``peak_hour`` is in UTC. ``main_orientation`` is null if no passage in
    that hour has an orientation.
    """
    return peak_hours(read_passages(spark, data_dir))


def road_rolling_week_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each road's vehicles per day and over a rolling week, to distinguish regular users from new ones.

    Returns one row per ``day`` and ``road_id`` with traffic. All counts are exact distinct plates: seen that day,
    seen in the last seven days, new to the road, and also seen the previous day.
    """
    return rolling_vehicles(read_passages(spark, data_dir))


def checkpoint_flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a checkpoint's flow spiked or dropped compared with the same hour a week earlier.

    Returns one row per ``card`` and ``hour_start`` after the first week, if either compared hour has traffic. An
    hour is ``anomalous`` if its absolute ``score`` exceeds three standard deviations. Drops have a negative score.
    """
    return detect_flow_anomalies(read_passages(spark, data_dir))
