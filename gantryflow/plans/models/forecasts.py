"""Hourly flow and speed forecasts with a three-day horizon.

Both models scale the network-wide seasonality to each location and use it as a prior, blended with the
location's own history according to its sample size. They are fitted from a single pass of hourly aggregates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from gantryflow.functions import clock, usable
from gantryflow.plans.models.backtest import (
    CALENDAR_COLUMNS,
    HORIZON,
    backtest_cutoff,
    calendar_features,
)
from gantryflow.plans.traffic.volumes import hourly_flow
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

# Weight of the network-wide prior, as an equivalent number of the location's own rows.
FLOW_PRIOR_ROWS = 30.0
SPEED_PRIOR_ROWS = 3.0


def forecast_flow(passages: DataFrame, cut: int) -> DataFrame:
    """Return predicted and actual hourly passages from ``cut`` onward for checkpoints active in the preceding week."""
    hourly = materialize(
        hourly_flow(passages.filter(usable.time() & (col("time_s") < cut + HORIZON)))
    )
    last_week_flow = when(col("hour_s") >= cut - clock.WEEK, col("flux")).otherwise(0)
    history = hourly.filter(col("hour_s") < cut).withColumns(
        {**calendar_features("hour_s"), "recent": last_week_flow}
    )

    # Estimate the daily profile from all history, but the volume from the last week, which is known to be complete.
    day_type_window = Window.partitionBy("weekend")
    daily_volume = F.sum("recent").over(day_type_window) / when(
        col("weekend"), 2
    ).otherwise(5)
    seasonality = (
        history.groupBy(*CALENDAR_COLUMNS)
        .agg(F.sum("flux").alias("network_rows"), F.sum("recent").alias("recent"))
        .select(
            *CALENDAR_COLUMNS,
            "network_rows",
            (daily_volume / F.sum("network_rows").over(day_type_window)).alias(
                "per_day"
            )
        )
    )
    active_cards = (
        history.groupBy("card")
        .agg(
            F.sum("flux").alias("card_rows"),
            (F.sum("recent") / (clock.WEEK // clock.HOUR)).alias("baseline_flux"),
        )
        .filter(col("baseline_flux") > 0)
    )
    card_profiles = history.groupBy("card", *CALENDAR_COLUMNS).agg(
        F.sum("flux").alias("own_rows")
    )

    forecast_hours = explode(
        sequence(lit(cut).cast("long"), lit(cut + HORIZON - 1), lit(clock.HOUR))
    )
    expected = col("expected")
    lift = (col("own_rows") + FLOW_PRIOR_ROWS) / (expected + FLOW_PRIOR_ROWS)
    return (
        active_cards.withColumn("hour_s", forecast_hours)
        .withColumns(calendar_features("hour_s"))
        .join(seasonality, CALENDAR_COLUMNS, "left")
        .join(card_profiles, ["card", *CALENDAR_COLUMNS], "left")
        .join(hourly, ["card", "hour_s"], "left")
        .fillna(0)
        .withColumn(
            "expected",
            col("card_rows")
            / history.agg(F.sum("flux")).scalar()
            * col("network_rows"),
        )
        .select(
            "card",
            timestamp_seconds("hour_s").alias("hour_start"),
            col("flux").alias("actual_flux"),
            "baseline_flux",
            (expected * col("per_day") * lift).alias("predicted_flux"),
        )
    )


def forecast_speed(passages: DataFrame, cut: int) -> DataFrame:
    """Return predicted and actual mean speed per road for each hour with traffic from ``cut`` onward."""
    in_range = usable.time() & (col("time_s") < cut + HORIZON)
    readings = passages.filter(
        usable.all_not_null("road_id") & usable.is_valid_speed() & in_range
    )
    hourly = materialize(
        readings.groupBy(
            "road_id", clock.slot_start("time_s", clock.HOUR).alias("hour_s")
        )
        .agg(count("*").alias("passages"), F.sum("speed").alias("sum_speed"))
        .withColumns(calendar_features("hour_s"))
    )
    history = hourly.filter(col("hour_s") < cut)
    baselines = history.groupBy("road_id").agg(
        (F.sum("sum_speed") / F.sum("passages")).alias("baseline_speed")
    )
    profile_aggs = F.sum("passages").alias("own_rows"), F.sum("sum_speed").alias(
        "own_sum"
    )
    road_profiles = history.groupBy("road_id", *CALENDAR_COLUMNS).agg(*profile_aggs)
    speed_factor = try_divide(
        F.sum("own_sum"), F.sum(col("own_rows") * col("baseline_speed"))
    )
    seasonality = (
        road_profiles.join(baselines, "road_id")
        .groupBy(*CALENDAR_COLUMNS)
        .agg(speed_factor.alias("pace"))
    )

    prior = col("baseline_speed") * col("pace")
    predicted = (col("own_sum") + SPEED_PRIOR_ROWS * prior) / (
        col("own_rows") + SPEED_PRIOR_ROWS
    )
    return (
        hourly.filter(col("hour_s") >= cut)
        .join(baselines, "road_id")
        .join(seasonality, CALENDAR_COLUMNS, "left")
        .join(road_profiles, ["road_id", *CALENDAR_COLUMNS], "left")
        .fillna({"pace": 1.0, "own_rows": 0, "own_sum": 0.0})
        .select(
            "road_id",
            timestamp_seconds("hour_s").alias("hour_start"),
            "passages",
            (col("sum_speed") / col("passages")).alias("actual_speed"),
            "baseline_speed",
            least(predicted, lit(usable.MAX_SPEED)).alias("predicted_speed"),
        )
    )


def checkpoint_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each checkpoint's hourly passages three days ahead, to plan patrols and road works.

    Trains on all but the last three days of stored passages and predicts those days. Returns one row per ``card``
    active in the preceding week and ``hour_start``. ``baseline_flux``, that week's hourly mean, is the benchmark
    for the forecast.
    """
    passages = read_passages(spark, data_dir)
    return forecast_flow(passages, backtest_cutoff(passages))


def road_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road's hourly mean speed three days ahead, to warn of recurring congestion.

    Trains on all but the last three days of stored passages and predicts those days. Returns one row per known road
    and ``hour_start`` with traffic. ``baseline_speed``, the road's historical mean, is the benchmark for the forecast.
    """
    passages = read_passages(spark, data_dir)
    return forecast_speed(passages, backtest_cutoff(passages))
