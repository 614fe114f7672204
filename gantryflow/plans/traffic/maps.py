"""Geospatial traffic queries: heatmap and radius search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    when,
)

from gantryflow.functions import clock, geo, usable
from gantryflow.plans.checkpoints.locations import located_cards
from gantryflow.sources.dataset import deduplicate_passages, read_passages, read_table


def build_heatmap(
    passages: DataFrame, checkpoints: DataFrame, precision: int = 6
) -> DataFrame:
    """Compute passage count, checkpoint count and mean speed per geohash cell and hour.

    Passages are pre-aggregated before the join to the cell lookup.
    """
    cells = located_cards(checkpoints).select(
        "card", geo.geohash(col("position"), precision).alias("cell")
    )
    valid_speed = when(usable.is_valid_speed(), col("speed"))
    hour_start = timestamp_seconds(clock.slot_start("time_s", clock.HOUR)).alias(
        "hour_start"
    )
    return (
        passages.filter(usable.all_not_null("card") & usable.time())
        .groupBy("card", hour_start)
        .agg(
            count("*").alias("flux"),
            F.sum(valid_speed).alias("sum_speed"),
            count(valid_speed).alias("speeds"),
        )
        .join(cells, "card")
        .groupBy("cell", "hour_start")
        .agg(
            F.sum("flux").alias("flux"),
            count("*").alias("cards"),
            try_divide(F.sum("sum_speed"), F.sum("speeds")).alias("avg_speed"),
        )
    )


def find_vehicles_near(
    passages: DataFrame,
    checkpoints: DataFrame,
    lon: float,
    lat: float,
    radius_km: float,
    first_hour: int,
    last_hour: int,
) -> DataFrame:
    """Find plates seen within a radius of a point during the given UTC hours on any day.

    The hour range is inclusive and wraps around midnight if ``first_hour`` is greater than ``last_hour``.
    """
    distance = geo.distance_km(
        col("position"), geo.make_point(lit(lon), lit(lat))
    ).alias("km")
    nearby_checkpoints = (
        located_cards(checkpoints)
        .select("card", distance)
        .filter(col("km") <= radius_km)
    )
    in_hour_range = (
        pmod(clock.hour_of_day("time_s") - first_hour, lit(24))
        <= (last_hour - first_hour) % 24
    )
    matching_passages = passages.filter(
        usable.is_valid_sighting() & in_hour_range
    ).join(nearby_checkpoints, "card")
    return (
        deduplicate_passages(matching_passages, "car", "time_s", "km")
        .groupBy("car")
        .agg(
            count("*").alias("passages"),
            count_distinct(clock.slot("time_s", clock.DAY)).alias("nights"),
            F.min("time_s").alias("first_time_s"),
            F.max("time_s").alias("last_time_s"),
            F.min("km").alias("nearest_km"),
        )
    )


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passages and speeds by grid cell and hour for a heatmap.

    Returns one row per ``cell`` (a six-character geohash) and ``hour_start`` with traffic. ``cards`` counts the
    contributing checkpoints, and ``avg_speed`` excludes invalid speeds.
    """
    return build_heatmap(
        read_passages(spark, data_dir), read_table(spark, data_dir, "checkpoints")
    )


def geo_radius_search(
    spark: SparkSession,
    data_dir: str,
    lon: float = 123.30,
    lat: float = 34.17,
    radius_km: float = 3.0,
    first_hour: int = 0,
    last_hour: int = 5,
) -> DataFrame:
    """List vehicles seen near a point during the given UTC hours on any day, to support investigations.

    Returns one row per ``car`` with counts of matching ``passages`` and ``nights``, the first and last event time,
    and the minimum distance. Defaults to a 3 km radius between 00:00 and 06:00.
    """
    checkpoints = read_table(spark, data_dir, "checkpoints")
    return find_vehicles_near(
        read_passages(spark, data_dir),
        checkpoints,
        lon,
        lat,
        radius_km,
        first_hour,
        last_hour,
    )
