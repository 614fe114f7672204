"""Detect where vehicles stay between trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, row_number

from gantryflow.functions import clock
from gantryflow.plans.movement.sightings import reads, sessionize_trips
from gantryflow.sources.dataset import read_passages


def rank_stay_places(trips: DataFrame) -> DataFrame:
    """Aggregate stays by plate and checkpoint, and rank the checkpoints for each plate.

    Trips are at least 30 minutes apart, so the date range bounds the row count of even the busiest plate.
    Every step preserves the input's partitioning by plate, so no further shuffle is needed.
    """
    trip_window = Window.partitionBy("car").orderBy("start_time_s")
    stays = trips.select(
        "car",
        col("origin_card").alias("card"),
        lag("destination_card").over(trip_window).alias("reached_card"),
        lag("end_time_s").over(trip_window).alias("came_s"),
        col("start_time_s").alias("left_s"),
    ).filter(col("card") == col("reached_card"))
    stay_totals = stays.groupBy("car", "card").agg(
        count("*").alias("stays"),
        F.sum(col("left_s") - col("came_s")).alias("total_s"),
        count_if(clock.to_local_date("came_s") != clock.to_local_date("left_s")).alias(
            "overnight_stays"
        ),
        F.max("left_s").alias("last_left_s"),
    )
    rank_window = Window.partitionBy("car").orderBy(
        desc("overnight_stays"), desc("total_s"), "card"
    )
    return stay_totals.withColumn("rank_no", row_number().over(rank_window))


def vehicle_stay_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each vehicle stays between trips and overnight, to help locate watchlisted plates.

    A stay runs from the end of one trip to the start of the next, if both are at the same checkpoint. Returns one
    row per ``car`` and ``card`` with stays. ``overnight_stays`` counts stays that span UTC midnight. ``rank_no``
    orders by that count, then by ``total_s``, both descending, with ties broken by the lowest ``card``.
    """
    return rank_stay_places(sessionize_trips(reads(read_passages(spark, data_dir))))
