"""Estimate checkpoint positions from their neighbours in the traffic network, without using their own coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gantryflow.functions import geo
from gantryflow.plans.checkpoints.locations import located_cards
from gantryflow.plans.movement.network import neighbour_links
from gantryflow.plans.movement.sightings import hops
from gantryflow.sources.dataset import read_passages, read_table


def estimate_positions(passages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the estimated and stored position of each checkpoint that has a neighbour with coordinates.

    The estimate is the mean of the neighbours' positions, weighted by hop count divided by travel time.
    The hop count downweights spurious links caused by cloned plates. The estimate is exact for a checkpoint
    between two neighbours on a straight road. Averaging in Cartesian coordinates avoids errors at the date line.
    """
    locations = located_cards(checkpoints)
    links = neighbour_links(hops(passages)).select(
        "source", "target", "hops", "median_s"
    )
    weighted_sums = (
        F.sum(axis * col("weight"))
        for axis in geo.to_cartesian_km(col("position")).values()
    )
    estimates = (
        links.union(links.select("target", "source", "hops", "median_s"))
        .groupBy(col("source").alias("card"), "target")
        .agg((F.sum("hops") / avg("median_s")).alias("weight"))
        .join(locations.withColumnRenamed("card", "target"), "target")
        .groupBy("card")
        .agg(
            count("*").alias("neighbours"),
            geo.from_cartesian(*weighted_sums).alias("estimate"),
        )
    )
    return estimates.join(locations, "card", "left").select(
        "card",
        "neighbours",
        col("estimate.lon").alias("estimated_lon"),
        col("estimate.lat").alias("estimated_lat"),
        "position.lon",
        "position.lat",
        geo.distance_km(col("estimate"), col("position")).alias("off_km"),
    )


def checkpoint_position_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each checkpoint's position from its neighbours, to impute missing coordinates and detect wrong ones.

    Returns one row per ``card`` with a regularly used link to a checkpoint that has coordinates; ``neighbours``
    counts those checkpoints. ``lon`` and ``lat`` are the stored coordinates and ``off_km`` is their distance from
    the estimate; all three are null if no coordinates are stored. Estimates at the edge of the network are
    biased inwards.
    """
    return estimate_positions(
        read_passages(spark, data_dir), read_table(spark, data_dir, "checkpoints")
    )
