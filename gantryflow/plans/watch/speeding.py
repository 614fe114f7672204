"""Detect speeding from camera speed readings or from the travel time between two checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, try_divide

from gantryflow.functions import clock, usable
from gantryflow.operators.ordering import with_global_row_number
from gantryflow.plans.checkpoints.locations import located_cards, with_distance
from gantryflow.plans.movement.sightings import IMPOSSIBLE_SPEED, step_duration, hops
from gantryflow.sources.dataset import read_passages, read_table

SPEED_LIMIT = 120.0
# Camera timestamps are too coarse to measure speed over shorter sections.
MIN_SECTION_KM = 1.0


def rank_speeders(
    passages: DataFrame, watchlist: DataFrame, limit: float = SPEED_LIMIT
) -> DataFrame:
    """Rank all plates recorded above the limit. Readings at the same checkpoint and minute count as one offence."""
    plate_stats = (
        passages.filter(
            usable.is_valid_sighting()
            & usable.is_valid_speed()
            & (col("speed") > limit)
        )
        .groupBy("car", "card", clock.slot("time_s", clock.MINUTE).alias("minute"))
        .agg(F.max("speed").alias("speed"))
        .groupBy("car")
        .agg(
            count("*").alias("offences"),
            count_distinct(clock.slot("minute", clock.DAY // clock.MINUTE)).alias(
                "offence_days"
            ),
            F.max("speed").alias("top_speed"),
        )
        .join(watchlist.withColumn("listed", lit(True)), "car", "left")
        .fillna({"listed": False})
    )
    return with_global_row_number(
        plate_stats, [desc("offences"), desc("top_speed"), col("car")], "rank_no"
    )


def find_section_violations(
    passages: DataFrame, checkpoints: DataFrame, limit: float = SPEED_LIMIT
) -> DataFrame:
    """Return hops whose straight-line average speed exceeds the limit but is plausible for a single vehicle."""
    sections = with_distance(
        hops(passages), located_cards(checkpoints), "from_card", "to_card"
    )
    speed = col("section_speed")
    return sections.withColumn(
        "section_speed", try_divide("distance_km", step_duration() / clock.HOUR)
    ).filter(
        (col("distance_km") >= MIN_SECTION_KM)
        & (speed > limit)
        & (speed <= IMPOSSIBLE_SPEED)
    )


def speeder_ranking(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT
) -> DataFrame:
    """Rank vehicles by number of speeding offences on camera, as candidates for the watchlist.

    One row per ``car`` measured above ``limit`` km/h. Readings at the same checkpoint and minute count as one
    offence. ``rank_no`` is ordered by ``offences``, then ``top_speed``. ``listed`` flags plates that are already
    on the watchlist.
    """
    return rank_speeders(
        read_passages(spark, data_dir), read_table(spark, data_dir, "watchlist"), limit
    )


def section_speed_violations(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT
) -> DataFrame:
    """Use travel times to detect vehicles that speed between checkpoints and brake for the cameras.

    One row per hop of at least 1 km whose straight-line ``section_speed`` exceeds ``limit`` km/h. Hops
    above 250 km/h are excluded because they suggest a cloned plate.
    """
    return find_section_violations(
        read_passages(spark, data_dir),
        read_table(spark, data_dir, "checkpoints"),
        limit,
    )
