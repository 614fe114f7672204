"""Checkpoint coordinate lookups, and a report of traffic at checkpoints without valid coordinates.

Joins with the checkpoint table use no broadcast hint. Spark broadcasts the table when its measured size
is under the session's threshold, and otherwise shuffles it and splits the skewed partitions of high-traffic cards.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gantryflow.functions import geo, usable
from gantryflow.sources.dataset import read_passages, read_table


def parse_card_number(key: Column) -> Column:
    """Parse a canonical decimal string as a card number. Other keys, such as ``01`` and `` 1``, return null."""
    card_number = key.try_cast("long")
    return when(card_number.cast("string") == key, card_number)


def stored_position() -> Column:
    """Parse the ``lon`` and ``lat`` strings into ``position``, or null if they are invalid."""
    return geo.parse_position(col("lon"), col("lat")).alias("position")


def listed_cards(checkpoints: DataFrame) -> DataFrame:
    """Return ``card``, ``listed`` and ``position`` for every checkpoint with a valid join key for passages."""
    cards = checkpoints.select(
        parse_card_number(col("card")).alias("card"),
        lit(True).alias("listed"),
        stored_position(),
    )
    return cards.filter(usable.all_not_null("card"))


def located_cards(checkpoints: DataFrame) -> DataFrame:
    """Return ``card`` and ``position`` for the checkpoints with a valid key and coordinates."""
    return (
        listed_cards(checkpoints).filter(usable.all_not_null("position")).drop("listed")
    )


def lookup_status(listed: Column, position: Column) -> Column:
    """Classify a row as ``missing``, ``bad_coordinates`` or ``located`` after an outer join with the checkpoints."""
    return (
        when(listed.isNull(), "missing")
        .when(position.isNull(), "bad_coordinates")
        .otherwise("located")
    )


def with_distance(
    df: DataFrame,
    locations: DataFrame,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add ``distance_km`` between the cards in ``start_col`` and ``end_col``."""
    with_positions = df.join(locations.toDF(start_col, "_start"), start_col, how).join(
        locations.toDF(end_col, "_end"), end_col, how
    )
    return with_positions.select(
        *df.columns, geo.distance_km(col("_start"), col("_end")).alias("distance_km")
    )


def summarize_unlocated_traffic(
    passages: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Summarize traffic and the lookup failure reason for each card that has passages but no valid coordinates."""
    traffic = (
        passages.filter(usable.all_not_null("card"))
        .groupBy("card")
        .agg(
            count("*").alias("passages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    reason = lookup_status(col("listed"), col("position")).alias("reason")
    return (
        traffic.join(listed_cards(checkpoints), "card", "left")
        .filter(col("position").isNull())
        .select("card", reason, "passages", "first_arrival", "last_arrival")
    )


def unlocated_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checkpoints that have passages but no valid coordinates, so that the busiest can be fixed first.

    Returns one row per such ``card``, with its number of ``passages`` and their first and last arrival. ``reason`` is
    ``missing`` if the checkpoint table lacks the exact key, and otherwise ``bad_coordinates``.
    """
    return summarize_unlocated_traffic(
        read_passages(spark, data_dir), read_table(spark, data_dir, "checkpoints")
    )
