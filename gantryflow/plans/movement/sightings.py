"""Building blocks for all movement analyses: sightings, hops and trips.

A *sighting* is a distinct combination of plate, checkpoint and second. A *hop* is a pair of consecutive
sightings of a plate at different checkpoints. A *trip* is a session of sightings with no gap longer
than 30 minutes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gantryflow.functions import clock, usable
from gantryflow.operators.ordering import with_previous_row
from gantryflow.operators.sessions import Measure, sessionize

TRIP_GAP = 30 * clock.MINUTE
# Maximum plausible average speed between two checkpoints, in km/h.
IMPOSSIBLE_SPEED = 250.0


def reads(passages: DataFrame) -> DataFrame:
    """Select ``car``, ``time_s`` and ``card`` from valid passages, without deduplicating."""
    return passages.filter(usable.is_valid_sighting()).select("car", "time_s", "card")


def distinct_sightings(passages: DataFrame) -> DataFrame:
    """Return valid sightings, deduplicated on ``car``, ``time_s`` and ``card``."""
    return reads(passages).distinct()


def with_previous_sighting(
    sightings: DataFrame, max_gap_s: int = TRIP_GAP
) -> DataFrame:
    """Add the plate's preceding sighting as ``previous``, if it is at most ``max_gap_s`` seconds older."""
    return with_previous_row(sightings, ["car"], ["time_s", "card"], max_gap_s)


def step_columns() -> list[Column]:
    """Return the plate and from/to columns for the step from the ``previous`` sighting to the current one."""
    return [
        col("car"),
        col("previous.time_s").alias("from_time_s"),
        col("previous.card").alias("from_card"),
        col("time_s").alias("to_time_s"),
        col("card").alias("to_card"),
    ]


def step_duration() -> Column:
    """Return the duration of a step in seconds."""
    return col("to_time_s") - col("from_time_s")


def filter_hops(steps: DataFrame) -> DataFrame:
    """Keep the steps from :func:`with_previous_sighting` that change checkpoint and have a positive duration."""
    is_hop = (col("previous.card") != col("card")) & (
        col("previous.time_s") < col("time_s")
    )
    return steps.filter(is_hop).select(step_columns())


def hops(passages: DataFrame) -> DataFrame:
    """Return ``car``, ``from_time_s``, ``from_card``, ``to_time_s`` and ``to_card`` for each hop."""
    return filter_hops(with_previous_sighting(distinct_sightings(passages)))


def sessionize_trips(
    sightings: DataFrame, measures: Mapping[str, Measure] | None = None
) -> DataFrame:
    """Return each trip's plate, first and last sighting, and extra measures. The input may contain duplicates."""
    sighting = struct("time_s", "card")
    endpoints = {
        "first": Measure(F.min(sighting), F.min),
        "last": Measure(F.max(sighting), F.max),
    }
    return sessionize(
        sightings, ["car"], "time_s", TRIP_GAP, {**endpoints, **(measures or {})}
    ).select(
        "car",
        col("start_s").alias("start_time_s"),
        col("end_s").alias("end_time_s"),
        col("first.card").alias("origin_card"),
        col("last.card").alias("destination_card"),
        *(measures or {}),
    )
