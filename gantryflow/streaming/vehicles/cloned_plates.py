"""Detects cloned plates from impossible travel between consecutive sightings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, geo
from gantryflow.plans.checkpoints.load import read_current_checkpoints
from gantryflow.plans.checkpoints.locations import located_cards, with_distance
from gantryflow.plans.movement.sightings import (
    IMPOSSIBLE_SPEED,
    step_duration,
    reads,
    step_columns,
    with_previous_sighting,
)
from gantryflow.sources.dataset import table_path
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_foreach_batch
from gantryflow.streaming.vehicles.scope import BatchScope

# Below this distance, clock skew between checkpoints could cause false positives.
MIN_DISTANCE_KM = 5.0

SIGHTINGS = Layout("sightings", "car string, time_s bigint, card bigint", time="time_s")
CLONE_ALERTS = Layout(
    "clone_alerts",
    "car string, from_time_s bigint, from_card bigint, to_time_s bigint, to_card bigint, distance_km double",
    key=("car", "from_time_s", "from_card"),
    time="from_time_s",
)


def compute_max_travel_seconds(locations: DataFrame) -> int:
    """Return enough seconds to travel between any two checkpoints. Longer gaps cannot trigger an alert."""
    extents = locations.agg(
        *(
            F.max(axis) - F.min(axis)
            for axis in geo.to_cartesian_km(col("position")).values()
        )
    ).first()
    diameter = 2 * geo.EARTH_RADIUS_KM
    max_distance_km = diameter * math.asin(
        min(1.0, math.hypot(*(extent or 0.0 for extent in extents)) / diameter)
    )
    return math.ceil(max_distance_km / IMPOSSIBLE_SPEED * clock.HOUR) + 1


def detect_impossible_travel(
    sightings: DataFrame, locations: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return pairs of consecutive geolocated sightings of a plate that imply an impossible speed."""
    located_sightings = sightings.join(locations, "card", "left_semi").distinct()
    steps = (
        with_previous_sighting(located_sightings, max_gap_seconds)
        .filter(col("previous.card") != col("card"))
        .select(step_columns())
    )
    distance = col("distance_km")
    is_too_fast = (distance >= MIN_DISTANCE_KM) & (
        distance * clock.HOUR > IMPOSSIBLE_SPEED * step_duration()
    )
    return with_distance(steps, locations, "from_card", "to_card").filter(is_too_fast)


def start_clone_alerts(
    spark: SparkSession, job: Job, checkpoint_table: str
) -> StreamingQuery:
    """Detect impossible travel in a stream of passages and upsert it into ``CLONE_ALERTS``.

    A late sighting can fall between two previously consecutive ones. Each batch therefore re-evaluates its
    plates around the new event times and replaces the alerts in those ranges.
    """
    sightings_table = SIGHTINGS.under(spark, job.output)
    alerts_table = CLONE_ALERTS.under(spark, job.output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sightings_table.append(batch_df, batch_id)
        new_sightings = sightings_table.written_by(batch_id)
        locations = located_cards(read_current_checkpoints(spark, checkpoint_table))
        max_gap_seconds = compute_max_travel_seconds(locations)
        if alerts_table.is_new():
            alerts_table.upsert(
                detect_impossible_travel(new_sightings, locations, max_gap_seconds),
                batch_id,
            )
            return
        context_sightings = BatchScope(
            new_sightings, max_gap_seconds, max_gap_seconds
        ).read(sightings_table, "time_s", "time_s")
        affected_scope = BatchScope(new_sightings, max_gap_seconds, 0)
        alerts = affected_scope.keep(
            detect_impossible_travel(context_sightings, locations, max_gap_seconds),
            "from_time_s",
            "from_time_s",
        )
        alerts_table.upsert(
            alerts,
            batch_id,
            instead_of=affected_scope.read(alerts_table, "from_time_s", "from_time_s"),
        )

    return start_foreach_batch(
        reads(job.source.stream(spark)), job, "clone_alerts", write_batch, reused=False
    )


def cloned_plate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plates as cloned when their sightings imply travel that is impossible for a single vehicle.

    Returns one row per pair of consecutive sightings of a plate that are at least 5 km apart and imply a speed
    above 250 km/h. Only sightings at checkpoints with coordinates are considered.
    """
    job = Job.over(spark, data_dir, "passages")
    start_clone_alerts(
        spark, job, table_path(data_dir, "checkpoints")
    ).awaitTermination()
    return CLONE_ALERTS.read(spark, job.output)
