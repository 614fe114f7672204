"""Incrementally sessionizes each vehicle's passages into trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.operators.sessions import Measure
from gantryflow.plans.movement.sightings import TRIP_GAP, reads, sessionize_trips
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import cached
from gantryflow.streaming.runner import Job, start_foreach_batch
from gantryflow.streaming.vehicles.scope import BatchScope

TRIPS = Layout(
    "trips",
    "car string, start_time_s bigint, end_time_s bigint, origin_card bigint, destination_card bigint, "
    "sightings bigint, route array<bigint>, times_s array<bigint>",
    key=("car", "start_time_s"),
    time="start_time_s",
)


def _build_trips_with_routes(sightings: DataFrame) -> DataFrame:
    """Build trips, merging partial aggregates into one route per row with at most one entry per second and card."""
    stops = Measure(
        collect_set(struct("time_s", "card")),
        lambda partials: flatten(collect_list(partials)),
    )
    return (
        sessionize_trips(sightings, {"stops": stops})
        .withColumn("stops", sort_array("stops"))
        .withColumns(
            {
                "sightings": size("stops"),
                "route": col("stops.card"),
                "times_s": col("stops.time_s"),
            }
        )
    )


def start_trips(spark: SparkSession, job: Job) -> StreamingQuery:
    """Sessionize a stream of passages and upsert the trips, including open ones, into ``TRIPS``.

    Each batch explodes the stored trips within half an hour of its sightings and rebuilds them. A
    late row can therefore extend a trip or merge two, however late it arrives.
    """
    table = TRIPS.under(spark, job.output)

    def write_batch(new_sightings: DataFrame, batch_id: int) -> None:
        if table.is_new():
            table.upsert(_build_trips_with_routes(new_sightings), batch_id)
            return
        with cached(
            BatchScope(new_sightings, TRIP_GAP, TRIP_GAP).read(
                table, "start_time_s", "end_time_s"
            )
        ) as stale_trips:
            stored_sightings = stale_trips.select(
                "car", inline(arrays_zip("times_s", "route"))
            )
            table.upsert(
                _build_trips_with_routes(new_sightings.union(stored_sightings)),
                batch_id,
                instead_of=stale_trips,
            )

    return start_foreach_batch(
        reads(job.source.stream(spark)), job, "trips", write_batch
    )


def read_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the trips written by :func:`start_trips`."""
    return TRIPS.read(spark, output).drop("times_s")


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's sightings into trips, the basis for all travel analysis.

    Returns one row per trip, including open and single-sighting trips. A gap of more than half an hour ends a
    trip. ``route`` lists the checkpoints of all its ``sightings`` in order.
    """
    job = Job.over(spark, data_dir, "passages")
    start_trips(spark, job).awaitTermination()
    return read_trips(spark, job.output)
