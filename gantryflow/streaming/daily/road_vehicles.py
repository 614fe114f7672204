"""Distinct vehicles per road and event day: exact counts, plate sets, and estimates from fixed-size sketches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, sketches, usable
from gantryflow.plans.feed.metrics import road_visits
from gantryflow.storage.pruning import time_pruning_predicate
from gantryflow.storage.tables import Layout
from gantryflow.streaming import members
from gantryflow.streaming.runner import Job, start_foreach_batch, start_feed_batches

_KEY = ("day", "road_id")
_MEMBER_KEY = ("road_id", "car")
DAY_VEHICLES = Layout(
    "day_vehicles",
    "day string, road_id bigint, flux bigint, expires_at timestamp",
    key=_KEY,
    time="day",
)
VEHICLE_SETS = Layout(
    "vehicle_sets", "day date, road_id bigint, car string", time="day", partitioned=True
)
VEHICLE_ESTIMATES = Layout(
    "vehicle_estimates",
    "day date, road_id bigint, messages bigint, vehicles_estimate bigint, sketch binary",
    key=_KEY,
    time="day",
)


def start_day_vehicles(spark: SparkSession, job: Job) -> StreamingQuery:
    """Maintain an exact count of the feed's distinct plates per road and event day in ``DAY_VEHICLES``.

    ``VEHICLE_SETS`` holds one row per plate, road and day, which spreads busy roads across tasks to avoid skew.
    Only new plates increment the stored count; every message refreshes its expiration time.
    """
    counts_table = DAY_VEHICLES.under(spark, job.output)
    sets_table = VEHICLE_SETS.under(spark, job.output)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        visits = road_visits(messages, job.time_zone)
        new_plates = members.admit(
            sets_table, visits.select("day", *_MEMBER_KEY), batch_id
        )
        combined = new_plates.unionByName(visits.drop("car"), allowMissingColumns=True)
        expires_at = clock.expiration_time(F.max("arrived_at")).alias("expires_at")
        increments = combined.groupBy(*_KEY).agg(count("car").alias("flux"), expires_at)
        counts_table.accumulate(
            increments,
            {"flux": F.sum("flux"), "expires_at": F.max("expires_at")},
            batch_id,
        )

    return start_feed_batches(
        spark,
        job,
        "day_vehicles",
        write_batch,
        ["road_id", "car", "time", "arrived_at"],
    )


def purge_day_vehicles(spark: SparkSession, output: str, now: Column) -> None:
    """Delete the expired counts of :func:`start_day_vehicles`, then the plates left without a matching count."""
    counts_table = DAY_VEHICLES.under(spark, output)
    sets_table = VEHICLE_SETS.under(spark, output)
    if sets_table.last_batch() > counts_table.last_batch():
        raise RuntimeError(
            "the job was stopped in the middle of a batch; let it finish that before a purge"
        )
    counts_table.purge(clock.is_expired(now))
    sets_table.replace_with(
        sets_table.read(
            time_pruning_predicate(counts_table.read(), "day"),
            matching=counts_table.read().select(*_KEY),
        )
    )


def start_vehicle_sets(spark: SparkSession, job: Job) -> StreamingQuery:
    """Append the plates in a passage stream to ``VEHICLE_SETS``, deduplicated per road and event day."""
    sets_table = VEHICLE_SETS.under(spark, job.output)
    passages = job.source.stream(spark).filter(
        usable.all_not_null(*_MEMBER_KEY) & usable.time()
    )
    visits = passages.select(
        clock.to_local_date("time_s", job.time_zone).alias("day"), *_MEMBER_KEY
    )
    return start_foreach_batch(
        visits, job, "vehicle_sets", partial(members.admit, sets_table)
    )


def start_vehicle_estimates(spark: SparkSession, job: Job) -> StreamingQuery:
    """Estimate the feed's distinct plates with one HLL sketch per road and event day in ``VEHICLE_ESTIMATES``."""
    table = VEHICLE_ESTIMATES.under(spark, job.output)
    merged_sketch = hll_union_agg("sketch")
    merge_exprs = {
        "messages": F.sum("messages"),
        "vehicles_estimate": sketches.estimate_distinct_count(merged_sketch),
        "sketch": merged_sketch,
    }

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        batch_estimates = (
            road_visits(messages, job.time_zone)
            .groupBy(*_KEY)
            .agg(count("*").alias("messages"), sketches.plate_sketch().alias("sketch"))
            .withColumn(
                "vehicles_estimate", sketches.estimate_distinct_count(col("sketch"))
            )
        )
        table.accumulate(batch_estimates, merge_exprs, batch_id)

    return start_feed_batches(
        spark,
        job,
        "vehicle_estimates",
        write_batch,
        ["road_id", "car", "time", "arrived_at"],
    )


def read_vehicle_estimates(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_vehicle_estimates`."""
    return VEHICLE_ESTIMATES.read(spark, output).drop("sketch")


def road_day_vehicles_job(
    spark: SparkSession, data_dir: str, time_zone: str = clock.UTC
) -> DataFrame:
    """Maintain an exact running count of distinct vehicles per road and day.

    Streams the stored feed through :func:`start_day_vehicles`. One row per ``day`` and ``road_id``. ``flux``
    counts distinct plates by exact string match; messages without a plate are skipped. ``expires_at`` is 24
    hours after the last arrival.
    """
    job = Job.over(spark, data_dir, "passage_feed", time_zone)
    start_day_vehicles(spark, job).awaitTermination()
    return DAY_VEHICLES.read(spark, job.output)


def road_day_vehicle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plates included in each road's daily vehicle count, so the count can be audited.

    One row per ``day``, ``road_id`` and ``car`` in the stored passages, regardless of duplicates or late arrivals.
    """
    job = Job.over(spark, data_dir, "passages")
    start_vehicle_sets(spark, job).awaitTermination()
    return VEHICLE_SETS.read(spark, job.output)


def road_day_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's daily distinct vehicles from a few kilobytes of state, when exact counts are too costly.

    One row per ``day`` and ``road_id``, based on the feed's messages that have a plate. ``messages`` is exact.
    ``vehicles_estimate`` has a standard error of about 1.2% and is unaffected by duplicate messages.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_vehicle_estimates(spark, job).awaitTermination()
    return read_vehicle_estimates(spark, job.output)
