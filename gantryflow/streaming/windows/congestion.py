"""Detects congestion episodes from road speeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.operators.sessions import Measure, sessionize
from gantryflow.storage.pruning import Stretches, time_pruning_predicate
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import cached
from gantryflow.streaming.runner import Job, start_foreach_batch

SLOT_SECONDS = 10 * clock.MINUTE
# A slot is congested if it has enough readings and more than half are below the speed threshold, in km/h.
MIN_READINGS = 2
CONGESTION_SPEED_THRESHOLD = 20.0

SLOTS = Layout(
    "speed_slots",
    "road_id bigint, slot_s bigint, passages bigint, crawling bigint, sum_speed double",
    key=("road_id", "slot_s"),
    time="slot_s",
)
EPISODES = Layout(
    "congestion_episodes",
    "road_id bigint, start_s bigint, end_s bigint, passages bigint, sum_speed double, worst_speed double",
    key=("road_id", "start_s"),
    time="start_s",
)


def _find_congestion_episodes(slots: DataFrame) -> DataFrame:
    """Sessionize consecutive congested slots. ``start_s`` and ``end_s`` are the first and last slot's start times."""
    congested_slots = slots.filter(
        (col("passages") >= MIN_READINGS) & (2 * col("crawling") > col("passages"))
    )
    measures = {
        "passages": Measure(F.sum("passages"), F.sum),
        "sum_speed": Measure(F.sum("sum_speed"), F.sum),
        "worst_speed": Measure(F.min(col("sum_speed") / col("passages")), F.min),
    }
    return sessionize(congested_slots, ["road_id"], "slot_s", SLOT_SECONDS, measures)


def _explode_episode_slots(episodes: DataFrame, padding_seconds: int = 0) -> DataFrame:
    slots = sequence(
        col("start_s") - padding_seconds,
        col("end_s") + padding_seconds,
        lit(SLOT_SECONDS),
    )
    return episodes.withColumn("slot_s", explode(slots))


def start_congestion(spark: SparkSession, job: Job) -> StreamingQuery:
    """Upsert congestion episodes from a stream of passages into ``EPISODES``, including ongoing ones.

    Late readings can extend, merge or split episodes. Each batch therefore rebuilds only the episodes that
    contain or are adjacent to a slot it updated.
    """
    slots_table = SLOTS.under(spark, job.output)
    episodes_table = EPISODES.under(spark, job.output)
    key_cols = list(SLOTS.key)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        partials = readings.groupBy(*key_cols).agg(
            count("*").alias("passages"),
            count_if(col("speed") < CONGESTION_SPEED_THRESHOLD).alias("crawling"),
            F.sum("speed").alias("sum_speed"),
        )
        slots_table.accumulate(
            partials,
            {name: F.sum(name) for name in ("passages", "crawling", "sum_speed")},
            batch_id,
        )
        updated_slots = slots_table.written_by(batch_id)
        if episodes_table.is_new():
            episodes_table.upsert(_find_congestion_episodes(updated_slots), batch_id)
            return
        # An episode may have shrunk in a later version, so re-read the overlapping episodes by start time.
        affected_ranges = Stretches.of(
            updated_slots, col("slot_s") - SLOT_SECONDS, col("slot_s") + SLOT_SECONDS
        )
        candidate_episodes = episodes_table.read(
            time_pruning_predicate(
                episodes_table.read(affected_ranges.meet("start_s", "end_s")), "start_s"
            )
        )
        affected_episodes = (
            _explode_episode_slots(candidate_episodes, SLOT_SECONDS)
            .join(updated_slots, key_cols, "left_semi")
            .drop("slot_s")
        )
        with cached(affected_episodes.distinct()) as stale_episodes:
            slot_keys = (
                _explode_episode_slots(stale_episodes)
                .select(*key_cols)
                .union(updated_slots.select(*key_cols))
            )
            rebuilt_episodes = _find_congestion_episodes(
                slots_table.read(time_pruning_predicate(slot_keys, "slot_s")).join(
                    slot_keys, key_cols, "left_semi"
                )
            )
            episodes_table.upsert(rebuilt_episodes, batch_id, instead_of=stale_episodes)

    slot = clock.slot_start("time_s", SLOT_SECONDS).alias("slot_s")
    readings = job.source.stream(spark).filter(
        usable.all_not_null("road_id") & usable.time() & usable.is_moving()
    )
    return start_foreach_batch(
        readings.select("road_id", slot, "speed"),
        job,
        "congestion",
        write_batch,
        reused=False,
    )


def read_congestion(spark: SparkSession, output: str) -> DataFrame:
    """Read the episodes written by :func:`start_congestion`."""
    episodes = EPISODES.read(spark, output)
    return episodes.select(
        "road_id",
        timestamp_seconds("start_s").alias("started_at"),
        timestamp_seconds(col("end_s") + SLOT_SECONDS).alias("ended_at"),
        "passages",
        (col("sum_speed") / col("passages")).alias("avg_speed"),
        "worst_speed",
    )


def road_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect congestion episodes from road speeds and report the start, end and severity of each.

    Returns one row per road and run of consecutive congested ten-minute slots: those with at least two readings,
    more than half below 20 km/h. ``avg_speed`` covers the whole episode and ``worst_speed`` its slowest slot.
    """
    job = Job.over(spark, data_dir, "passages")
    start_congestion(spark, job).awaitTermination()
    return read_congestion(spark, job.output)
