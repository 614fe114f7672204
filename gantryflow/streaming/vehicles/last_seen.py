"""Tracks each vehicle's last known location, so a newly watchlisted plate can be located immediately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.operators.ordering import first_per_key
from gantryflow.plans.checkpoints.load import read_current_checkpoints
from gantryflow.plans.checkpoints.locations import located_cards
from gantryflow.sources.dataset import table_path
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_foreach_batch

LAST_SEEN = Layout(
    "last_seen",
    "car string, passage_id bigint, card bigint, road_id bigint, time_s bigint, speed double, "
    "lon double, lat double, arrived_at timestamp",
    key=("car",),
    newest_by=("time_s", "arrived_at", "passage_id"),
)


def start_last_seen(
    spark: SparkSession, job: Job, checkpoint_table: str
) -> StreamingQuery:
    """Upsert each plate's latest passage by event time into ``LAST_SEEN``.

    The table retains the latest passage per key, so the job is stateless and a late, older passage never
    overwrites a newer one. Future-dated passages are ignored because they would never be replaced.
    """
    table = LAST_SEEN.under(spark, job.output)

    def write_batch(passages: DataFrame, batch_id: int) -> None:
        latest_passages = first_per_key(
            passages, LAST_SEEN.key, [desc(name) for name in LAST_SEEN.newest_by]
        )
        enriched_passages = latest_passages.join(
            located_cards(read_current_checkpoints(spark, checkpoint_table)),
            "card",
            "left",
        )
        table.upsert(enriched_passages.select("*", "position.*"), batch_id)

    has_valid_time = col("time_s").between(
        0, clock.arrival_second() + usable.CLOCK_SKEW_TOLERANCE
    )
    passages = job.source.stream(spark).filter(
        usable.plate() & usable.all_not_null("card") & has_valid_time
    )
    stream_df = passages.select("car", "card", "road_id", "speed", *LAST_SEEN.newest_by)
    return start_foreach_batch(stream_df, job, "last_seen", write_batch, reused=False)


def read_last_seen(spark: SparkSession, output: str) -> DataFrame:
    """Read the last known locations written by :func:`start_last_seen`."""
    return LAST_SEEN.read(spark, output).drop("arrived_at")


def vehicle_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's last known location, so a newly watchlisted plate can be located immediately.

    Returns one row per ``car``, from its latest passage by event time. Event times more than a minute ahead of
    arrival time are ignored. ``lon`` and ``lat`` are null if the checkpoint has no coordinates.
    """
    job = Job.over(spark, data_dir, "passages")
    start_last_seen(spark, job, table_path(data_dir, "checkpoints")).awaitTermination()
    return read_last_seen(spark, job.output)
