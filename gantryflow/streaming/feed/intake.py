"""Feed ingestion: archives valid messages by event day and quarantines invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock
from gantryflow.plans.feed.decode import QUARANTINE, find_rejects
from gantryflow.sources import schemas
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_foreach_batch, start_feed_batches

ARCHIVE = Layout(
    "messages", f"{schemas.MESSAGES}, day date", time="day", partitioned=True
)


def start_quarantine(spark: SparkSession, job: Job) -> StreamingQuery:
    """Append each undecodable message to ``QUARANTINE``, with its rejection reason and feed position for resending."""
    table = QUARANTINE.under(spark, job.output)
    return start_foreach_batch(
        find_rejects(job.source.stream(spark)),
        job,
        "quarantine",
        table.append,
        reused=False,
    )


def start_archive(spark: SparkSession, job: Job) -> StreamingQuery:
    """Append each valid message once to its event day partition in ``ARCHIVE``, no matter how late it arrives."""
    table = ARCHIVE.under(spark, job.output)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        table.append(
            messages.withColumn("day", clock.to_local_date("time", job.time_zone)),
            batch_id,
        )

    return start_feed_batches(spark, job, "archive", write_batch)


def read_archive_days(spark: SparkSession, output: str) -> DataFrame:
    """Return the message count, distinct vehicle count and event time range for each archived day."""
    messages_by_day = ARCHIVE.read(spark, output).groupBy("day")
    return messages_by_day.agg(
        count("*").alias("messages"),
        count_distinct("car").alias("vehicles"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages with their feed position, so the producer can fix and resend them.

    One row per invalid message, with its original ``payload``. ``reason`` is ``empty`` for null or blank text,
    ``malformed`` for anything but a single strict JSON object, and ``bad_field`` for a value of the wrong type.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_quarantine(spark, job).awaitTermination()
    return QUARANTINE.read(spark, job.output)


def feed_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decoded feed to a table partitioned by event day, for downstream batch jobs.

    Returns one row per ``day`` of the written table, with the number of ``messages``, the number of distinct
    ``vehicles``, and the first and last event time in epoch seconds.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_archive(spark, job).awaitTermination()
    return read_archive_days(spark, job.output)
