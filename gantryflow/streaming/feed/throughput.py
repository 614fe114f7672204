"""Per-minute throughput metrics for each topic, used to detect stalls and bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    pmod,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock
from gantryflow.operators.ordering import explode_range
from gantryflow.plans.feed.decode import check_messages
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_stateful_aggregation

BURST_SECONDS = 5

_KEY = ("topic", "minute_s")
THROUGHPUT = Layout(
    "throughput",
    "topic string, minute_s bigint, messages bigint, rejected bigint, payload_bytes bigint, peak_batch bigint",
    key=_KEY,
    time="minute_s",
)


def start_throughput(spark: SparkSession, job: Job) -> StreamingQuery:
    """Upsert message, reject, byte and peak five-second counts per topic and arrival minute into ``THROUGHPUT``."""
    table = THROUGHPUT.under(spark, job.output)
    arrival_s = clock.arrival_second()
    burst_slot = clock.slot(pmod(arrival_s, lit(clock.MINUTE)), BURST_SECONDS)
    slot_counts = (
        count_if(col("burst") == slot) for slot in range(clock.MINUTE // BURST_SECONDS)
    )
    metrics = (
        check_messages(job.source.stream(spark))
        .withColumns(
            {"minute_s": clock.slot_start(arrival_s, clock.MINUTE), "burst": burst_slot}
        )
        .groupBy(*_KEY)
        .agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
            greatest(*slot_counts).alias("peak_batch"),
        )
    )
    return start_stateful_aggregation(metrics, job, "throughput", table.upsert)


def read_throughput(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_throughput`, zero-filling gaps between each topic's first and last minute."""
    metrics = THROUGHPUT.read(spark, output)
    bounds = metrics.groupBy("topic").agg(
        F.min("minute_s").alias("first"), F.max("minute_s").alias("last")
    )
    minutes = explode_range(
        bounds,
        clock.slot("first", clock.MINUTE),
        clock.slot("last", clock.MINUTE),
        "no",
    )
    time_spine = minutes.select("topic", (col("no") * clock.MINUTE).alias("minute_s"))
    filled = time_spine.join(metrics, list(_KEY), "left").fillna(0)
    return filled.withColumn(
        "minute_s", timestamp_seconds("minute_s")
    ).withColumnRenamed("minute_s", "minute_start")


def feed_throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each topic's throughput and rejects per minute, to detect stalls and bursts.

    One row per ``topic`` and ``minute_start`` from the topic's first arrival to its last, with zeros for idle
    minutes. ``messages`` and ``payload_bytes`` include ``rejected`` messages. ``peak_batch`` is the message count
    of the minute's busiest five-second slot.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_throughput(spark, job).awaitTermination()
    return read_throughput(spark, job.output)
