"""Deduplicates feed records, even when the producer resends them under a new message id.

``dropDuplicatesWithinWatermark`` is unsuitable: it does not extend the deduplication window when a duplicate arrives,
keeps an arbitrary message within a batch, and drops messages from lagging partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock
from gantryflow.sources import schemas
from gantryflow.storage.pruning import Stretches, time_pruning_predicate
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import cached
from gantryflow.streaming.runner import Job, start_feed_batches

DEDUP_WINDOW_SECONDS = clock.DAY

_DATED_MESSAGE_SCHEMA = f"{schemas.MESSAGES}, arrival_day date"
PASSED_MESSAGES = Layout(
    "passed_messages",
    _DATED_MESSAGE_SCHEMA,
    key=("msg_id",),
    time="arrival_day",
    partitioned=True,
)
# Audit log of dropped duplicates: each row counts a record's ``copies`` from that row's message through ``last_at``.
DROPPED_DUPLICATES = Layout(
    "dropped_repeats",
    f"{_DATED_MESSAGE_SCHEMA}, last_at timestamp, copies bigint",
    time="arrival_day",
    partitioned=True,
)


def _get_first_message_per_slot(messages: DataFrame, memory: int) -> DataFrame:
    """Return the first message per record and ``memory``-second arrival slot; the rest are always duplicates."""
    first_arrival = F.min(struct("arrived_at", "msg_id"))
    return (
        messages.groupBy(
            *schemas.RECORD_FIELDS, clock.slot(clock.arrival_second(), memory)
        )
        .agg(
            first_arrival.alias("first"),
            F.max("arrived_at").alias("last_at"),
            count("*").alias("copies"),
        )
        .select(*schemas.RECORD_FIELDS, "first.*", "last_at", "copies")
        .withColumn("arrival_day", clock.to_local_date(clock.arrival_second()))
    )


def _flag_passing_messages(
    candidates: DataFrame, passed: DataFrame, dropped: DataFrame, memory: int
) -> DataFrame:
    """Union new and stored rows and flag non-duplicates in ``pass``. ``had_passed`` is null for new rows."""
    passed = passed.withColumns(
        {"last_at": col("arrived_at"), "copies": lit(1), "had_passed": lit(True)}
    )
    history = passed.unionByName(dropped.withColumn("had_passed", lit(False)))
    sort_keys = "arrived_at", "msg_id", desc_nulls_first("had_passed")
    preceding_rows = (
        Window.partitionBy(*schemas.RECORD_FIELDS)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_us = unix_micros("arrived_at") - unix_micros(
        F.max("last_at").over(preceding_rows)
    )
    combined = candidates.unionByName(history, allowMissingColumns=True)
    return combined.withColumn(
        "pass", coalesce(gap_us >= memory * clock.MICROS_PER_SECOND, lit(True))
    )


def start_resend_filter(
    spark: SparkSession, job: Job, memory: int = DEDUP_WINDOW_SECONDS
) -> StreamingQuery:
    """Write each message with no duplicate in the preceding ``memory`` seconds to ``PASSED_MESSAGES``.

    The two output tables are the job's only state. Each batch looks up history within ``memory`` seconds of its own
    arrivals, so the deduplication window is bounded but a batch can be arbitrarily late. Both tables are append-only
    while batches are in arrival order. An earlier copy processed out of order replaces the later one.
    """
    passed_table = PASSED_MESSAGES.under(spark, job.output)
    dropped_table = DROPPED_DUPLICATES.under(spark, job.output)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        prev_slot_start = clock.slot_start(clock.arrival_second(), memory) - memory
        day_filter = Stretches.of(
            messages, prev_slot_start, clock.arrival_second() + memory
        ).touch_day("arrival_day")
        # Duplicates share the same event time, so the scan of those days can be pruned to a few time ranges.
        history_filter = day_filter & time_pruning_predicate(messages, "time")
        dedup_keys = messages.select(*schemas.RECORD_FIELDS)
        history = passed_table.read(history_filter, dedup_keys), dropped_table.read(
            history_filter, dedup_keys
        )
        with cached(
            _flag_passing_messages(
                _get_first_message_per_slot(messages, memory), *history, memory
            )
        ) as flagged:
            is_new = col("had_passed").isNull()
            is_superseded = col("had_passed") & ~col("pass")
            duplicate_count = col("copies") - col("pass").cast("int")
            audit_rows = flagged.filter(is_new | is_superseded).withColumn(
                "copies", duplicate_count
            )
            dropped_table.append(audit_rows.filter(col("copies") > 0), batch_id)
            passed_table.upsert(
                flagged.filter(is_new & col("pass")),
                batch_id,
                instead_of=flagged.filter(is_superseded),
            )

    return start_feed_batches(spark, job, "resend_filter", write_batch)


def read_passed(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_resend_filter`."""
    return PASSED_MESSAGES.read(spark, output).drop("arrival_day")


def feed_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that the producer resends within a day under a new id, so consumers see each record once.

    One decoded row per retained message. Two messages are duplicates if their nine record fields are equal,
    regardless of JSON formatting. A resent record is retained only if no copy arrived in the preceding 24 hours.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_resend_filter(spark, job).awaitTermination()
    return read_passed(spark, job.output)
