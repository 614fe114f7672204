"""Replay stored feed lines from a resume offset, so that consumers can catch up after downtime.

Each topic partition is an independent sequence. Lines are written to ``<output>/lines``, which a
:class:`~gantryflow.sources.streams.ParquetSource` can stream while the replay is running. Each file holds one range
of topic partitions and offsets, and a stream reads the files in the order of those ranges.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    least,
    lit,
    shiftright,
)

from gantryflow.operators.ordering import with_row_number_per_key
from gantryflow.sources import schemas
from gantryflow.sources.dataset import read_table
from gantryflow.storage.tables import Layout, Table
from gantryflow.storage.workspace import new_folder, stage_as_parquet

# Offset of the last line sent before the replay job was introduced.
RESUME_AFTER = 27133

TOPIC_PARTITION_KEY = ["topic", "partition_no"]
LINES = Layout("lines", f"{schemas.FEED}, send_no bigint", followed=True)
POSITIONS = Layout(
    "positions",
    "topic string, partition_no int, offset_no bigint, send_no bigint",
    key=tuple(TOPIC_PARTITION_KEY),
)

# One task assigns row numbers to each bucket of 2 ** 16 consecutive offsets.
_BUCKET_BITS = 16
# Maximum number of committed offsets pushed down to the scan, largest topic partitions first. A join applies them all.
_MAX_PUSHDOWN_POSITIONS = 64
_MAX_OFFSET = 2**63 - 1


def replay(
    feed: DataFrame,
    output: str,
    resume_after: int = RESUME_AFTER,
    offsets_per_step: int | None = None,
    pause_seconds: float = 0.0,
    restamp: bool = False,
) -> None:
    """Publish every line after its topic partition's committed offset, or after ``resume_after`` if there is none.

    Args:
        feed: the stored lines. Payloads are passed through without validation.
        output: the directory for the lines and positions tables.
        resume_after: the offset to resume after in topic partitions with no committed offset.
        offsets_per_step: how many offsets each topic partition advances per batch; unlimited if None.
        pause_seconds: the delay between batches, to avoid overloading consumers.
        restamp: set ``arrived_at`` to the publish time, as a live topic would.
    """
    lines, positions = (
        layout.under(feed.sparkSession, output) for layout in (LINES, POSITIONS)
    )
    if restamp:
        feed = feed.withColumn("arrived_at", current_timestamp())
    _commit_positions(lines, positions)
    while not (
        pending := pending_lines(feed, positions.read(), resume_after)
    ).isEmpty():
        batch = (
            pending
            if offsets_per_step is None
            else _select_next_batch(pending, offsets_per_step)
        )
        lines.append(_order_for_sending(batch), lines.last_batch() + 1)
        _commit_positions(lines, positions)
        if offsets_per_step is None:
            break
        time.sleep(pause_seconds)


def pending_lines(
    feed: DataFrame, positions: DataFrame, resume_after: int
) -> DataFrame:
    """Return the lines after each topic partition's committed offset. ``_sent`` counts the lines it already published."""
    offset = col("offset_no")
    (min_offset,) = positions.agg(least(F.min(offset), lit(resume_after))).first()
    unsent = feed.filter(offset > min_offset)
    for position in positions.orderBy(desc("send_no")).take(_MAX_PUSHDOWN_POSITIONS):
        is_other_partition = (col("topic") != position.topic) | (
            col("partition_no") != position.partition_no
        )
        unsent = unsent.filter(is_other_partition | (offset > position.offset_no))
    committed = positions.select(
        *TOPIC_PARTITION_KEY, offset.alias("_position"), col("send_no").alias("_sent")
    )
    return unsent.join(committed, TOPIC_PARTITION_KEY, "left").filter(
        offset > coalesce("_position", lit(resume_after))
    )


def _select_next_batch(pending: DataFrame, offsets_per_step: int) -> DataFrame:
    start_offsets = stage_as_parquet(
        pending.groupBy(*TOPIC_PARTITION_KEY).agg(F.min("offset_no").alias("_head"))
    )
    (max_start_offset,) = start_offsets.agg(F.max("_head")).first()
    candidates = pending.filter(
        col("offset_no") <= min(max_start_offset + offsets_per_step, _MAX_OFFSET)
    )
    return candidates.join(start_offsets, TOPIC_PARTITION_KEY).filter(
        col("offset_no") - col("_head") < offsets_per_step
    )


def _order_for_sending(batch: DataFrame) -> DataFrame:
    bucket = shiftright("offset_no", _BUCKET_BITS)
    numbered = with_row_number_per_key(
        batch, TOPIC_PARTITION_KEY, bucket, [col("offset_no"), col("msg_id")], "send_no"
    )
    renumbered = numbered.withColumn(
        "send_no", col("send_no") + coalesce("_sent", lit(0))
    )
    return renumbered.orderBy(*TOPIC_PARTITION_KEY, "send_no")


def _commit_positions(lines: Table, positions: Table) -> None:
    """Commit the offsets of the last published batch. This also recovers from a failure between publish and commit."""
    batch_id = lines.last_batch()
    if batch_id > positions.last_batch():
        published = lines.written_by(batch_id).groupBy(*TOPIC_PARTITION_KEY)
        positions.upsert(
            published.agg(
                F.max("offset_no").alias("offset_no"), F.max("send_no").alias("send_no")
            ),
            batch_id,
        )


def feed_replay_job(
    spark: SparkSession, data_dir: str, resume_after: int = RESUME_AFTER
) -> DataFrame:
    """Replay the stored feed in order from a resume offset, so that consumers can catch up.

    Returns one row per published line: those with an offset above ``resume_after``. Payloads are not validated.
    ``send_no`` is the 1-based sequence number within each topic partition.
    """
    output = new_folder(spark, "replay")
    replay(read_table(spark, data_dir, "passage_feed"), output, resume_after)
    return LINES.read(spark, output).select(
        "msg_id", *TOPIC_PARTITION_KEY, "offset_no", "send_no", "payload"
    )
