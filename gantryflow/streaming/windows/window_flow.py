"""Passage counts per checkpoint over sliding windows.

Each micro-batch is aggregated by window independently, and its counts are added to the stored totals.
The output table is therefore the only state: open windows survive a restart, late rows update their
windows regardless of age, and each batch reads back only the time ranges it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.operators.ordering import top_per_key
from gantryflow.operators.sliding import SlidingWindow, window_end
from gantryflow.plans.feed.metrics import (
    FLOW_WINDOWS,
    reported_window_bounds,
    window_flow,
)
from gantryflow.storage.tables import Layout
from gantryflow.streaming.progress import get_uncovered_ranges
from gantryflow.streaming.runner import Job, start_foreach_batch, start_feed_batches

LEADERBOARD_SIZE = 10

_KEY = ("window_end_s", "card")
WINDOW_FLOW = Layout(
    "window_flow",
    "window_end_s bigint, window_end string, card bigint, flux bigint",
    key=_KEY,
    time="window_end_s",
)
WINDOW_COUNTS = Layout(
    "window_counts",
    "window_end_s bigint, card bigint, flux bigint",
    key=_KEY,
    time="window_end_s",
)
LEADERBOARD = Layout(
    "busiest_checkpoints",
    "window_end_s bigint, rank_no int, card bigint, flux bigint",
    key=("window_end_s", "rank_no"),
    time="window_end_s",
)
# The range of windows already written for each checkpoint.
COVERED_WINDOWS = Layout(
    "covered_windows", "card bigint, first_s bigint, last_s bigint", key=("card",)
)


def start_window_flow(
    spark: SparkSession, job: Job, windows: SlidingWindow = FLOW_WINDOWS
) -> StreamingQuery:
    """Count feed messages per checkpoint and arrival-time window, writing to ``WINDOW_FLOW``.

    Once seen, a checkpoint gets a row in every window, zero-filled if it sent no messages, so that
    consumers can distinguish an offline camera from a missing result. Rows do not expire.
    """
    flow_table = WINDOW_FLOW.under(spark, job.output)
    coverage_table = COVERED_WINDOWS.under(spark, job.output)
    label_columns = {"window_end": clock.format_minute("window_end_s", job.time_zone)}

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        previous_bounds = coverage_table.read()
        target_bounds = reported_window_bounds(messages, windows, previous_bounds)
        uncovered_ranges = get_uncovered_ranges(
            target_bounds, previous_bounds, "card", windows.step
        )
        counts = window_flow(
            messages, clock.arrival_second(), windows, zeros_in=uncovered_ranges
        )
        flow_table.accumulate(
            counts.withColumns(label_columns),
            {**label_columns, "flux": F.sum("flux")},
            batch_id,
        )
        coverage_table.upsert(target_bounds, batch_id)

    return start_feed_batches(
        spark, job, "window_flow", write_batch, ["card", "arrived_at"]
    )


def start_event_window_flow(
    spark: SparkSession, job: Job, windows: SlidingWindow = FLOW_WINDOWS
) -> StreamingQuery:
    """Count streamed passages per checkpoint and event-time window, writing to ``WINDOW_COUNTS``."""
    counts_table = WINDOW_COUNTS.under(spark, job.output)

    def write_batch(passages: DataFrame, batch_id: int) -> None:
        counts_table.accumulate(
            window_flow(passages, col("time_s"), windows),
            {"flux": F.sum("flux")},
            batch_id,
        )

    passages = (
        job.source.stream(spark)
        .filter(usable.all_not_null("card") & usable.time())
        .select("card", "time_s")
    )
    return start_foreach_batch(
        passages, job, "event_window_flow", write_batch, reused=False
    )


def start_busiest_board(
    spark: SparkSession,
    job: Job,
    windows: SlidingWindow = FLOW_WINDOWS,
    size: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Rank the top checkpoints by message count in each arrival-time window, writing to ``LEADERBOARD``."""
    counts_table = WINDOW_COUNTS.under(spark, job.output)
    leaderboard_table = LEADERBOARD.under(spark, job.output)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        counts_table.accumulate(
            window_flow(messages, clock.arrival_second(), windows),
            {"flux": F.sum("flux")},
            batch_id,
        )
        updated_windows = counts_table.groups_touched_by(batch_id, ["window_end_s"])
        leaderboard_table.upsert(
            top_per_key(
                updated_windows, ["window_end_s"], [desc("flux"), col("card")], size
            ),
            batch_id,
        )

    return start_feed_batches(
        spark, job, "busiest_board", write_batch, ["card", "arrived_at"]
    )


def read_window_flow(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_window_flow`."""
    return WINDOW_FLOW.read(spark, output).drop("window_end_s")


def read_event_window_flow(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_event_window_flow`."""
    return WINDOW_COUNTS.read(spark, output).select(window_end(), "card", "flux")


def read_busiest_board(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_busiest_board`."""
    return LEADERBOARD.read(spark, output).select(
        window_end(), "rank_no", "card", "flux"
    )


def checkpoint_window_flow_job(
    spark: SparkSession, data_dir: str, time_zone: str = clock.UTC
) -> DataFrame:
    """Store five-minute passage counts per checkpoint every minute, zero-filling inactive checkpoints.

    Streams the stored feed through :func:`start_window_flow`. Returns one row per arrival-time ``window_end``
    (formatted as ``yyyy-MM-dd:HH:mm``) and ``card``, from the checkpoint's first window to the last window
    of the feed.
    """
    job = Job.over(spark, data_dir, "passage_feed", time_zone)
    start_window_flow(spark, job).awaitTermination()
    return read_window_flow(spark, job.output)


def checkpoint_event_window_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count five-minute checkpoint flow by event time, so that late uploads fall in the correct windows.

    Returns one row per ``window_end`` (every whole minute) and ``card`` with stored passages in the preceding
    five minutes. Empty windows are not zero-filled.
    """
    job = Job.over(spark, data_dir, "passages")
    start_event_window_flow(spark, job).awaitTermination()
    return read_event_window_flow(spark, job.output)


def busiest_checkpoints_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten checkpoints by five-minute passage count every minute, for a live leaderboard.

    Returns up to ten rows per arrival-time ``window_end``. ``rank_no`` is ordered by ``flux`` descending,
    with ties broken by ``card`` ascending.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_busiest_board(spark, job).awaitTermination()
    return read_busiest_board(spark, job.output)
