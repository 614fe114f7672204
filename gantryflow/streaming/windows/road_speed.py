"""Computes each road's mean speed over a sliding window to detect emerging congestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock
from gantryflow.operators.sliding import SlidingWindow
from gantryflow.plans.feed.metrics import (
    SPEED_SUM_COLUMNS,
    SPEED_WINDOWS,
    mean_speed,
    window_speed_sums,
)
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_feed_batches

WINDOW_SPEED = Layout(
    "window_speed",
    "window_end_s bigint, window_end string, road_id bigint, avg_speed double, sum_car bigint, "
    "sum_speed double, sum_huge double, expires_at timestamp",
    key=("window_end_s", "road_id"),
    time="window_end_s",
)
RESULT_COLUMNS = ("window_end", "road_id", "avg_speed", "sum_car")


def start_window_speed(
    spark: SparkSession, job: Job, windows: SlidingWindow = SPEED_WINDOWS
) -> StreamingQuery:
    """Maintain the message count and mean speed per road and arrival-time window in ``WINDOW_SPEED``.

    All readings are included, even outliers. A row expires 24 hours after its window ends. The sum of speeds is
    stored alongside the mean so that later batches can update an open window incrementally.
    """
    table = WINDOW_SPEED.under(spark, job.output)
    window_exprs = {
        "window_end": clock.format_second("window_end_s", job.time_zone),
        "expires_at": clock.expiration_time(timestamp_seconds("window_end_s")),
    }
    agg_exprs = {name: F.sum(name) for name in SPEED_SUM_COLUMNS} | {
        "avg_speed": mean_speed(F.sum)
    }

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        partials = window_speed_sums(messages, clock.arrival_second(), windows)
        table.accumulate(
            partials.withColumns({**window_exprs, "avg_speed": mean_speed()}),
            {**window_exprs, **agg_exprs},
            batch_id,
        )

    return start_feed_batches(
        spark, job, "window_speed", write_batch, ["road_id", "speed", "arrived_at"]
    )


def read_window_speed(spark: SparkSession, output: str) -> DataFrame:
    """Read the windowed speeds written by :func:`start_window_speed`, including expired rows."""
    return WINDOW_SPEED.read(spark, output).select(*RESULT_COLUMNS)


def road_window_speed_job(
    spark: SparkSession, data_dir: str, time_zone: str = clock.UTC
) -> DataFrame:
    """Compute mean speed per road over a ten-minute window sliding every ten seconds, to detect emerging congestion.

    Streams the stored feed through :func:`start_window_speed`. Returns one row per arrival-time ``window_end``,
    formatted as ``yyyy-MM-dd:HH:mm:ss``, and road with traffic. ``sum_car`` counts messages, and ``avg_speed``
    averages their unfiltered speeds, including impossible values.
    """
    job = Job.over(spark, data_dir, "passage_feed", time_zone)
    start_window_speed(spark, job).awaitTermination()
    return read_window_speed(spark, job.output)
