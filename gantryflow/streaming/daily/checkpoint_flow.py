"""Running counts of passages per checkpoint and event day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.plans.feed.metrics import day_flow
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_feed_batches

_KEY = ("day", "card")
DAY_FLOW = Layout(
    "day_flow",
    "day string, card bigint, flux bigint, expires_at timestamp",
    key=_KEY,
    time="day",
)
TOTAL_FLOW = Layout(
    "total_flow",
    "day date, card bigint, flux_before bigint, flux_added bigint, flux_after bigint",
    key=_KEY,
    time="day",
)


def start_day_flow(spark: SparkSession, job: Job) -> StreamingQuery:
    """Count feed messages per checkpoint and event day, writing to ``DAY_FLOW``.

    Each batch increments the stored counts and refreshes their TTL. The table is the only state, so arbitrarily
    late messages count toward their event day, and past days add no overhead until such a message arrives.
    """
    table = DAY_FLOW.under(spark, job.output)
    agg_exprs = {"flux": F.sum("flux"), "expires_at": F.max("expires_at")}

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        table.accumulate(day_flow(messages, job.time_zone), agg_exprs, batch_id)

    return start_feed_batches(
        spark, job, "day_flow", write_batch, ["card", "time", "arrived_at"]
    )


def start_backfilled_flow(
    spark: SparkSession, job: Job, passages: DataFrame
) -> StreamingQuery:
    """Backfill ``TOTAL_FLOW`` from stored passages on the first run, then update it incrementally from the feed."""
    table = TOTAL_FLOW.under(spark, job.output)
    count_cols = ("flux_before", "flux_added")

    def count_daily(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
        day = clock.to_local_date(time_col, job.time_zone).alias("day")
        totals = df.groupBy(day, "card").agg(count("*").alias("flux_after"))
        return totals.withColumns(
            {
                name: col("flux_after") if name == count_col else lit(0)
                for name in count_cols
            }
        )

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        agg_exprs = {name: F.sum(name) for name in (*count_cols, "flux_after")}
        table.accumulate(
            count_daily(messages, "time", "flux_added"), agg_exprs, batch_id
        )

    if table.is_new():
        table.upsert(
            count_daily(
                passages.filter(usable.all_not_null("card") & usable.time()),
                "time_s",
                "flux_before",
            )
        )
    return start_feed_batches(
        spark, job, "backfilled_flow", write_batch, ["card", "time"]
    )


def checkpoint_day_flow_job(
    spark: SparkSession, data_dir: str, time_zone: str = clock.UTC
) -> DataFrame:
    """Maintain a running passage count per checkpoint and day, the core metric of the daily traffic dashboard.

    Streams the stored feed through :func:`start_day_flow`. Returns one row per ``day`` (camera event time) and
    ``card``. ``flux`` counts valid messages, including duplicates and messages without a plate. ``expires_at`` is
    24 hours after the last arrival; expired rows are still returned.
    """
    job = Job.over(spark, data_dir, "passage_feed", time_zone)
    start_day_flow(spark, job).awaitTermination()
    return DAY_FLOW.read(spark, job.output)


def day_flow_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily checkpoint counts from stored passages, then update them incrementally from the live feed.

    Returns one row per ``day`` and ``card``: ``flux_before`` from the stored passages, ``flux_added`` from the feed,
    and their sum ``flux_after``. Nothing is deduplicated, and late messages increment the counts of past days.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_backfilled_flow(spark, job, read_passages(spark, data_dir)).awaitTermination()
    return TOTAL_FLOW.read(spark, job.output)
