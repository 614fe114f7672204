"""Daily counts that are finalized after a grace period, with late passages routed to a side table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.sources import schemas
from gantryflow.storage.tables import Layout
from gantryflow.streaming.progress import ARRIVALS, update_arrival_range
from gantryflow.streaming.runner import Job, start_foreach_batch

CLOSING_FLOW = Layout(
    "closing_flow",
    "day date, card bigint, flux bigint, too_late bigint, closed boolean",
    key=("day", "card"),
    time="day",
)
LATE_PASSAGES = Layout("late_passages", f"{schemas.PASSAGES}, day date", time="day")


def _closing_second(grace: int, time_zone: str) -> Column:
    """Return the cutoff for ``day`` in epoch seconds: ``grace`` seconds after the local day ends."""
    midnight = timestamp_seconds(clock.day_start("day") + clock.DAY)
    return unix_seconds(to_utc_timestamp(midnight, time_zone)) + grace


def start_closing_flow(
    spark: SparkSession, job: Job, grace: int = clock.DAY
) -> StreamingQuery:
    """Count streamed passages per checkpoint and event day until the day's cutoff, writing to ``CLOSING_FLOW``.

    Lateness depends on a passage's own arrival time, not on processing order. Late passages are written to
    ``LATE_PASSAGES``. A day is marked ``closed`` once any record arrives at or after its cutoff.
    """
    counts, late, arrivals = (
        layout.under(spark, job.output)
        for layout in (CLOSING_FLOW, LATE_PASSAGES, ARRIVALS)
    )
    cutoff_s = _closing_second(grace, job.time_zone)
    is_late = clock.arrival_second() >= cutoff_s
    agg_exprs = {
        "flux": F.sum("flux"),
        "too_late": F.sum("too_late"),
        "closed": F.max("closed"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_range = update_arrival_range(arrivals, batch_df, batch_id)
        if arrival_range is None:
            return
        late.append(batch_df.filter(is_late).select("late_passage.*"), batch_id)
        is_closed = cutoff_s <= arrival_range.last_us // clock.MICROS_PER_SECOND
        # Earlier days were already closed by previous batches, regardless of time zone.
        first_open_day = clock.to_local_date(
            lit(
                (arrival_range.before_us or 0) // clock.MICROS_PER_SECOND
                - grace
                - 2 * clock.DAY
            )
        )
        to_close = (
            counts.read(col("day") >= first_open_day)
            .filter(is_closed & ~col("closed"))
            .select("day", "card")
        )
        partials = (
            batch_df.filter(usable.all_not_null("day"))
            .unionByName(to_close, allowMissingColumns=True)
            .groupBy("day", "card")
            .agg(count_if(~is_late).alias("flux"), count_if(is_late).alias("too_late"))
            .withColumn("closed", is_closed)
        )
        counts.accumulate(partials, agg_exprs, batch_id)

    # Invalid passages get a null day and are not counted, but still advance the arrival-time watermark.
    day = when(
        usable.all_not_null("card") & usable.time(),
        clock.to_local_date("time_s", job.time_zone),
    )
    passages = job.source.stream(spark).withColumn("day", day)
    projected_df = passages.select(
        "day", "card", "arrived_at", when(is_late, struct("*")).alias("late_passage")
    )
    return start_foreach_batch(projected_df, job, "closing_flow", write_batch)


def day_flow_with_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily checkpoint counts after a one-day grace period so they can be published.

    Returns one row per ``day`` and ``card`` in the stored passages. ``flux`` counts passages that arrived before the
    cutoff, and ``too_late`` counts the rest, which go to a side table. ``closed`` indicates whether ``flux`` is final.
    """
    job = Job.over(spark, data_dir, "passages")
    start_closing_flow(spark, job).awaitTermination()
    return CLOSING_FLOW.read(spark, job.output)
