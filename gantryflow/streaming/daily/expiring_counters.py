"""Daily counters that emulate a store with a 24-hour TTL and track the counts lost to expiration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.storage.tables import Layout
from gantryflow.streaming.progress import ARRIVALS, update_arrival_range
from gantryflow.streaming.runner import Job, start_foreach_batch

_KEY = ("day", "card")
LIVE_COUNTERS = Layout(
    "live_counters",
    "day date, card bigint, flux bigint, lost_flux bigint, expires_at timestamp",
    key=_KEY,
)
# A counter cannot expire between arrivals in the same TTL-sized slice, so only the first and last arrival times matter.
SLICES = Layout(
    "counter_slices",
    "day date, card bigint, slice bigint, flux bigint, first_at timestamp, last_at timestamp",
    key=(*_KEY, "slice"),
    time="day",
)


def _counters(slices: DataFrame) -> DataFrame:
    """Compute each counter's value since its last reset and the number of rows counted before that reset."""
    window = Window.partitionBy(*_KEY).orderBy("slice")
    is_reset = col("first_at") >= clock.expiration_time(lag("last_at").over(window))
    lost_count = when(is_reset, F.sum("flux").over(window) - col("flux")).otherwise(0)
    return (
        slices.withColumn("lost", lost_count)
        .groupBy(*_KEY)
        .agg(
            (F.sum("flux") - F.max("lost")).alias("flux"),
            F.max("lost").alias("lost_flux"),
            clock.expiration_time(F.max("last_at")).alias("expires_at"),
        )
    )


def start_expiring_counters(spark: SparkSession, job: Job) -> StreamingQuery:
    """Maintain counters for a passage stream in ``LIVE_COUNTERS`` and purge the expired ones.

    Each arrival increments its counter and refreshes the TTL. An arrival after expiration resets the counter.
    """
    counters, slices, arrivals = (
        layout.under(spark, job.output) for layout in (LIVE_COUNTERS, SLICES, ARRIVALS)
    )
    agg_exprs = {
        "flux": F.sum("flux"),
        "first_at": F.min("first_at"),
        "last_at": F.max("last_at"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_range = update_arrival_range(arrivals, batch_df, batch_id)
        if arrival_range is None:
            return
        day = clock.to_local_date("time_s", job.time_zone)
        slice_id = clock.slot(clock.arrival_second(), clock.RESULT_TTL)
        partials = (
            batch_df.filter(usable.all_not_null("card") & usable.time())
            .groupBy(day.alias("day"), "card", slice_id.alias("slice"))
            .agg(
                count("*").alias("flux"),
                F.min("arrived_at").alias("first_at"),
                F.max("arrived_at").alias("last_at"),
            )
        )
        slices.accumulate(partials, agg_exprs, batch_id)
        counters.upsert(_counters(slices.groups_touched_by(batch_id, _KEY)), batch_id)
        counters.purge(unix_micros("expires_at") <= arrival_range.last_us)

    passages = job.source.stream(spark).select("card", "time_s", "arrived_at")
    return start_foreach_batch(passages, job, "expiring_counters", write_batch)


def expiring_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counters a store with a 24-hour TTL would retain, and the counts lost to expiration.

    Returns one row per ``day`` and ``card`` whose counter is unexpired when the last stored passage arrives.
    ``flux`` is the current value, and ``lost_flux`` counts the passages from before the counter's last reset.
    """
    job = Job.over(spark, data_dir, "passages")
    start_expiring_counters(spark, job).awaitTermination()
    return LIVE_COUNTERS.read(spark, job.output)
