"""Estimates distinct vehicle counts per county over a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, hll_union_agg, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, sketches, usable
from gantryflow.operators.sliding import SlidingWindow, window_end
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_foreach_batch

ACTIVITY_WINDOWS = SlidingWindow(length=clock.HOUR, step=5 * clock.MINUTE)

COUNTY_VEHICLES = Layout(
    "county_vehicles",
    "window_end_s bigint, county_code string, passages bigint, vehicles_estimate bigint, sketch binary",
    key=("window_end_s", "county_code"),
    time="window_end_s",
)


def start_county_vehicles(
    spark: SparkSession, job: Job, windows: SlidingWindow = ACTIVITY_WINDOWS
) -> StreamingQuery:
    """Maintain approximate distinct plate counts per county and arrival-time window in ``COUNTY_VEHICLES``.

    Each passage is added only to its pane's HyperLogLog sketch. Pane sketches are merged per window and then
    into the stored sketches, so each window's state is a single fixed-size sketch.
    """
    table = COUNTY_VEHICLES.under(spark, job.output)
    merged_sketch = hll_union_agg("sketch")
    agg_exprs = {
        "passages": F.sum("passages"),
        "vehicles_estimate": sketches.estimate_distinct_count(merged_sketch),
        "sketch": merged_sketch,
    }

    def write_batch(passages: DataFrame, batch_id: int) -> None:
        pane = col("pane_s")
        window_ends = explode(
            sequence(pane + windows.step, pane + windows.length, lit(windows.step))
        )
        partials = (
            passages.groupBy("county_code", "pane_s")
            .agg(count("*").alias("passages"), sketches.plate_sketch().alias("sketch"))
            .withColumn("window_end_s", window_ends)
            .groupBy(*COUNTY_VEHICLES.key)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        table.accumulate(partials, agg_exprs, batch_id)

    pane_start = clock.slot_start(clock.arrival_second(), windows.step).alias("pane_s")
    passages = job.source.stream(spark).filter(
        usable.all_not_null("car") & (col("county_code") != "")
    )
    return start_foreach_batch(
        passages.select("county_code", "car", pane_start),
        job,
        "county_vehicles",
        write_batch,
        reused=False,
    )


def read_county_vehicles(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written by :func:`start_county_vehicles`."""
    return COUNTY_VEHICLES.read(spark, output).select(
        window_end(), "county_code", "passages", "vehicles_estimate"
    )


def county_window_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active vehicles per county over a one-hour window that slides every five minutes.

    Returns one row per arrival-time ``window_end`` and ``county_code`` with traffic. ``passages`` is exact, and
    ``vehicles_estimate`` has a standard error of about 1.2%.
    """
    job = Job.over(spark, data_dir, "passages")
    start_county_vehicles(spark, job).awaitTermination()
    return read_county_vehicles(spark, job.output)
