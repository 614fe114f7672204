"""Detects road incidents by scoring live traffic windows against a baseline that accounts for rush hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_seconds, when
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.operators.ordering import explode_range
from gantryflow.plans.models.normal_traffic import (
    BASELINE_KEY,
    WINDOW_SECONDS,
    score_windows,
    fit_baseline,
    window_start,
)
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.tables import Layout
from gantryflow.streaming.progress import (
    ARRIVALS,
    ArrivalRange,
    get_uncovered_ranges,
    update_arrival_range,
)
from gantryflow.streaming.runner import Job, start_feed_batches

_KEY = ("road_id", "window_s")
TRAFFIC_BASELINE = Layout(
    "normal_traffic",
    "road_id bigint, weekend boolean, window_no bigint, usual_speed double, spread double, usual_passages double",
    key=tuple(BASELINE_KEY),
)
VERDICTS = Layout(
    "road_verdicts",
    "road_id bigint, window_s bigint, passages bigint, usual_passages double, avg_speed double, usual_speed double, "
    "speed_score double, flow_score double, incident string",
    key=_KEY,
    time="window_s",
)
_WINDOWS = Layout(
    "road_windows",
    "road_id bigint, window_s bigint, passages bigint, readings bigint, sum_speed double, elapsed boolean",
    key=_KEY,
    time="window_s",
)
_ELAPSED_WINDOWS = Layout(
    "elapsed_windows", "road_id bigint, first_s bigint, last_s bigint", key=("road_id",)
)


def _get_elapsed_window_ranges(
    baseline: DataFrame, arrival_range: ArrivalRange
) -> DataFrame:
    """Return, for each road in the baseline, the range of windows fully within the observed arrival range."""
    window_us = WINDOW_SECONDS * clock.MICROS_PER_SECOND
    first_index = -(-arrival_range.first_us // window_us)
    last_index = arrival_range.last_us // window_us - 1
    bounds = {
        name: lit(index * WINDOW_SECONDS).cast("long")
        for name, index in (("first_s", first_index), ("last_s", last_index))
    }
    return (
        baseline.select("road_id")
        .distinct()
        .withColumns(bounds)
        .filter(col("first_s") <= col("last_s"))
    )


def _aggregate_by_window(messages: DataFrame, elapsed_ranges: DataFrame) -> DataFrame:
    """Aggregate a batch by road and event-time window, including windows in ``elapsed_ranges`` with no traffic."""
    window_indices = explode_range(
        elapsed_ranges,
        clock.slot("first_s", WINDOW_SECONDS),
        clock.slot("last_s", WINDOW_SECONDS),
        "no",
    )
    elapsed_markers = window_indices.select(
        "road_id",
        (col("no") * WINDOW_SECONDS).alias("window_s"),
        lit(True).alias("tick"),
    )
    speed = when(usable.is_moving(), col("speed")).alias("speed")
    return (
        messages.select(
            "road_id", window_start("time"), speed, lit(False).alias("tick")
        )
        .unionByName(elapsed_markers, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(
            count_if(~col("tick")).alias("passages"),
            count("speed").alias("readings"),
            F.sum("speed").alias("sum_speed"),
            F.max("tick").alias("elapsed"),
        )
    )


def start_incident_watch(
    spark: SparkSession, job: Job, passages: DataFrame
) -> StreamingQuery:
    """Fit ``TRAFFIC_BASELINE`` from stored passages on the first run, then score the feed's ten-minute windows.

    ``VERDICTS`` holds every window with its scores. Late messages cause a window to be rescored, so a false
    blockage caused by a delayed upload is retracted.
    """
    baseline_table, verdicts_table, windows_table, elapsed_table, arrivals_table = (
        layout.under(spark, job.output)
        for layout in (TRAFFIC_BASELINE, VERDICTS, _WINDOWS, _ELAPSED_WINDOWS, ARRIVALS)
    )
    agg_exprs = {
        name: F.sum(name) for name in ("passages", "readings", "sum_speed")
    } | {"elapsed": F.max("elapsed")}

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        arrival_range = update_arrival_range(arrivals_table, messages, batch_id)
        if arrival_range is None:
            return
        elapsed_ranges = _get_elapsed_window_ranges(
            baseline_table.read(), arrival_range
        )
        newly_elapsed_ranges = get_uncovered_ranges(
            elapsed_ranges, elapsed_table.read(), "road_id", WINDOW_SECONDS
        )
        windows_table.accumulate(
            _aggregate_by_window(messages, newly_elapsed_ranges), agg_exprs, batch_id
        )
        verdicts_table.upsert(
            score_windows(windows_table.written_by(batch_id), baseline_table.read()),
            batch_id,
        )
        elapsed_table.upsert(elapsed_ranges, batch_id)

    if baseline_table.is_new():
        baseline_table.upsert(fit_baseline(passages))
    return start_feed_batches(
        spark,
        job,
        "incident_watch",
        write_batch,
        ["road_id", "time", "speed", "arrived_at"],
    )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read all windows scored by :func:`start_incident_watch`, with ``flagged`` marking the incidents."""
    scored_windows = VERDICTS.read(spark, output)
    start = timestamp_seconds("window_s").alias("window_start")
    flagged = usable.all_not_null("incident").alias("flagged")
    return scored_windows.select(
        "road_id",
        start,
        *(name for name in scored_windows.columns if name not in _KEY),
        flagged
    )


def road_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live traffic that suggests an accident or road closure rather than normal rush hour.

    Fits a baseline from the stored passages and scores the stored feed. Returns one row per road and ten-minute
    window, with observed and baseline flow and speed, and their differences in standard errors. ``incident`` is
    ``slowdown``, ``blockage`` or null.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_incident_watch(spark, job, read_passages(spark, data_dir)).awaitTermination()
    return read_verdicts(spark, job.output)
