"""Live views of the core results at a given time, and purging of expired rows.

The jobs only record each row's ``expires_at``, so backfills retain their history and late messages can still update
existing counts. Dashboards read these live views, and deployments that need no history run the purge periodically.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from gantryflow.functions import clock
from gantryflow.operators.ordering import explode_range
from gantryflow.plans.feed.metrics import FLOW_WINDOWS
from gantryflow.sources.dataset import read_table
from gantryflow.storage.files import Location
from gantryflow.storage.tables import Layout, superseded_folders
from gantryflow.streaming.daily.checkpoint_flow import DAY_FLOW, start_day_flow
from gantryflow.streaming.daily.road_vehicles import (
    DAY_VEHICLES,
    purge_day_vehicles,
    start_day_vehicles,
)
from gantryflow.streaming.runner import Job, await_all
from gantryflow.streaming.windows import road_speed
from gantryflow.streaming.windows.window_flow import WINDOW_FLOW, start_window_flow

# Takes the session, a job's output directory, the current time and the job's time zone.
LiveView = Callable[[SparkSession, str, Column, str], DataFrame]
# Takes the session, a job's output directory and the current time.
Purge = Callable[[SparkSession, str, Column], None]


def window_flow_until(
    spark: SparkSession, output: str, now: Column, zone: str
) -> DataFrame:
    """Return the windows that have ended by ``now``, zero-filled after the last stored window.

    ``feed_silent`` flags windows with no messages. The zero-filled rows are never persisted, so messages
    processed later correct them.
    """
    stored_windows = WINDOW_FLOW.read(spark, output)
    step = FLOW_WINDOWS.step
    end_s = col("window_end_s")
    now_s = unix_seconds(now)
    is_silent = (F.max("flux").over(Window.partitionBy(end_s)) == 0).alias(
        "feed_silent"
    )
    ended_windows = stored_windows.filter(end_s <= now_s).select(
        "window_end", "card", "flux", is_silent
    )

    # The last stored window has a row for every checkpoint seen so far.
    (last_end_s,) = stored_windows.agg(F.max(end_s)).first()
    missing_windows = explode_range(
        stored_windows.filter(end_s == last_end_s),
        clock.slot(end_s, step) + 1,
        clock.slot(now_s, step),
        "window",
    )
    return ended_windows.union(
        missing_windows.select(
            clock.format_minute(col("window") * step, zone), "card", lit(0), lit(True)
        )
    )


def _make_live_view(layout: Layout, *columns: str) -> LiveView:
    return (
        lambda spark, output, now, _: layout.under(spark, output)
        .read(~clock.is_expired(now))
        .select(*columns)
    )


def _make_purge(layout: Layout) -> Purge:
    return lambda spark, output, now: layout.under(spark, output).purge(
        clock.is_expired(now)
    )


LIVE_VIEWS: dict[str, LiveView] = {
    "checkpoint_day_flow_job": _make_live_view(DAY_FLOW, "*"),
    "road_day_vehicles_job": _make_live_view(DAY_VEHICLES, "*"),
    "road_window_speed_job": _make_live_view(
        road_speed.WINDOW_SPEED, *road_speed.RESULT_COLUMNS
    ),
    "checkpoint_window_flow_job": window_flow_until,
}

PURGES: dict[str, Purge] = {
    "checkpoint_day_flow_job": _make_purge(DAY_FLOW),
    "road_day_vehicles_job": purge_day_vehicles,
    "road_window_speed_job": _make_purge(road_speed.WINDOW_SPEED),
}

# Per job with expiring rows: start function, table layout, and expressions for period, place, count and average speed.
_EXPIRING_JOBS = {
    "checkpoint_day_flow_job": (
        start_day_flow,
        DAY_FLOW,
        ("day", "card", "flux", "NULL"),
    ),
    "road_day_vehicles_job": (
        start_day_vehicles,
        DAY_VEHICLES,
        ("day", "road_id", "flux", "NULL"),
    ),
    "road_window_speed_job": (
        road_speed.start_window_speed,
        road_speed.WINDOW_SPEED,
        ("window_end", "road_id", "sum_car", "avg_speed"),
    ),
}


def _resolve_reference_time(
    spark: SparkSession, data_dir: str, now_s: int | None, offset_s: int = 0
) -> Column:
    """Return ``now_s`` as a timestamp, defaulting to ``offset_s`` after the feed's last message, valid or not."""
    if now_s is not None:
        return timestamp_seconds(lit(int(now_s)))
    (last_us,) = (
        read_table(spark, data_dir, "passage_feed")
        .agg(unix_micros(F.max("arrived_at")))
        .first()
    )
    return timestamp_micros(lit((last_us or 0) + offset_s * clock.MICROS_PER_SECOND))


def result_expiry_job(
    spark: SparkSession, data_dir: str, now_s: int | None = None
) -> DataFrame:
    """Run both daily count jobs and the road speed job, purge expired rows, and return the remaining ones.

    The cutoff is ``now_s`` (epoch seconds), defaulting to the feed's last arrival. One row per ``job_name``,
    ``period`` (a day or window end) and ``place_id`` (a checkpoint or road) whose ``expires_at`` is after the cutoff.
    A late message extends an old day's TTL, and a road's plates are purged with its count. Only speed rows have an
    ``avg_speed``.
    """
    now = _resolve_reference_time(spark, data_dir, now_s)
    jobs = {name: Job.over(spark, data_dir, "passage_feed") for name in _EXPIRING_JOBS}
    await_all(
        start(spark, jobs[name]) for name, (start, _, _) in _EXPIRING_JOBS.items()
    )

    for name, job in jobs.items():
        PURGES[name](spark, job.output, now)
        # This run created these tables and is their only reader, so superseded data can be deleted immediately.
        output = Location(spark, job.output)
        for table_name in output.names():
            for superseded_dir in superseded_folders(output / table_name):
                Location(spark, superseded_dir).discard()

    unexpired_results = (
        layout.read(spark, jobs[name].output).select(
            lit(name), *map(expr, columns), "expires_at"
        )
        for name, (_, layout, columns) in _EXPIRING_JOBS.items()
    )
    return reduce(DataFrame.union, unexpired_results).toDF(
        "job_name", "period", "place_id", "flux", "avg_speed", "expires_at"
    )


def live_flow_by_clock(
    spark: SparkSession, data_dir: str, now_s: int | None = None
) -> DataFrame:
    """Return the live view of checkpoint flow, zero-filled up to the current time while the whole feed is idle.

    The current time is ``now_s`` (epoch seconds), defaulting to an hour after the feed's last arrival. One row per
    ``card`` and ``window_end``, from the checkpoint's first window to the last that has ended. ``feed_silent`` flags
    windows in which no checkpoint had a valid message, distinguishing a feed outage from a road with no traffic.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_window_flow(spark, job).awaitTermination()
    return window_flow_until(
        spark,
        job.output,
        _resolve_reference_time(spark, data_dir, now_s, clock.HOUR),
        job.time_zone,
    )
