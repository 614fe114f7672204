"""Registry of streaming jobs by name, grouped by input, with their start functions and result readers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gantryflow.plans.feed.decode import QUARANTINE
from gantryflow.streaming.daily import (
    checkpoint_flow,
    expiring_counters,
    key_sync,
    late_cutoff,
    local_flow,
    road_vehicles,
)
from gantryflow.streaming.feed import intake, passage_index, resend_filter, throughput
from gantryflow.streaming.vehicles import (
    alerts,
    cloned_plates,
    last_seen,
    trips,
    watchlist_monitor,
)
from gantryflow.streaming.windows import (
    congestion,
    county_vehicles,
    incidents,
    road_speed,
    window_flow,
)


class StreamingJob(NamedTuple):
    """The entry points and options a deployment uses to run a streaming job.

    Attributes:
        start: starts the query, given the session, a :class:`~gantryflow.streaming.runner.Job` and the options.
        read: returns the current result, given the session and the job's output directory.
        options: names of the additional ``start`` arguments supplied by the deployment's settings.
    """

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    options: tuple[str, ...] = ()


FEED_JOBS = {
    "checkpoint_day_flow_job": StreamingJob(
        checkpoint_flow.start_day_flow, checkpoint_flow.DAY_FLOW.read
    ),
    "road_day_vehicles_job": StreamingJob(
        road_vehicles.start_day_vehicles, road_vehicles.DAY_VEHICLES.read
    ),
    "checkpoint_window_flow_job": StreamingJob(
        window_flow.start_window_flow, window_flow.read_window_flow
    ),
    "road_window_speed_job": StreamingJob(
        road_speed.start_window_speed, road_speed.read_window_speed
    ),
    "watchlist_monitor_job": StreamingJob(
        watchlist_monitor.start_watchlist_monitor,
        watchlist_monitor.read_watch_history,
        ("watchlist", "changes"),
    ),
    "passage_index_job": StreamingJob(
        passage_index.start_passage_index,
        passage_index.read_documents,
        ("checkpoint_table", "strict", "preview_rows"),
    ),
    "feed_quarantine": StreamingJob(intake.start_quarantine, QUARANTINE.read),
    "feed_archive_by_day": StreamingJob(intake.start_archive, intake.read_archive_days),
    "feed_resend_filter": StreamingJob(
        resend_filter.start_resend_filter, resend_filter.read_passed
    ),
    "feed_throughput_by_minute": StreamingJob(
        throughput.start_throughput, throughput.read_throughput
    ),
    "busiest_checkpoints_per_window": StreamingJob(
        window_flow.start_busiest_board, window_flow.read_busiest_board
    ),
    "road_day_vehicles_approx": StreamingJob(
        road_vehicles.start_vehicle_estimates, road_vehicles.read_vehicle_estimates
    ),
    "day_flow_incremental_merge": StreamingJob(
        checkpoint_flow.start_backfilled_flow,
        checkpoint_flow.TOTAL_FLOW.read,
        ("passages",),
    ),
    "road_incident_detection": StreamingJob(
        incidents.start_incident_watch, incidents.read_verdicts, ("passages",)
    ),
    "dashboard_key_sync_job": StreamingJob(
        key_sync.start_key_sync, key_sync.read_key_changes, ("separator",)
    ),
}

PASSAGE_JOBS = {
    "road_day_vehicle_sets": StreamingJob(
        road_vehicles.start_vehicle_sets, road_vehicles.VEHICLE_SETS.read
    ),
    "local_day_flow": StreamingJob(
        local_flow.start_local_flow, local_flow.LOCAL_FLOW.read
    ),
    "day_flow_with_late_cutoff": StreamingJob(
        late_cutoff.start_closing_flow, late_cutoff.CLOSING_FLOW.read
    ),
    "expiring_day_counters": StreamingJob(
        expiring_counters.start_expiring_counters, expiring_counters.LIVE_COUNTERS.read
    ),
    "checkpoint_event_window_flow": StreamingJob(
        window_flow.start_event_window_flow, window_flow.read_event_window_flow
    ),
    "county_window_vehicles_approx": StreamingJob(
        county_vehicles.start_county_vehicles, county_vehicles.read_county_vehicles
    ),
    "road_congestion_episodes": StreamingJob(
        congestion.start_congestion, congestion.read_congestion
    ),
    "vehicle_trips": StreamingJob(trips.start_trips, trips.read_trips),
    "vehicle_last_seen": StreamingJob(
        last_seen.start_last_seen, last_seen.read_last_seen, ("checkpoint_table",)
    ),
    "cloned_plate_alerts": StreamingJob(
        cloned_plates.start_clone_alerts,
        cloned_plates.CLONE_ALERTS.read,
        ("checkpoint_table",),
    ),
    "watchlist_alert_throttle": StreamingJob(
        alerts.start_watch_alerts, alerts.read_watch_alerts, ("watchlist",)
    ),
}

STREAMING_JOBS = FEED_JOBS | PASSAGE_JOBS
