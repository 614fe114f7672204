"""Report catalog. Each report is a function that runs a job on a data directory and returns its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gantryflow import deployment
from gantryflow.plans.checkpoints import (
    load,
    locations,
    position_estimates,
    sites,
    versioning,
)
from gantryflow.plans.exports import key_values, pseudonyms
from gantryflow.plans.feed import (
    archive_merge,
    decode,
    field_profile,
    replay,
    retention,
)
from gantryflow.plans.models import (
    forecasts,
    next_checkpoint,
    trip_duration,
    usage_clusters,
)
from gantryflow.plans.movement import gap_filling, network, routes, stays
from gantryflow.plans.quality import (
    assignments,
    devices,
    duplicates,
    misreads,
    read_rates,
)
from gantryflow.plans.traffic import maps, speeds, vehicle_estimates, volumes
from gantryflow.plans.watch import companions, convoys, history, membership, speeding
from gantryflow.streaming import expiry
from gantryflow.streaming.daily import (
    checkpoint_flow,
    expiring_counters,
    key_sync,
    late_cutoff,
    local_flow,
    restart_drill,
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

Report = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Report, ...]] = {
    "Core jobs": (
        checkpoint_flow.checkpoint_day_flow_job,
        road_vehicles.road_day_vehicles_job,
        window_flow.checkpoint_window_flow_job,
        road_speed.road_window_speed_job,
        watchlist_monitor.watchlist_monitor_job,
        passage_index.passage_index_job,
        load.checkpoint_load_job,
        replay.feed_replay_job,
        deployment.all_jobs_from_config,
        restart_drill.day_counts_after_restart,
    ),
    "The feed": (
        decode.feed_decode,
        intake.feed_quarantine,
        intake.feed_archive_by_day,
        archive_merge.archive_merge_feed,
        resend_filter.feed_resend_filter,
        passage_index.quarantine_retry_after_load,
        field_profile.feed_field_profile,
        throughput.feed_throughput_by_minute,
    ),
    "The checkpoint table": (
        load.checkpoint_line_audit,
        locations.unlocated_checkpoints,
        position_estimates.checkpoint_position_estimates,
        versioning.checkpoint_version_history,
        versioning.enrich_as_of_arrival,
        sites.checkpoint_site_clusters,
    ),
    "Traffic volumes": (
        checkpoint_flow.day_flow_incremental_merge,
        late_cutoff.day_flow_with_late_cutoff,
        expiring_counters.expiring_day_counters,
        local_flow.local_day_flow,
        window_flow.checkpoint_event_window_flow,
        window_flow.busiest_checkpoints_per_window,
        volumes.region_flow_rollup,
        volumes.checkpoint_peak_hours,
        volumes.checkpoint_flow_anomalies,
        maps.geo_grid_heatmap,
    ),
    "Distinct vehicles": (
        road_vehicles.road_day_vehicle_sets,
        volumes.road_rolling_week_vehicles,
        road_vehicles.road_day_vehicles_approx,
        county_vehicles.county_window_vehicles_approx,
        vehicle_estimates.vehicle_sketch_rollup,
        vehicle_estimates.road_vehicle_overlap_approx,
        vehicle_estimates.most_seen_plates_approx,
    ),
    "Speeds and congestion": (
        speeds.road_event_window_speed,
        speeds.road_speed_profile,
        speeds.checkpoint_speed_quantiles_approx,
        congestion.road_congestion_episodes,
        incidents.road_incident_detection,
    ),
    "Watched plates": (
        alerts.watchlist_alert_throttle,
        history.watchlist_history_lists,
        history.watchlist_history_pages,
        history.watchlist_day_tracks,
        history.watchlist_near_matches,
        membership.watchlist_periods,
        companions.watchlist_companions,
    ),
    "Inquiries": (
        last_seen.vehicle_last_seen,
        stays.vehicle_stay_places,
        maps.geo_radius_search,
        cloned_plates.cloned_plate_alerts,
        speeding.speeder_ranking,
        speeding.section_speed_violations,
        convoys.convoy_pairs,
        convoys.convoy_groups,
    ),
    "Trips and the road network": (
        trips.vehicle_trips,
        gap_filling.trip_gap_filling,
        routes.origin_destination_matrix,
        routes.frequent_routes,
        network.link_travel_times,
        network.fastest_travel_times,
        network.checkpoint_importance,
        network.traffic_zones,
    ),
    "Models": (
        forecasts.checkpoint_flow_forecast,
        forecasts.road_speed_forecast,
        next_checkpoint.next_checkpoint_prediction,
        trip_duration.trip_duration_model,
        usage_clusters.vehicle_usage_clusters,
    ),
    "Data quality": (
        devices.passage_quality_report,
        devices.arrival_delay_profile,
        devices.checkpoint_outages,
        devices.camera_speed_bias,
        read_rates.checkpoint_read_rates,
        assignments.checkpoint_assignment_conflicts,
        duplicates.double_read_cleanup,
        duplicates.document_id_collisions,
        misreads.plate_misread_candidates,
    ),
    "Expiry and retention": (
        expiry.live_flow_by_clock,
        expiry.result_expiry_job,
        key_sync.dashboard_key_sync_job,
        retention.passage_retention_job,
    ),
    "Exports": (
        key_values.result_key_export,
        key_values.window_key_export,
        key_values.plate_set_key_export,
        key_values.watch_history_key_export,
        pseudonyms.plate_pseudonym_export,
    ),
}
REPORTS: dict[str, Report] = {
    report.__name__: report for reports in TOPICS.values() for report in reports
}


def get_report_summary(report: Report) -> str:
    """Return the first line of a report's docstring."""
    return inspect.getdoc(report).partition("\n")[0]


def parameters(report: Report) -> dict[str, object]:
    """Return a report's optional parameters (those after the session and data directory) with their defaults."""
    return {
        name: param.default
        for name, param in list(inspect.signature(report).parameters.items())[2:]
    }
