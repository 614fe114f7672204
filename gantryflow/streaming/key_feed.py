"""Incremental export that keeps a key-value store in sync with the running core jobs.

Each run appends the unexpired keys that changed since the previous run. The store's loader tails the four tables and
expires each key after its ``ttl_seconds``. After a crash some keys are exported twice, which is harmless.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from gantryflow.functions import clock
from gantryflow.plans.exports import key_values
from gantryflow.storage.tables import Layout
from gantryflow.streaming.daily.checkpoint_flow import DAY_FLOW
from gantryflow.streaming.daily.road_vehicles import DAY_VEHICLES, VEHICLE_SETS
from gantryflow.streaming.vehicles.watchlist_monitor import HISTORY
from gantryflow.streaming.windows.road_speed import WINDOW_SPEED
from gantryflow.streaming.windows.window_flow import WINDOW_FLOW

_EXPORTED_VERSIONS = Layout(
    "exported_versions", "source string, version bigint", key=("source",)
)

_SOURCES = {
    DAY_FLOW: "checkpoint_day_flow_job",
    VEHICLE_SETS: "road_day_vehicles_job",
    DAY_VEHICLES: "road_day_vehicles_job",
    WINDOW_FLOW: "checkpoint_window_flow_job",
    WINDOW_SPEED: "road_window_speed_job",
    HISTORY: "watchlist_monitor_job",
}


def export_changed_keys(
    spark: SparkSession,
    get_output_dir: Callable[[str], str],
    target_dir: str,
    now: Column,
    separator: str,
) -> None:
    """Append the changed keys to the tables in ``target_dir``. ``get_output_dir`` returns a job's output directory."""
    versions_table = _EXPORTED_VERSIONS.under(spark, target_dir)
    tables = {
        layout: layout.under(spark, get_output_dir(job_name))
        for layout, job_name in _SOURCES.items()
    }
    exported_versions = dict(versions_table.read().collect())
    versions = {layout.name: table.version() for layout, table in tables.items()}
    # Plates take their TTL from counts that are written after them, so don't advance their version mid-batch.
    if tables[VEHICLE_SETS].last_batch() > tables[DAY_VEHICLES].last_batch():
        del versions[VEHICLE_SETS.name]
    changes = {
        layout: table.changed_since(exported_versions.get(layout.name, -1))
        for layout, table in tables.items()
    }

    is_unexpired = ~clock.is_expired(now)
    checkpoint_counts, road_counts, speeds = (
        changes[layout].filter(is_unexpired)
        for layout in (DAY_FLOW, DAY_VEHICLES, WINDOW_SPEED)
    )
    # A new hit shifts every element of its plate's list, so re-export the whole list.
    watch_history = tables[HISTORY].read(matching=changes[HISTORY].select("car"))
    unexpired_counts = tables[DAY_VEHICLES].read(is_unexpired)
    exports = {
        key_values.DAY_KEYS: key_values.build_day_keys(
            checkpoint_counts, road_counts, now, separator
        ),
        key_values.WINDOW_KEYS: key_values.build_window_keys(
            changes[WINDOW_FLOW], speeds, now, separator
        ),
        key_values.SET_KEYS: key_values.build_plate_set_keys(
            changes[VEHICLE_SETS], unexpired_counts, now, separator
        ),
        key_values.LIST_KEYS: key_values.build_watch_history_keys(
            watch_history, separator
        ),
    }
    for layout, keys in exports.items():
        layout.under(spark, target_dir).append(keys)
    versions_table.upsert(
        spark.createDataFrame(
            pa.table({"source": list(versions), "version": list(versions.values())})
        )
    )
