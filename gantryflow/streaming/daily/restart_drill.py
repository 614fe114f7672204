"""Recovery drill showing that the daily counts stay correct after a crash between a batch's write and commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from gantryflow.functions import clock
from gantryflow.sources.dataset import read_table
from gantryflow.sources.streams import ParquetSource
from gantryflow.storage.files import Location
from gantryflow.storage.workspace import materialize, new_folder
from gantryflow.streaming.daily.checkpoint_flow import DAY_FLOW, start_day_flow
from gantryflow.streaming.daily.road_vehicles import DAY_VEHICLES, start_day_vehicles
from gantryflow.streaming.runner import Job, await_all

_METRICS = {
    "checkpoint_passages": (start_day_flow, DAY_FLOW),
    "road_vehicles": (start_day_vehicles, DAY_VEHICLES),
}


def run_restart_drill(feed: DataFrame) -> DataFrame:
    """Run both daily jobs on the first half of a feed's arrival time range, then restart them on the full feed.

    Simulates a crash between writing a batch and committing it, so the restarted jobs replay that batch.
    Returns the stored counts at the crash and after recovery.
    """
    spark = feed.sparkSession
    work_dir = new_folder(spark, "drill")
    source = ParquetSource(f"{work_dir}/feed")
    jobs = {
        name: Job(
            source, f"{work_dir}/{name}/output", f"{work_dir}/{name}/state", drain=True
        )
        for name in _METRICS
    }

    def append_and_run_jobs(messages: DataFrame, count_column: str) -> DataFrame:
        messages.write.mode("append").parquet(source.path)
        await_all(start(spark, jobs[name]) for name, (start, _) in _METRICS.items())
        passage_counts, vehicle_counts = (
            layout.under(spark, jobs[name].output)
            .read()
            .select(lit(name), *layout.key, "flux")
            for name, (_, layout) in _METRICS.items()
        )
        return passage_counts.union(vehicle_counts).toDF(
            "metric", "day", "place_id", count_column
        )

    first_us, last_us = feed.agg(
        F.min(unix_micros("arrived_at")), F.max(unix_micros("arrived_at"))
    ).first()
    is_before_stop = clock.arrival_second() < ((first_us or 0) + (last_us or 0)) // (
        2 * clock.MICROS_PER_SECOND
    )
    counts_at_stop = materialize(
        append_and_run_jobs(feed.filter(is_before_stop), "flux_at_stop")
    )
    for name in _METRICS:
        # Deleting the latest commit marker is safe because the drill just created this state directory.
        commits_dir = Location(spark, f"{work_dir}/{name}/state/commits")
        (commits_dir / max(filter(str.isdigit, commits_dir.names()), key=int)).discard()
    final_counts = append_and_run_jobs(feed.filter(~is_before_stop), "flux_final")
    return counts_at_stop.join(
        final_counts, ["metric", "day", "place_id"], "right"
    ).fillna({"flux_at_stop": 0})


def day_counts_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart both daily count jobs halfway through the feed to verify that they recover.

    One row per ``metric`` (``checkpoint_passages`` or ``road_vehicles``), ``day`` and ``place_id``, which is
    the card or the road. ``flux_at_stop`` is the stored count at the crash. ``flux_final`` must equal the count
    from an uninterrupted run.
    """
    return run_restart_drill(read_table(spark, data_dir, "passage_feed"))
