"""Launch individual jobs by name, or all core jobs together, from a deployment's settings.

Each job writes to ``<output.dir>/<job name>`` and tracks its own source offsets in ``<state.dir>/<job name>``.
"""

import time
import zoneinfo
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.plans.checkpoints import load
from gantryflow.plans.feed.replay import replay
from gantryflow.plans.feed.retention import PassageStore
from gantryflow.settings import Settings, SettingsError
from gantryflow.sources import schemas
from gantryflow.sources.dataset import read_path, table_path
from gantryflow.sources.streams import KafkaSource, ParquetSource, Source
from gantryflow.sources.text_files import read_json_lines
from gantryflow.storage.files import Location
from gantryflow.storage.tables import Layout, Table, obsolete_folders
from gantryflow.storage.workspace import new_folder
from gantryflow.streaming.daily import checkpoint_flow, road_vehicles
from gantryflow.streaming.decoded import DecodedSource
from gantryflow.streaming.expiry import LIVE_VIEWS, PURGES
from gantryflow.streaming.feed import passage_index
from gantryflow.streaming.key_feed import export_changed_keys
from gantryflow.streaming.registry import FEED_JOBS, STREAMING_JOBS
from gantryflow.streaming.runner import Job, await_all
from gantryflow.streaming.shared_feed import SharedFeed
from gantryflow.streaming.vehicles import watchlist_monitor
from gantryflow.streaming.windows import road_speed, window_flow

# Jobs selected by "all". The checkpoint load runs first so the index job reads the updated checkpoint table.
CORE_JOBS = (
    "checkpoint_load_job",
    "checkpoint_day_flow_job",
    "road_day_vehicles_job",
    "checkpoint_window_flow_job",
    "road_window_speed_job",
    "watchlist_monitor_job",
    "passage_index_job",
)
_CORE_SETTINGS = (
    "feed.topics",
    "feed.source",
    "state.dir",
    "output.dir",
    "key.separator",
    "checkpoint.table",
)

# Starts a streaming job or runs a batch job to completion.
JobLauncher = Callable[[], StreamingQuery | None]


@dataclass(frozen=True)
class Deployment:
    """Configures and runs jobs from deployment settings.

    Attributes:
        spark: the Spark session.
        settings: the deployment's settings.
        drain: whether to stop streaming jobs once all available input is processed.
    """

    spark: SparkSession
    settings: Settings
    drain: bool = False

    def run(self, names: Sequence[str]) -> None:
        """Validate the settings of all named jobs, then start the jobs in order and await termination."""
        if "all" in names:
            self.settings.require(_CORE_SETTINGS)
        job_names = dict.fromkeys(
            job for name in names for job in (CORE_JOBS if name == "all" else [name])
        )
        with self._shared_feed(list(job_names)) as feed:
            launchers = [self.prepare(name, feed) for name in job_names]
            await_all(query for launch in launchers if (query := launch()) is not None)

    def _shared_feed(
        self, names: Sequence[str]
    ) -> AbstractContextManager[SharedFeed | None]:
        """Share one decoded feed when multiple jobs drain a file source.

        Continuously running jobs do not share it because their micro-batch boundaries differ.
        """
        should_share = self.drain and sum(name in FEED_JOBS for name in names) > 1
        if should_share and isinstance(feed := self.feed(), ParquetSource):
            return SharedFeed(feed, Location(self.spark, self.settings["state.dir"]))
        return nullcontext()

    def prepare(self, name: str, feed: Source | None = None) -> JobLauncher:
        """Validate a job's settings and return its launcher. If given, ``feed`` overrides :meth:`feed`."""
        if name in _BATCH_JOBS:
            return _BATCH_JOBS[name](self, name)
        if name not in STREAMING_JOBS:
            raise SettingsError(f"unknown job: {name}")
        job = self.job(
            name, (feed or self.feed()) if name in FEED_JOBS else self.passages()
        )
        options = {
            option: _OPTION_RESOLVERS[option](self)
            for option in STREAMING_JOBS[name].options
        }
        return partial(STREAMING_JOBS[name].start, self.spark, job, **options)

    def result(self, name: str) -> DataFrame:
        """Read the current output of a job in ``JOBS_WITH_RESULTS``. Safe while a streaming job is running."""
        if name == "passage_retention_job":
            return PassageStore(self.spark, self.output(name)).inventory()
        if name == "checkpoint_load_job":
            return Table(self.spark, self.checkpoint_table(), load.CHECKPOINTS).read()
        return STREAMING_JOBS[name].read(self.spark, self.output(name))

    def live_result(self, name: str) -> DataFrame:
        """Return :meth:`result` as of :meth:`now`, excluding expired rows and zero-filling empty windows."""
        if name not in LIVE_VIEWS:
            return self.result(name)
        return LIVE_VIEWS[name](
            self.spark, self.output(name), self.now(), self.settings["time.zone"]
        )

    def purge(self, name: str) -> None:
        """Permanently delete a stopped job's expired rows. A later message for a purged key restarts its count."""
        PURGES[name](self.spark, self.output(name), self.now())

    def obsolete_folders(self) -> list[str]:
        """List the result table directories that previous runs have superseded and that are safe to delete."""
        root = Location(self.spark, self.settings["output.dir"])
        job_dirs = [root / name for name in root.names()]
        table_dirs = [
            job_dir / name
            for job_dir in job_dirs
            for name in job_dir.names()
            if "=" not in name
        ]
        retention_dirs = PassageStore(
            self.spark, self.output("passage_retention_job")
        ).obsolete_folders()
        return [
            *(
                path
                for table in (*job_dirs, *table_dirs)
                for path in obsolete_folders(table)
            ),
            *retention_dirs,
        ]

    def now(self) -> Column:
        """Return :meth:`second` as a timestamp column."""
        return timestamp_seconds(lit(self.second()))

    def second(self) -> int:
        """Return the current time in epoch seconds, or ``clock.second`` if it is set."""
        override = self.settings.integer("clock.second")
        return int(time.time()) if override is None else override

    def output(self, name: str) -> str:
        """Return a job's output directory."""
        return f"{self.settings['output.dir']}/{name}"

    def table(self, name: str, layout: Layout) -> Table:
        """Return a job's result table for the given layout."""
        return layout.under(self.spark, self.output(name))

    def checkpoint_table(self) -> str:
        """Return the path of the checkpoint table."""
        return self.output(self.settings["checkpoint.table"])

    def feed(self) -> Source:
        """Return the Kafka or Parquet source of raw messages."""
        source = self.settings["feed.source"]
        topic_setting = self.settings["feed.topics"]
        topics = (
            ()
            if topic_setting == "*"
            else tuple(topic.strip() for topic in topic_setting.split(","))
        )
        if not source.startswith("kafka:"):
            return ParquetSource(
                source,
                topics=topics,
                files_per_batch=self.settings.integer("batch.files", 1),
            )
        if not topics:
            raise SettingsError(
                "feed.topics must name the topics when the source is Kafka"
            )
        return KafkaSource(source.removeprefix("kafka:"), topics)

    def passages(self) -> Source:
        """Return the source of decoded passages: ``passages.source`` if set, otherwise the decoded feed."""
        if self.settings.get("passages.source") is None:
            return DecodedSource(self.feed())
        files_per_batch = self.settings.integer("batch.files", 1)
        return ParquetSource(
            self.settings["passages.source"],
            schemas.PASSAGES,
            files_per_batch=files_per_batch,
        )

    def job(self, name: str, source: Source) -> Job:
        """Build the run configuration for a streaming job."""
        zone = self.settings["time.zone"]
        if zone != "UTC" and zone not in zoneinfo.available_timezones():
            raise SettingsError(f"time.zone names no known zone: {zone!r}")
        state_dir = f"{self.settings['state.dir']}/{name}"
        return Job(
            source,
            self.output(name),
            state_dir,
            zone,
            self.settings.integer("batch.seconds", 1),
            self.drain,
        )

    def summary(self) -> DataFrame:
        """Return the row count and a control total for each core job's result table."""
        distinct_plates = count_distinct("car")
        results = [
            (
                Table(self.spark, self.checkpoint_table(), load.CHECKPOINTS),
                count("source_line_id"),
            ),
            (
                self.table("checkpoint_day_flow_job", checkpoint_flow.DAY_FLOW),
                F.sum("flux"),
            ),
            (
                self.table("road_day_vehicles_job", road_vehicles.DAY_VEHICLES),
                F.sum("flux"),
            ),
            (
                self.table("checkpoint_window_flow_job", window_flow.WINDOW_FLOW),
                F.sum("flux"),
            ),
            (
                self.table("road_window_speed_job", road_speed.WINDOW_SPEED),
                F.sum("sum_car"),
            ),
            (
                self.table("watchlist_monitor_job", watchlist_monitor.HISTORY),
                distinct_plates,
            ),
            (self.table("passage_index_job", passage_index.DOCUMENTS), distinct_plates),
        ]
        summary_dfs = (
            table.read().agg(lit(name), count("*"), coalesce(total, lit(0)))
            for name, (table, total) in zip(CORE_JOBS, results)
        )
        return reduce(DataFrame.union, summary_dfs).toDF(
            "job_name", "result_rows", "total"
        )


# Maps each streaming job option to a function that resolves it from the deployment.
_OPTION_RESOLVERS: dict[str, Callable[[Deployment], object]] = {
    "checkpoint_table": Deployment.checkpoint_table,
    "passages": lambda site: read_path(
        site.spark, site.settings["passages.source"], "passages"
    ),
    "watchlist": lambda site: site.settings["watchlist.plates"],
    "changes": lambda site: site.settings.get("watchlist.changes"),
    "separator": lambda site: site.settings["key.separator"],
    "strict": lambda site: site.settings.choice("index.strict", ["true", "false"])
    == "true",
    "preview_rows": lambda site: site.settings.integer("index.preview.rows"),
}


def _build_load_launcher(site: Deployment, name: str) -> JobLauncher:
    input_dir = site.settings["checkpoint.input"]
    initial_path = site.settings.get("checkpoint.initial")
    file_format = site.settings.choice("checkpoint.input.format", load.LINE_READERS)
    checkpoint_table = site.checkpoint_table()

    def launch() -> None:
        initial_df = (
            read_path(site.spark, initial_path, "checkpoints") if initial_path else None
        )
        load.load_checkpoints(
            site.spark, input_dir, checkpoint_table, initial_df, file_format
        )

    return launch


def _build_replay_launcher(site: Deployment, name: str) -> JobLauncher:
    settings = site.settings
    settings.require(["replay.source", "replay.resume.after", "output.dir"])
    is_json = settings.choice("replay.format", ["parquet", "json"]) == "json"
    if is_json:
        feed_df = read_json_lines(
            site.spark, settings["replay.source"], settings["replay.topic"]
        )
    else:
        feed_df = read_path(site.spark, settings["replay.source"], "passage_feed")
    return partial(
        replay,
        feed_df,
        site.output(name),
        resume_after=settings.integer("replay.resume.after", at_least=-1),
        offsets_per_step=settings.integer("replay.step", at_least=1),
        pause_seconds=settings.integer("replay.pause.seconds"),
        restamp=is_json,
    )


def _build_retry_launcher(site: Deployment, name: str) -> JobLauncher:
    checkpoint_table = site.checkpoint_table()
    output_dir = site.output("passage_index_job")

    def launch() -> None:
        passage_index.retry_held_messages(
            load.read_current_checkpoints(site.spark, checkpoint_table), output_dir
        )

    return launch


def _build_key_export_launcher(site: Deployment, name: str) -> JobLauncher:
    site.settings.require(["output.dir", "key.separator"])
    separator = site.settings["key.separator"]
    return lambda: export_changed_keys(
        site.spark, site.output, site.output(name), site.now(), separator
    )


def _build_retention_launcher(site: Deployment, name: str) -> JobLauncher:
    site.settings.require(["passages.source", "retention.salt", "output.dir"])
    hash_after_days = site.settings.integer("retention.hash.days")
    summarize_after_days = site.settings.integer(
        "retention.summary.days", at_least=hash_after_days
    )

    def launch() -> None:
        store = PassageStore(site.spark, site.output(name))
        today = datetime.fromtimestamp(site.second(), UTC).date()
        store.add(site.passages().stored(site.spark))
        store.age(
            site.settings["retention.salt"],
            today,
            hash_after_days,
            summarize_after_days,
        )

    return launch


# Each factory validates a job's settings and returns its launcher.
_BATCH_JOBS: dict[str, Callable[[Deployment, str], JobLauncher]] = {
    "checkpoint_load_job": _build_load_launcher,
    "feed_replay_job": _build_replay_launcher,
    "quarantine_retry_after_load": _build_retry_launcher,
    "result_key_export": _build_key_export_launcher,
    "passage_retention_job": _build_retention_launcher,
}
JOBS = (*STREAMING_JOBS, *_BATCH_JOBS)
JOBS_WITH_RESULTS = (*STREAMING_JOBS, "checkpoint_load_job", "passage_retention_job")


def all_jobs_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checkpoint load and the six core streaming jobs from one properties file and summarize their output.

    Returns one row per job, computed from its result table. ``total`` is a control total: the sum of the counts
    for the four counting jobs, the distinct plate count for the monitor and the index, and the number of rows
    loaded from input files for the checkpoint load. The index job uses the newly loaded checkpoints.
    """
    work_dir = new_folder(spark, "deployment")
    properties = {
        "feed.source": table_path(data_dir, "passage_feed"),
        "feed.topics": "*",
        "state.dir": f"{work_dir}/state",
        "output.dir": f"{work_dir}/output",
        "key.separator": ":",
        "checkpoint.table": "checkpoints",
        "checkpoint.initial": table_path(data_dir, "checkpoints"),
        "checkpoint.input": table_path(data_dir, "checkpoint_lines"),
        "checkpoint.input.format": "parquet",
        "watchlist.plates": table_path(data_dir, "watchlist"),
        "watchlist.changes": table_path(data_dir, "watchlist_changes"),
    }
    config_file = Location(spark, f"{work_dir}/gantryflow.properties")
    config_file.create_text(
        "".join(f"{name}={value}\n" for name, value in properties.items())
    )
    site = Deployment(spark, Settings.load(spark, config_file.path), drain=True)
    site.run(["all"])
    return site.summary()
