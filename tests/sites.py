"""Lightweight deployment harness for tests."""

import itertools

from gantryflow.cli import main
from gantryflow.deployment import Deployment
from gantryflow.settings import Settings
from tests.made_up import write_rows


class SimulatedDeployment:
    """Test deployment with a controllable clock and a feed that receives one file at a time."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = itertools.count()

    def settings(self, now):
        path_settings = {
            key: str(self.folder / key)
            for key in ("feed.source", "state.dir", "output.dir")
        }
        return path_settings | {
            "feed.topics": "*",
            "key.separator": ":",
            "clock.second": str(now),
        }

    def at(self, now):
        return Deployment(self.spark, Settings(self.settings(now)), drain=True)

    def command(self, now, *args):
        main(
            [
                *args,
                *(f"--set={key}={value}" for key, value in self.settings(now).items()),
            ]
        )

    def run(self, jobs, *messages):
        write_rows(
            self.folder / "feed.source" / f"{next(self.numbers)}.parquet",
            "passage_feed",
            list(messages),
        )
        self.at(0).run(jobs)
