"""Tests that streaming job results are independent of micro-batch boundaries, batch order and crashes."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gantryflow import plain_sql
from gantryflow.catalog import REPORTS
from gantryflow.deployment import Deployment
from gantryflow.plans.checkpoints.load import load_lines
from gantryflow.plans.feed.decode import QUARANTINE
from gantryflow.settings import Settings
from gantryflow.sources.dataset import read_table, table_path
from gantryflow.storage.files import Location
from gantryflow.streaming.registry import FEED_JOBS, STREAMING_JOBS
from tests import made_up
from tests.compare import assert_same_table, run_reference_sql

NUM_BATCHES = 4
CRASHING_BATCH = 2


@pytest.fixture(scope="module", autouse=True)
def crash_after_each_write():
    """Inject a crash immediately after each table write in batch CRASHING_BATCH."""
    original_publish = Location.publish_as

    def publish_and_crash(self, target):
        original_publish(self, target)
        if "crashing" in target.path and target.path.endswith(f"_{CRASHING_BATCH}"):
            raise RuntimeError("planned crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_as", publish_and_crash)
        yield


def _run_with_restarts(deployment, name):
    for crash_count in range(10):
        try:
            deployment.run([name])
            return crash_count
        except StreamingQueryException as error:
            if "planned crash" not in str(error):
                raise
    raise AssertionError("the job makes no progress")


def _check_job(spark, data_dir, base, name):
    job_dir = base / name
    source_table = "passage_feed" if name in FEED_JOBS else "passages"
    source_paths = {
        "passage_feed": table_path(data_dir, "passage_feed"),
        "passages": table_path(data_dir, "passages"),
    }
    rows = pq.read_table(source_paths[source_table]).to_pylist()
    random.Random(1).shuffle(rows)
    for batch_index in range(NUM_BATCHES):
        made_up.write_rows(
            job_dir / "input" / f"{batch_index}.parquet",
            source_table,
            rows[batch_index::NUM_BATCHES],
        )
    source_paths[source_table] = str(job_dir / "input")
    settings = {
        "feed.source": source_paths["passage_feed"],
        "passages.source": source_paths["passages"],
        "feed.topics": "main, spare",
        "batch.files": "1",
        "key.separator": ":",
        "state.dir": str(job_dir / "state"),
        "output.dir": str(job_dir / "output"),
        "checkpoint.table": "checkpoints",
        "watchlist.plates": table_path(data_dir, "watchlist"),
        "watchlist.changes": table_path(data_dir, "watchlist_changes"),
        "time.zone": "Asia/Shanghai" if name == "local_day_flow" else "UTC",
    }
    deployment = Deployment(spark, Settings(settings), drain=True)
    empty_lines_df = read_table(spark, data_dir, "checkpoint_lines").limit(0)
    load_lines(
        empty_lines_df,
        deployment.checkpoint_table(),
        read_table(spark, data_dir, "checkpoints"),
    )

    assert _run_with_restarts(deployment, name) >= 1

    expected = (
        run_reference_sql(data_dir, name)
        if name in plain_sql.names()
        else REPORTS[name](spark, data_dir).toArrow()
    )
    assert_same_table(deployment.result(name), expected)
    if name in FEED_JOBS and name != "feed_throughput_by_minute":
        assert_same_table(
            deployment.table(name, QUARANTINE).read(),
            run_reference_sql(data_dir, "feed_quarantine"),
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_reference_with_reordered_input_and_crashes(
    spark, awkward_dir, tmp_path, side_by_side, request, name
):
    side_by_side(
        request, partial(_check_job, spark, awkward_dir, tmp_path / "crashing")
    )
