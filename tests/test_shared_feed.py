"""Tests that jobs draining a shared feed decode it once while tracking their offsets independently."""

import pytest

from gantryflow.plans.feed import decode
from tests.made_up import (
    MONDAY_EPOCH_SECONDS,
    make_message,
    make_raw_message,
    write_rows,
)
from tests.sites import SimulatedDeployment

JOBS = ["checkpoint_day_flow_job", "road_day_vehicles_job"]


@pytest.fixture
def site(spark, tmp_path):
    return SimulatedDeployment(spark, tmp_path)


def _get_flow_totals(site):
    return [sum(row.flux for row in site.at(0).result(name).collect()) for name in JOBS]


def test_batch_is_decoded_once_and_each_job_quarantines_invalid_messages(
    site, monkeypatch
):
    decoded_batches = []
    original_check = decode.check_messages
    monkeypatch.setattr(
        decode,
        "check_messages",
        lambda feed_df: decoded_batches.append(feed_df) or original_check(feed_df),
    )
    write_rows(
        site.folder / "feed.source" / "a=b" / "50% [new]+{1,2}.parquet",
        "passage_feed",
        [make_message(1)],
    )
    # The malformed payload is synthetic test data.
    site.run(
        JOBS, make_message(2, car="B"), make_raw_message(3, MONDAY_EPOCH_SECONDS, "{")
    )
    assert len(decoded_batches) == 1
    assert _get_flow_totals(site) == [2, 2]
    assert [
        site.at(0).table(name, decode.QUARANTINE).read().count() for name in JOBS
    ] == [1, 1]
    assert {folder.name for folder in (site.folder / "state.dir").iterdir()} == set(
        JOBS
    )


def test_jobs_keep_independent_offsets_across_separate_and_shared_runs(site):
    site.run(JOBS)
    site.run(JOBS[:1], make_message(1))
    site.run(JOBS, make_message(2, car="B"))
    site.run(JOBS[1:], make_message(3, car="C"))
    assert _get_flow_totals(site) == [2, 3]
