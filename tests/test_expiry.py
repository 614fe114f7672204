"""Test expiry of core results in live views, purges and incremental key exports."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from gantryflow.plans.exports import key_values
from gantryflow.storage import tables
from gantryflow.streaming.daily.road_vehicles import VEHICLE_SETS
from gantryflow.streaming.expiry import PURGES, live_flow_by_clock, result_expiry_job
from tests.made_up import (
    DAY,
    HOUR,
    MONDAY_EPOCH_SECONDS,
    make_message,
    make_raw_message,
    write_tables,
)
from tests.sites import SimulatedDeployment

DAILY_JOBS = ["checkpoint_day_flow_job", "road_day_vehicles_job"]


@pytest.fixture
def site(spark, tmp_path):
    return SimulatedDeployment(spark, tmp_path)


def test_expired_rows_are_hidden_from_live_views_immediately_and_deleted_on_purge(
    site, capsys, monkeypatch
):
    site.run(
        list(PURGES),
        make_message(1, MONDAY_EPOCH_SECONDS),
        make_message(2, MONDAY_EPOCH_SECONDS + HOUR, card=2, road_id=2),
    )
    after_expiry = site.at(now := MONDAY_EPOCH_SECONDS + DAY + 600)

    def get_location_ids(read_result):
        return [{row[1] for row in read_result(name).collect()} for name in PURGES]

    assert (
        get_location_ids(site.at(MONDAY_EPOCH_SECONDS + DAY - 1).live_result)
        == get_location_ids(after_expiry.result)
        == [{1, 2}] * 3
    )
    assert get_location_ids(after_expiry.live_result) == [{2}] * 3
    site.command(now, "purge", *PURGES)
    assert get_location_ids(after_expiry.result) == [{2}] * 3
    assert [
        row.road_id
        for row in after_expiry.table("road_day_vehicles_job", VEHICLE_SETS)
        .read()
        .collect()
    ] == [2]

    monkeypatch.setattr(tables, "REPLACED_FOLDER_SECONDS", 0)
    site.command(now, "obsolete")
    assert len(capsys.readouterr().out.split()) == 4


def test_live_view_is_zero_filled_while_entire_feed_is_idle(site):
    site.run(["checkpoint_window_flow_job"], make_message(1, MONDAY_EPOCH_SECONDS))
    rows = sorted(
        site.at(MONDAY_EPOCH_SECONDS + 8 * 60 + 59)
        .live_result("checkpoint_window_flow_job")
        .collect()
    )
    assert rows == [
        (f"2025-03-03:00:0{minute}", 1, int(minute <= 5), minute > 5)
        for minute in range(1, 9)
    ]

    site.run(
        ["checkpoint_window_flow_job"],
        make_message(2, MONDAY_EPOCH_SECONDS + 7 * 60, card=2),
    )
    corrected = sorted(
        site.at(MONDAY_EPOCH_SECONDS + 8 * 60)
        .live_result("checkpoint_window_flow_job")
        .collect()
    )
    assert corrected == [
        *rows[:7],
        ("2025-03-03:00:08", 1, 0, False),
        ("2025-03-03:00:08", 2, 1, False),
    ]


def test_malformed_message_advances_clock_without_clearing_feed_silent(spark, tmp_path):
    # The malformed payload is synthetic test data.
    data_dir = write_tables(
        tmp_path,
        passage_feed=[
            make_message(1, MONDAY_EPOCH_SECONDS),
            make_raw_message(2, MONDAY_EPOCH_SECONDS + HOUR, "{"),
        ],
    )
    rows = sorted(live_flow_by_clock(spark, data_dir).collect())
    assert [row.feed_silent for row in rows] == [False] * 5 + [True] * 115


def test_purge_deletes_rows_and_plates_from_disk_unless_refreshed_by_late_message(
    spark, tmp_path
):
    old_messages = [
        make_message(1, MONDAY_EPOCH_SECONDS),
        make_message(2, MONDAY_EPOCH_SECONDS, card=2, road_id=2),
    ]
    data_dir = write_tables(
        tmp_path,
        passage_feed=[
            *old_messages,
            make_message(
                3, MONDAY_EPOCH_SECONDS + 2 * DAY, time=MONDAY_EPOCH_SECONDS, car="B"
            ),
        ],
    )
    retained_df = result_expiry_job(spark, data_dir)
    assert sorted(
        row[:4] for row in retained_df.filter("avg_speed IS NULL").collect()
    ) == [(name, "2025-03-03", 1, 2) for name in DAILY_JOBS]
    output_dirs = {
        Path(urlparse(file).path).parents[2] for file in retained_df.inputFiles()
    }
    files = [
        file for output_dir in output_dirs for file in output_dir.rglob("*.parquet")
    ]
    rows_on_disk = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(output_dirs) == 3
    assert {row.get("card", row.get("road_id")) for row in rows_on_disk} == {1}


def test_export_contains_only_changed_unexpired_keys(site):
    def run_export(now):
        layouts = key_values.DAY_KEYS, key_values.SET_KEYS
        key_tables = [
            site.at(now).table("result_key_export", layout) for layout in layouts
        ]
        versions = [table.version() for table in key_tables]
        site.at(now).run(["result_key_export"])
        return {
            tuple(row)
            for table, version in zip(key_tables, versions)
            for row in table.changed_since(version).collect()
        }

    site.run(
        DAILY_JOBS,
        make_message(1, MONDAY_EPOCH_SECONDS - 2 * DAY),
        make_message(2, MONDAY_EPOCH_SECONDS),
        make_message(3, MONDAY_EPOCH_SECONDS, card=2, road_id=2),
    )
    assert {key.split(":")[1] for key, _, _ in run_export(MONDAY_EPOCH_SECONDS)} == {
        "2025-03-03"
    }
    site.run(DAILY_JOBS, make_message(4, MONDAY_EPOCH_SECONDS + HOUR, car="B"))
    assert run_export(MONDAY_EPOCH_SECONDS + 2 * HOUR) == {
        (f"{key_values.DAY_FLOW_PREFIX}:2025-03-03:1", "2", 23 * HOUR),
        (f"{key_values.DAY_VEHICLES_PREFIX}:2025-03-03:1", "2", 23 * HOUR),
        (f"{key_values.DAY_PLATES_PREFIX}:2025-03-03:1", "B", 23 * HOUR),
    }
    assert run_export(MONDAY_EPOCH_SECONDS + 3 * HOUR) == set()
