"""Test the key changelog against a reference store rebuilt from scratch at each sync."""

import json
import random
from collections import defaultdict

import pytest

from gantryflow.plans.exports.key_values import (
    DAY_FLOW_PREFIX,
    DAY_PLATES_PREFIX,
    DAY_VEHICLES_PREFIX,
)
from gantryflow.streaming.daily.key_sync import (
    KEY_CHANGES,
    dashboard_key_sync_job,
    start_key_sync,
)
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import (
    DAY,
    MONDAY_EPOCH_SECONDS,
    at,
    make_message,
    make_raw_message,
    write_tables,
)
from tests.sites import SimulatedDeployment

JOB = "dashboard_key_sync_job"
# Synthetic test data.
MALFORMED_PAYLOAD = "{"


def get_expected_store_at(sync_time, feed, separator):
    updates_by_key = defaultdict(list)
    for row in feed:
        if row["arrived_at"] < at(sync_time) and row["payload"] != MALFORMED_PAYLOAD:
            record = json.loads(row["payload"])
            day = str(at(record["time"]).date())
            updates_by_key[DAY_FLOW_PREFIX, f"{day}:{record['card']}"].append(
                (row["arrived_at"], row["msg_id"])
            )
            if record["car"] is not None:
                for prefix in (DAY_VEHICLES_PREFIX, DAY_PLATES_PREFIX):
                    updates_by_key[prefix, day, str(record["road_id"])].append(
                        (row["arrived_at"], record["car"])
                    )
    unexpired = {
        key: rows
        for key, rows in updates_by_key.items()
        if max(rows)[0] > at(sync_time - DAY)
    }
    return {
        separator.join(key): {item for _, item in rows}
        for key, rows in unexpired.items()
    }


def brute_force_syncs(feed, separator=":"):
    """Yield expected key changes, checking only syncs next to an arrival or expiry since nothing else changes the store."""
    bucket_starts = [int(row["arrived_at"].timestamp()) // 5 * 5 for row in feed]
    sync_times = {
        start + delay
        for start in bucket_starts
        for delay in (0, 5, DAY, DAY + 5)
        if start + delay <= max(bucket_starts) + 5
    }
    previous_store = {}
    for sync_time in sorted(sync_times):
        store, sync_at = get_expected_store_at(sync_time, feed, separator), at(
            sync_time
        ).replace(tzinfo=None)
        yield from (
            (sync_at, key, "delete", None, None)
            for key in previous_store.keys() - store.keys()
        )
        for key, items in store.items():
            if key.startswith(DAY_PLATES_PREFIX):
                yield from (
                    (sync_at, key, "add", plate, None)
                    for plate in items - previous_store.get(key, set())
                )
            elif items != previous_store.get(key):
                yield sync_at, key, "set", None, str(len(items))
        previous_store = store


def make_expiry_boundary_feed():
    """Generate message bursts a day apart so keys expire and are recreated just before, at and just after a sync."""
    rng = random.Random(3)
    offset_seconds = [0, 0.000001, 4.999999, 5, 7, 10, 15]
    arrivals = sorted(
        MONDAY_EPOCH_SECONDS + rng.randrange(6) * DAY + rng.choice(offset_seconds)
        for _ in range(90)
    )
    location_ids = [1, 2, 3]
    field_values = {
        "car": ["A", "B", "a", "", None],
        "card": location_ids,
        "road_id": location_ids,
        "time": [MONDAY_EPOCH_SECONDS, MONDAY_EPOCH_SECONDS + DAY],
    }
    feed = [
        make_message(
            msg_id,
            arrival,
            **{name: rng.choice(values) for name, values in field_values.items()},
        )
        for msg_id, arrival in enumerate(arrivals)
    ]
    return [
        *feed,
        make_raw_message(100, MONDAY_EPOCH_SECONDS + 6 * DAY + 3, MALFORMED_PAYLOAD),
    ]


def test_keys_expire_and_are_fully_restored_with_custom_separator(spark, tmp_path):
    feed = make_expiry_boundary_feed()
    changes_df = dashboard_key_sync_job(
        spark, write_tables(tmp_path, passage_feed=feed), separator="|"
    )
    assert_same_rows(to_tuples(changes_df.toArrow()), brute_force_syncs(feed, "|"))


def test_restart_within_sync_interval_does_not_duplicate_or_rewrite_changes(
    spark, tmp_path
):
    deployment = SimulatedDeployment(spark, tmp_path)
    feed = make_expiry_boundary_feed()
    for start, stop in [(0, 33), (33, 65), (65, len(feed))]:
        deployment.run([JOB], *feed[start:stop])
        expected = list(brute_force_syncs(feed[:stop]))
        finalized_changes = [
            row
            for row in expected
            if row[0] <= feed[stop - 1]["arrived_at"].replace(tzinfo=None)
        ]
        assert_same_rows(
            to_tuples(deployment.at(0).table(JOB, KEY_CHANGES).read().toArrow()),
            finalized_changes,
        )
    assert_same_rows(to_tuples(deployment.at(0).result(JOB).toArrow()), expected)


def test_late_message_counts_in_next_sync_and_separator_change_is_rejected(
    spark, tmp_path
):
    deployment = SimulatedDeployment(spark, tmp_path)
    deployment.run(
        [JOB],
        make_message(1, MONDAY_EPOCH_SECONDS, car=None),
        make_message(2, MONDAY_EPOCH_SECONDS + 20, car=None),
    )
    deployment.run([JOB], make_message(3, MONDAY_EPOCH_SECONDS + 1, car=None))
    changes_df = (
        deployment.at(0).result(JOB).selectExpr("unix_seconds(sync_at)", "result_value")
    )
    assert sorted(changes_df.collect()) == [
        (MONDAY_EPOCH_SECONDS + 5, "1"),
        (MONDAY_EPOCH_SECONDS + 25, "3"),
    ]
    with pytest.raises(ValueError, match="separator"):
        start_key_sync(spark, deployment.at(0).job(JOB, deployment.at(0).feed()), "|")
