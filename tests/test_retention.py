"""Tests for passage retention: data left on disk, idempotent reruns, and crash recovery."""

import hashlib

import pyarrow.parquet as pq
import pytest

from gantryflow.deployment import Deployment
from gantryflow.plans.feed.retention import PassageStore
from gantryflow.settings import Settings
from gantryflow.sources.dataset import read_passages, table_path
from gantryflow.storage.files import Location
from tests.compare import assert_same_rows
from tests.made_up import DAY, MONDAY_EPOCH_SECONDS, at, make_passage, write_tables

# Dummy salt, for tests only.
SALT = "pepper"
PLATE_HASH = hashlib.md5(f"A{SALT}".encode()).hexdigest().upper()
PLATES = ["A", "A", None]


def day(offset):
    return at(MONDAY_EPOCH_SECONDS + offset * DAY).date()


# Inventory on the third day, with plates hashed after one day and passages summarized after two.
EXPECTED_RETENTION_ROWS = [
    (day(0), 1, "summary", 3, 1, 0, None),
    (day(1), 1, "hashed", 3, 1, 3, PLATE_HASH),
    (day(2), 1, "full", 3, 1, 3, "A"),
]


@pytest.fixture
def folder(tmp_path):
    rows = [
        make_passage(
            10 * day_offset + i, car, 1, MONDAY_EPOCH_SECONDS + day_offset * DAY
        )
        for day_offset in range(3)
        for i, car in enumerate(PLATES)
    ]
    return write_tables(tmp_path / "input", passages=rows * 2)


@pytest.fixture
def store(spark, tmp_path, folder):
    store = PassageStore(spark, str(tmp_path / "store"))
    store.add(read_passages(spark, folder))
    return store


def read_plates_on_disk(tmp_path):
    files = (tmp_path / "store" / "passages").rglob("*.parquet")
    return {
        (file.parent.name[-10:], car)
        for file in files
        for car in pq.read_table(file)["car"].to_pylist()
        if car
    }


def test_daily_retention_rewrites_only_partitions_changing_tier_and_removes_their_plaintext_plates(
    store, tmp_path
):
    latest_partition_files = set(tmp_path.rglob(f"arrival_day={day(2)}/*"))
    for day_offset in (1, 2):
        store.age(SALT, day(day_offset), 1, 2)
    assert_same_rows(store.inventory().collect(), EXPECTED_RETENTION_ROWS)
    assert read_plates_on_disk(tmp_path) == {
        (str(day(1)), PLATE_HASH),
        (str(day(2)), "A"),
    }
    assert set(tmp_path.rglob(f"arrival_day={day(2)}/*")) == latest_partition_files

    files_before_rerun = set(tmp_path.rglob("*"))
    for day_offset in (2, 0):
        store.age(SALT, day(day_offset), 1, 2)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_crash_after_each_write_preserves_counts_without_double_hashing(
    store, tmp_path, monkeypatch
):
    original_publish = Location.publish_as

    def publish_and_crash(self, target):
        original_publish(self, target)
        raise RuntimeError("planned crash")

    monkeypatch.setattr(Location, "publish_as", publish_and_crash)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="planned crash"):
            store.age(SALT, None, 1, 2)
        assert [row.passages for row in store.inventory().collect()] == [3, 3, 3]
    store.age(SALT, None, 1, 2)
    assert_same_rows(store.inventory().collect(), EXPECTED_RETENTION_ROWS)
    assert read_plates_on_disk(tmp_path) == {
        (str(day(1)), PLATE_HASH),
        (str(day(2)), "A"),
    }


def test_scheduled_runs_store_no_duplicates_and_report_obsolete_partitions(
    spark, tmp_path, folder
):
    settings = {
        "passages.source": table_path(folder, "passages"),
        "output.dir": str(tmp_path / "output"),
    }
    settings |= {
        "retention.salt": SALT,
        "retention.hash.days": "1",
        "retention.summary.days": "2",
    }
    for day_offset in (1, 2):
        deployment = Deployment(
            spark,
            Settings(
                settings
                | {"clock.second": str(MONDAY_EPOCH_SECONDS + day_offset * DAY)}
            ),
        )
        deployment.run(["passage_retention_job"])
    assert_same_rows(
        deployment.result("passage_retention_job").collect(), EXPECTED_RETENTION_ROWS
    )
    assert [path.split("/")[-3::2] for path in deployment.obsolete_folders()] == [
        ["tier=full", f"arrival_day={day(1)}"],
        ["tier=hashed", f"arrival_day={day(0)}"],
    ]
