"""Tests for result tables, time-range pruning and the shared working directory."""

import itertools
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    lit,
    raise_error,
    struct,
)

from gantryflow.storage import tables
from gantryflow.storage.files import Location
from gantryflow.storage.pruning import Stretches, time_pruning_predicate
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import shared_folder
from tests.compare import assert_same_rows

KEYED_LAYOUT = Layout("keyed", "key bigint, value bigint", key=("key",), time="key")
UNKEYED_LAYOUT = Layout("plain", "key bigint, value bigint")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        literals = array(*(struct(*map(lit, pair)) for pair in pairs))
        return (
            spark.range(1)
            .select(inline(literals))
            .selectExpr("bigint(col1) AS key", "bigint(col2) AS value")
        )

    return make_df


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    empty_df = KEYED_LAYOUT.under(spark, str(tmp_path)).read()
    assert empty_df.collect() == []
    assert empty_df.dtypes == [("key", "bigint"), ("value", "bigint")]


def test_batch_replay_is_idempotent(spark, tmp_path, rows):
    unkeyed_table, keyed_table = (
        layout.under(spark, str(tmp_path)) for layout in (UNKEYED_LAYOUT, KEYED_LAYOUT)
    )
    for batch_id in (0, 1, 1):
        unkeyed_table.append(rows((1, 5)), batch_id)
        keyed_table.accumulate(rows((1, 5)), {"value": F.sum("value")}, batch_id)
    assert_same_rows(unkeyed_table.read().collect(), [(1, 5), (1, 5)])
    assert_same_rows(keyed_table.read().collect(), [(1, 10)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = KEYED_LAYOUT.under(spark, str(tmp_path))
    table.upsert(rows((1, 1)), 0)
    with pytest.raises(Exception, match="planned failure"):
        table.upsert(
            rows((1, 2)).withColumn("value", raise_error("planned failure")), 1
        )
    assert_same_rows(table.read().collect(), [(1, 1)])
    assert table.last_batch() == 0
    assert len(list(Path(table.path).iterdir())) == 1


def test_upsert_keeps_latest_version_regardless_of_write_order(spark, tmp_path, rows):
    table = Layout(
        "newest", KEYED_LAYOUT.columns, key=("key",), newest_by=("value",)
    ).under(spark, str(tmp_path))
    table.upsert(rows((1, 9), (2, 1)))
    table.upsert(rows((1, 3), (2, 4)))
    assert_same_rows(table.read().collect(), [(1, 9), (2, 4)])


def test_compaction_preserves_upserts_and_deletes_and_bounds_directory_count(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_WIDTH", 2)
    monkeypatch.setattr(tables, "REPLACED_FOLDER_SECONDS", 0)
    table = KEYED_LAYOUT.under(spark, str(tmp_path))
    rng = random.Random(1)
    expected = {}
    for batch_id in range(18):
        upserted_key = rng.randrange(6)
        deleted_key = rng.randrange(6)
        table.upsert(
            rows((upserted_key, batch_id)), batch_id, instead_of=rows((deleted_key, 0))
        )
        expected.pop(deleted_key, None)
        expected[upserted_key] = batch_id
        assert dict(table.read().collect()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert len(list(Path(table.path).iterdir())) <= 4


def test_snapshot_remains_readable_after_100_more_batches(spark, tmp_path, rows):
    table = UNKEYED_LAYOUT.under(spark, str(tmp_path))
    table.append(rows((1, 1)), 0)
    snapshot_df = table.read()
    for batch_id in range(1, 101):
        table.append(snapshot_df, batch_id)
    assert snapshot_df.collect() == [(1, 1)]
    assert table.read().count() == 101
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 12


def test_obsolete_directories_from_previous_runs_are_listed_after_retention(
    spark, tmp_path, rows, monkeypatch
):
    for batch_id in range(18):
        KEYED_LAYOUT.under(spark, str(tmp_path)).upsert(rows((1, batch_id)), batch_id)
    table = KEYED_LAYOUT.under(spark, str(tmp_path))
    assert tables.obsolete_folders(Location(spark, table.path)) == []
    monkeypatch.setattr(tables, "REPLACED_FOLDER_SECONDS", 0)
    active_dirs = set(Path(table.path).iterdir()) - set(
        map(Path, tables.obsolete_folders(Location(spark, table.path)))
    )
    assert {directory.name for directory in active_dirs} == {
        Path(file).parent.name for file in table.read().inputFiles()
    }
    assert len(active_dirs) == 4


def test_read_shuffles_only_partitions_with_multiple_writes(
    spark, tmp_path, rows, capsys
):
    layout = Layout(
        "daily",
        "key bigint, value bigint, day date",
        key=("key",),
        time="day",
        partitioned=True,
    )
    table = layout.under(spark, str(tmp_path))
    for pairs in ([(0, 1), (1, 1)], [(1, 2), (2, 2)]):
        table.upsert(
            rows(*pairs).withColumn("day", date_from_unix_date(col("key").cast("int")))
        )
    assert_same_rows(table.read().drop("day").collect(), [(0, 1), (1, 2), (2, 2)])
    table.read().explain("formatted")
    shuffled_filter, unshuffled_filter = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert (
        "= 1970-01-02" in shuffled_filter
        and "NOT" not in shuffled_filter
        and "NOT" in unshuffled_filter
    )


def test_writer_does_not_delete_directories_created_by_other_writers(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "REPLACED_FOLDER_SECONDS", 0)
    KEYED_LAYOUT.under(spark, str(tmp_path)).upsert(
        rows((1, 1), (2, 2), (3, 3), (4, None))
    )
    table = KEYED_LAYOUT.under(spark, str(tmp_path))
    (other_writer_dir,), snapshot_df = Path(table.path).iterdir(), table.read()
    for value in (1, 2, 3):
        table.purge(col("value") == value)
    assert_same_rows(table.read().collect(), [(4, None)])
    assert other_writer_dir.exists() and snapshot_df.count() == 4


def test_pruning_ranges_cover_all_intervals_with_bounded_count():
    assert Stretches.covering([(8, 9), (0, 5), (2, 3), (6, 6)]).ranges == (
        (0, 6),
        (8, 9),
    )
    rng = random.Random(2)
    intervals = [
        (low, low + rng.randrange(50)) for low in rng.sample(range(10**5), 200)
    ] + [(10**9, 10**9)]
    ranges = Stretches.covering(intervals).ranges
    assert len(ranges) <= 32 and ranges[-1] == (10**9, 10**9)
    assert all(
        any(low <= start and end <= high for low, high in ranges)
        for start, end in intervals
    )
    assert all(a[1] < b[0] for a, b in itertools.pairwise(ranges))


def test_outlier_date_does_not_widen_pruning_to_full_history(spark):
    stored_df = spark.createDataFrame(
        [(date(year, 1, 1),) for year in (2000, 2010, 2025)], "day date"
    )
    batch_df = stored_df.filter("year(day) <> 2010")
    assert_same_rows(
        stored_df.filter(time_pruning_predicate(batch_df, "day")).collect(),
        batch_df.collect(),
    )


def _make_fake_session(conf):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        shared_folder(_make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_make_fake_session({}))
