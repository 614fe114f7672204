"""Tests for batch jobs that maintain tables: output, idempotency and failure recovery."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from gantryflow.plans.checkpoints import load
from gantryflow.plans.feed import archive_merge, replay
from gantryflow.plans.feed.decode import QUARANTINE
from gantryflow.plans.quality import duplicates
from gantryflow.session import default_settings
from gantryflow.sources.dataset import read_passages, read_table
from gantryflow.sources.streams import ParquetSource
from gantryflow.sources.text_files import read_json_lines, read_line_log, write_line_log
from gantryflow.storage.files import Location
from gantryflow.streaming.daily.checkpoint_flow import DAY_FLOW, start_day_flow
from gantryflow.streaming.runner import Job, start_foreach_batch
from tests import made_up
from tests.compare import assert_same_rows, assert_same_table, run_reference_sql


@pytest.fixture
def fail_once_before(monkeypatch):
    """Return a helper that fails the first write whose path contains a given substring, just before it commits."""

    def inject_failure(path_substring):
        original_publish = Location.publish_as

        def publish_or_fail(self, target):
            if path_substring not in target.path:
                return original_publish(self, target)
            monkeypatch.undo()
            raise RuntimeError("planned failure")

        monkeypatch.setattr(Location, "publish_as", publish_or_fail)
        return pytest.raises(RuntimeError, match="planned failure")

    return inject_failure


def test_loads_checkpoints_from_csv_files(spark, tmp_path, fail_once_before):
    input_dir = tmp_path / "deliveries"
    table_path = str(tmp_path / "cards")
    input_dir.mkdir()
    (input_dir / "b-2025-03-01.csv").write_text(
        '1,10,10\n2,20,20\n\n2,21,21,note\n3,30\n"4","40","40"\n'
    )
    (input_dir / "a-2025-03-02.csv").write_text(
        "1,11,11\r\n01,1,1\r\n,5,5\r\n6,60,,moved"
    )
    (input_dir / "undated.csv").write_text("1,0,0\n7,70,70\n")
    os.utime(input_dir / "undated.csv", (0, 0))
    initial_df = spark.createDataFrame(
        [("1", "9", "9"), ("8", "80", None)], "card string, lon string, lat string"
    )
    expected = [
        ("1", "11", "11", 1),
        ("01", "1", "1", 2),
        ("2", "21", "21", 4),
        ('"4"', '"40"', '"40"', 6),
    ]
    expected += [("6", "60", "", 4), ("7", "70", "70", 2), ("8", "80", None, None)]

    with fail_once_before("cards/"):
        load.load_checkpoints(spark, str(input_dir), table_path, initial_df)
    for input_path in (input_dir, input_dir, input_dir / "b-2025-03-01.csv"):
        table = load.load_checkpoints(spark, str(input_path), table_path, initial_df)
        assert_same_rows(
            table.read().drop("delivered_at", "file_name").collect(), expected
        )
    rejected_df = (
        load.rejected_lines_table(spark, table_path)
        .read()
        .select("line_text", "reason")
    )
    assert_same_rows(
        rejected_df.collect(), [("", "short"), ("3,30", "short"), (",5,5", "no_key")]
    )


def test_same_day_correction_takes_precedence_and_rejects_from_both_files_are_retained(
    spark, tmp_path
):
    (tmp_path / "2025-03-01-a.csv").write_text("first reject\n2,20,20\n1,10,10\n")
    (tmp_path / "2025-03-01-b.csv").write_text("second reject\n1,11,11\n")
    for suffix in "abba":
        table = load.load_checkpoints(
            spark, str(tmp_path / f"2025-03-01-{suffix}.csv"), str(tmp_path / "cards")
        )
    assert_same_rows(
        table.read().select("card", "lon").collect(), [("1", "11"), ("2", "20")]
    )
    rejected_df = (
        load.rejected_lines_table(spark, table.path).read().select("line_text")
    )
    assert_same_rows(rejected_df.collect(), [("first reject",), ("second reject",)])


def test_line_log_round_trips_edge_case_lines(spark, tmp_path):
    # Synthetic lines that would break naive quoting.
    texts = [
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "a\n",
        "\r",
        "\x00",
        "﻿1,2,3",
        "#1,2,3",
    ]
    texts += [" 1, 2 ,3 ", "%0A", "%250D%", "x" * 50_000]
    rows = [
        {"line_id": i, "delivered_at": made_up.at(i + 0.000001), "line_text": text}
        for i, text in enumerate(texts)
    ]
    lines_df = read_table(
        spark, made_up.write_tables(tmp_path, checkpoint_lines=rows), "checkpoint_lines"
    )
    write_line_log(lines_df, str(tmp_path / "log"))
    assert_same_rows(
        read_line_log(spark, str(tmp_path / "log")).collect(), lines_df.collect()
    )


def test_line_offsets_are_sequential_across_files_and_partitions(spark, tmp_path):
    for file_name, offsets in (
        ("b.json", range(3001, 4001)),
        ("a.json", range(1, 3001)),
    ):
        (tmp_path / file_name).write_text("".join(f"{offset}\n" for offset in offsets))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = (
            read_json_lines(spark, str(tmp_path), "cars")
            .select("offset_no", "payload")
            .collect()
        )
    assert_same_rows(lines, [(offset, str(offset)) for offset in range(1, 4001)])


def test_interrupted_replay_resumes_and_feeds_streaming_job(
    spark, awkward_dir, tmp_path, fail_once_before
):
    feed_df = read_table(spark, awkward_dir, "passage_feed")
    output_dir = str(tmp_path / "replay")
    for failing_path in ("positions/", "lines/"):
        with fail_once_before(failing_path):
            replay.replay(feed_df, output_dir, offsets_per_step=100)
    for _ in range(2):
        replay.replay(feed_df, output_dir, offsets_per_step=100)

    lines_table = replay.LINES.under(spark, output_dir)
    expected = run_reference_sql(awkward_dir, "feed_replay_job")
    assert lines_table.last_batch() == 2
    assert_same_table(lines_table.read().select(expected.column_names), expected)
    for file in Path(lines_table.path).rglob("*.parquet"):
        sort_keys = [
            (row["topic"], row["partition_no"], row["offset_no"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)

    job = Job(
        ParquetSource(lines_table.path),
        str(tmp_path / "output"),
        str(tmp_path / "state"),
        drain=True,
    )
    start_day_flow(spark, job).awaitTermination()
    total_flow = sum(
        row.flux for row in DAY_FLOW.under(spark, job.output).read().collect()
    )
    assert (
        total_flow + QUARANTINE.under(spark, job.output).read().count()
        == expected.num_rows
    )


def test_large_replay_preserves_offset_order_with_one_file_per_batch(spark, tmp_path):
    feed_df = spark.range(600_000).selectExpr(
        "id AS msg_id", "'main' AS topic", "0 AS partition_no", "id AS offset_no"
    )
    feed_df = feed_df.withColumns(
        {"arrived_at": current_timestamp(), "payload": lit("{}")}
    )
    replay.replay(feed_df, str(tmp_path), resume_after=-1, offsets_per_step=400_000)
    source = ParquetSource(
        replay.LINES.under(spark, str(tmp_path)).path, files_per_batch=1
    )
    job = Job(source, str(tmp_path / "output"), str(tmp_path / "state"), drain=True)
    offset_ranges = []

    def record_offset_range(batch_df, _):
        offset_ranges.append(
            batch_df.agg(F.min("offset_no"), F.max("offset_no") + 1).first()
        )

    start_foreach_batch(
        source.stream(spark), job, "consumer", record_offset_range, reused=False
    ).awaitTermination()
    start_offsets, end_offsets = zip(*offset_ranges)
    assert len(offset_ranges) > 2
    assert (0, *end_offsets) == (*start_offsets, 600_000)


def test_replay_pushes_down_offset_filters(spark, sample_dir, capsys):
    offsets_df = spark.createDataFrame(
        [("main", 0, 31_234, 7)], replay.POSITIONS.columns
    )
    replay.pending_lines(
        read_table(spark, sample_dir, "passage_feed"), offsets_df, 27_133
    ).explain("formatted")
    pushed_filters = next(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThan(offset_no,27133)" in pushed_filters
        and "GreaterThan(offset_no,31234)" in pushed_filters
    )


def test_merge_feed_is_idempotent_and_preserves_existing_files(
    spark, awkward_dir, tmp_path, fail_once_before
):
    feed_df = read_table(spark, awkward_dir, "passage_feed")
    archive = archive_merge.RECORDS.under(spark, str(tmp_path))
    archive.append(archive_merge.passages_to_records(read_passages(spark, awkward_dir)))
    initial_files = set(archive.read().inputFiles())
    assert all("/day=" in file for file in initial_files)

    with fail_once_before("records/"):
        archive_merge.merge_feed(feed_df, str(tmp_path))
    assert_same_table(
        archive_merge.merge_feed(feed_df, str(tmp_path)),
        run_reference_sql(awkward_dir, "archive_merge_feed"),
    )
    assert {
        row.inserted
        for row in archive_merge.merge_feed(feed_df, str(tmp_path)).collect()
    } == {0}
    assert initial_files < set(archive.read().inputFiles())
    assert_same_table(
        QUARANTINE.under(spark, str(tmp_path)).read(),
        run_reference_sql(awkward_dir, "feed_quarantine"),
    )


def test_deduplication_accounts_for_every_passage(
    spark, awkward_dir, tmp_path, fail_once_before
):
    passages_df = read_passages(spark, awkward_dir)
    with fail_once_before("/crossings/"):
        duplicates.write_crossings(passages_df, str(tmp_path))
    crossings_df = duplicates.write_crossings(passages_df, str(tmp_path)).read()
    rejected_df = duplicates.UNUSABLE.under(spark, str(tmp_path)).read()
    assert (
        sum(row.read_count for row in crossings_df.collect())
        + rejected_df.distinct().count()
        == passages_df.distinct().count()
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "no_plate",
        "no_card",
        "bad_time",
    }
    assert (
        duplicates.deduplicate_crossings(
            passages_df.join(crossings_df, "passage_id", "left_semi")
        ).count()
        == crossings_df.count()
    )
