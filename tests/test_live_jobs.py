"""Tests for streaming jobs under changing conditions: watchlist and table updates, day cutoffs, counter expiry."""

import dataclasses
import itertools
import json
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gantryflow.plans.checkpoints.load import read_current_checkpoints, load_checkpoints
from gantryflow.sources import schemas
from gantryflow.sources.streams import KafkaSource, ParquetSource, feed_from_kafka
from gantryflow.streaming.daily import (
    checkpoint_flow,
    expiring_counters,
    late_cutoff,
    road_vehicles,
)
from gantryflow.streaming.feed import intake, passage_index, resend_filter
from gantryflow.streaming.runner import Job
from gantryflow.streaming.vehicles import trips, watchlist_monitor
from gantryflow.streaming.windows import road_speed, window_flow
from tests.compare import assert_same_rows
from tests.made_up import (
    DAY,
    HOUR,
    MONDAY_EPOCH_SECONDS,
    at,
    make_message,
    make_passage,
    make_raw_message,
    write_rows,
)


class StreamingJobHarness:
    """Manage a streaming job's directories and feed it input one file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.numbers = itertools.count()
        (folder / "input").mkdir()
        source = ParquetSource(str(folder / "input"), schemas.TABLES[table])
        self.job = Job(
            source, str(folder / "output"), str(folder / "state"), drain=True
        )

    def send(self, *rows):
        write_rows(
            self.folder / "input" / f"{next(self.numbers)}.parquet",
            self.table,
            list(rows),
        )

    def run(self, start_query, *rows):
        self.send(*rows)
        start_query(self.spark, self.job).awaitTermination()

    def rows(self, layout, *columns):
        return sorted(
            map(
                tuple,
                layout.under(self.spark, self.job.output)
                .read()
                .selectExpr(*columns)
                .collect(),
            )
        )

    def deliver(self, filename, csv_text):
        (self.folder / filename).write_text(csv_text)
        return load_checkpoints(
            self.spark, str(self.folder / filename), str(self.folder / "cards")
        ).path


@pytest.fixture
def feed(spark, tmp_path):
    yield StreamingJobHarness(spark, tmp_path, "passage_feed")
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def stored(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path, "passages")


def test_running_monitor_picks_up_watchlist_updates(spark, feed):
    watchlist_path = feed.folder / "watchlist" / "plates.parquet"
    write_rows(watchlist_path, "watchlist", [{"car": "A"}])
    job = dataclasses.replace(feed.job, drain=False, batch_seconds=1)
    query = watchlist_monitor.start_watchlist_monitor(
        spark, job, str(watchlist_path.parent)
    )
    feed.send(make_message(1, car="A"), make_message(2, car="B"))
    query.processAllAvailable()
    write_rows(watchlist_path, "watchlist", [{"car": "B"}])
    feed.send(make_message(3, car="A"), make_message(4, car="B"))
    query.processAllAvailable()
    hits = feed.rows(watchlist_monitor.HISTORY, "msg_id", "record")
    assert [(msg_id, json.loads(record)["car"]) for msg_id, record in hits] == [
        (1, "A"),
        (4, "B"),
    ]


def test_running_index_picks_up_checkpoint_updates_and_retry_recovers_held_messages(
    spark, feed, capfd
):
    checkpoints_path = feed.deliver("2025-03-01.csv", "1,10,20\n3,east,north\n")
    job = dataclasses.replace(feed.job, drain=False, batch_seconds=1)
    query = passage_index.start_passage_index(
        spark, job, checkpoints_path, preview_rows=5
    )
    feed.send(
        make_message(1, card=2),
        make_message(2, card=1),
        make_message(3, car="B", card=2),
        make_message(4, car=None),
        make_message(5, card=3),
    )
    query.processAllAvailable()
    feed.deliver("2025-03-02.csv", "2,30,40\n")
    feed.send(make_message(6, car="C", card=2))
    query.processAllAvailable()
    query.stop()
    assert f"C_{MONDAY_EPOCH_SECONDS}" in capfd.readouterr().out
    assert feed.rows(passage_index.DOCUMENTS, "car", "location") == [
        ("A", [10.0, 20.0]),
        ("C", [30.0, 40.0]),
    ]
    expected_held = [
        (1, "missing"),
        (3, "missing"),
        (4, "no_plate"),
        (5, "bad_coordinates"),
    ]
    assert feed.rows(passage_index.HELD_MESSAGES, "msg_id", "reason") == expected_held

    for expected in ([(1, True), (3, True), (5, False)], [(5, False)]):
        retried_df = passage_index.retry_held_messages(
            read_current_checkpoints(spark, checkpoints_path), job.output
        )
        assert_same_rows(retried_df.select("msg_id", "recovered").collect(), expected)
        assert feed.rows(passage_index.DOCUMENTS, "car", "msg_id") == [
            ("A", 2),
            ("B", 3),
            ("C", 6),
        ]
        assert (
            feed.rows(passage_index.HELD_MESSAGES, "msg_id", "reason")
            == expected_held[2:]
        )


def test_strict_index_fails_until_missing_checkpoint_is_loaded(spark, feed):
    checkpoints_path = feed.deliver("2025-03-01.csv", "1,10,20\n")
    feed.send(make_message(1), make_message(2, car="B", card=2))
    with pytest.raises(StreamingQueryException, match="message 2 at card 2: missing"):
        passage_index.start_passage_index(
            spark, feed.job, checkpoints_path, strict=True
        ).awaitTermination()
    assert feed.rows(passage_index.DOCUMENTS, "car") == []
    feed.deliver("2025-03-02.csv", "2,30,40\n")
    passage_index.start_passage_index(
        spark, feed.job, checkpoints_path, strict=True
    ).awaitTermination()
    assert feed.rows(passage_index.DOCUMENTS, "car") == [("A",), ("B",)]


def test_day_flow_uses_local_dates_and_late_messages_refresh_ttl(feed):
    feed.job = dataclasses.replace(feed.job, time_zone="Asia/Shanghai")
    midnight = MONDAY_EPOCH_SECONDS + 16 * HOUR
    feed.run(
        checkpoint_flow.start_day_flow,
        make_message(1, midnight - 1),
        make_message(2, midnight),
    )
    feed.run(
        checkpoint_flow.start_day_flow,
        make_message(3, midnight + 30 * DAY, time=midnight - 1),
    )
    assert feed.rows(
        checkpoint_flow.DAY_FLOW, "day", "flux", "unix_seconds(expires_at)"
    ) == [
        ("2025-03-03", 2, midnight + 31 * DAY),
        ("2025-03-04", 1, midnight + DAY),
    ]


def test_plate_arriving_a_month_late_is_counted_once_without_state_store(feed):
    month_later = MONDAY_EPOCH_SECONDS + 30 * DAY
    feed.run(
        road_vehicles.start_day_vehicles,
        make_message(1, MONDAY_EPOCH_SECONDS),
        make_message(2, MONDAY_EPOCH_SECONDS, time=4_000_000_000),
    )
    feed.run(road_vehicles.start_day_vehicles, make_message(3, month_later))
    late_messages = (
        make_message(4 + i, month_later, car=car, time=MONDAY_EPOCH_SECONDS)
        for i, car in enumerate("ABB")
    )
    feed.run(road_vehicles.start_day_vehicles, *late_messages)
    expected = [("2025-03-03", 2), ("2025-04-02", 1), ("2096-10-02", 1)]
    assert feed.rows(road_vehicles.DAY_VEHICLES, "day", "flux") == expected
    assert not (feed.folder / "state" / "state").exists()


@pytest.mark.parametrize("batch_seconds", [1, 5, 60])
def test_watchlist_hits_are_independent_of_batch_interval(feed, batch_seconds):
    edits = [("A", "remove", 30), ("B", "remove", 3), ("C", "add", 4), ("D", "add", 5)]
    columns = "change_id", "car", "change_kind", "changed_at"
    changes = [
        dict(zip(columns, (change_id, *edit, at(MONDAY_EPOCH_SECONDS + offset_s))))
        for change_id, (*edit, offset_s) in enumerate(edits)
    ]
    write_rows(feed.folder / "list.parquet", "watchlist", [{"car": "A"}, {"car": "B"}])
    write_rows(feed.folder / "changes.parquet", "watchlist_changes", changes)
    watchlist_paths = {
        "watchlist": str(feed.folder / "list.parquet"),
        "changes": str(feed.folder / "changes.parquet"),
    }
    feed.job = dataclasses.replace(feed.job, batch_seconds=batch_seconds)
    messages = (
        make_message(msg_id, MONDAY_EPOCH_SECONDS + 1, car=car)
        for msg_id, car in enumerate("ABCD")
    )
    feed.run(
        partial(watchlist_monitor.start_watchlist_monitor, **watchlist_paths), *messages
    )
    assert feed.rows(watchlist_monitor.HISTORY, "car") == [("A",), ("C",)]


def test_mean_of_extreme_speeds_does_not_overflow(feed):
    feed.run(
        road_speed.start_window_speed,
        make_message(1, speed=1e308),
        make_message(2, speed=1e308),
    )
    feed.run(
        road_speed.start_window_speed,
        make_message(3, speed=1e308),
        make_message(4, speed=50.0),
    )
    assert_same_rows(
        feed.rows(road_speed.WINDOW_SPEED, "avg_speed"), [(0.75e308,)] * 60
    )


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_duplicate_is_dropped_when_read_after_days_of_newer_messages(
    feed, files_per_batch
):
    source = dataclasses.replace(feed.job.source, files_per_batch=files_per_batch)
    feed.job = dataclasses.replace(feed.job, source=source)
    for msg_id in range(9):
        feed.send(make_message(msg_id, MONDAY_EPOCH_SECONDS + msg_id * 15 * HOUR))
    feed.run(
        resend_filter.start_resend_filter,
        *(
            make_message(msg_id, MONDAY_EPOCH_SECONDS + 60, time=MONDAY_EPOCH_SECONDS)
            for msg_id in (9, 10)
        ),
    )
    assert feed.rows(resend_filter.PASSED_MESSAGES, "msg_id") == [
        (msg_id,) for msg_id in range(9)
    ]
    assert feed.rows(resend_filter.DROPPED_DUPLICATES, "copies") == [(2,)]


def test_idle_checkpoint_windows_are_zero_filled_across_restart(feed):
    feed.run(
        window_flow.start_window_flow, make_message(1, MONDAY_EPOCH_SECONDS, card=1)
    )
    feed.run(
        window_flow.start_window_flow,
        make_message(2, MONDAY_EPOCH_SECONDS + 120, card=2),
    )
    rows = feed.rows(window_flow.WINDOW_FLOW, "card", "window_end", "flux")
    idle_checkpoint_rows = [
        (1, f"2025-03-03:00:0{minute}", int(minute <= 5)) for minute in range(1, 8)
    ]
    assert rows == idle_checkpoint_rows + [
        (2, f"2025-03-03:00:0{minute}", 1) for minute in range(3, 8)
    ]


def test_road_speeds_expire_one_day_after_window_end(feed):
    feed.run(road_speed.start_window_speed, make_message(1, speed=10.0))
    feed.run(road_speed.start_window_speed, make_message(2, speed=20.0))
    ttl_expr = "unix_seconds(expires_at) - window_end_s"
    assert (
        feed.rows(road_speed.WINDOW_SPEED, "avg_speed", ttl_expr) == [(15.0, DAY)] * 60
    )


def test_each_duplicate_refreshes_deduplication_ttl(feed):
    for msg_id, delay in enumerate([0, DAY - 1, 2 * DAY - 2, 3 * DAY - 2]):
        feed.run(
            resend_filter.start_resend_filter,
            make_message(
                msg_id, MONDAY_EPOCH_SECONDS + delay, time=MONDAY_EPOCH_SECONDS
            ),
        )
    assert feed.rows(resend_filter.PASSED_MESSAGES, "msg_id") == [(0,), (3,)]


def test_late_rows_go_to_side_table_after_day_closes(stored):
    stored.run(late_cutoff.start_closing_flow, make_passage(1))
    assert stored.rows(late_cutoff.CLOSING_FLOW, "card", "closed") == [(1, False)]
    stored.run(
        late_cutoff.start_closing_flow,
        make_passage(2, card=2, arrived_at=at(MONDAY_EPOCH_SECONDS + 2 * DAY)),
    )
    counts = stored.rows(late_cutoff.CLOSING_FLOW, "card", "flux", "too_late", "closed")
    assert counts == [(1, 1, 0, True), (2, 0, 1, True)]
    assert stored.rows(late_cutoff.LATE_PASSAGES, "passage_id") == [(2,)]


def test_expired_counter_is_purged_and_reset(stored):
    start_query = expiring_counters.start_expiring_counters
    columns = ("card", "flux", "lost_flux")
    stored.run(start_query, make_passage(1), make_passage(2))
    stored.run(start_query, make_passage(3, card=2, time_s=MONDAY_EPOCH_SECONDS + DAY))
    assert stored.rows(expiring_counters.LIVE_COUNTERS, *columns) == [(2, 1, 0)]
    stored.run(
        start_query, make_passage(4, arrived_at=at(MONDAY_EPOCH_SECONDS + DAY + 1))
    )
    assert stored.rows(expiring_counters.LIVE_COUNTERS, *columns) == [
        (1, 1, 2),
        (2, 1, 0),
    ]


def test_late_row_merges_two_trips(stored):
    stored.run(
        trips.start_trips,
        make_passage(1, card=1),
        make_passage(2, card=3, time_s=MONDAY_EPOCH_SECONDS + 3600),
    )
    assert stored.rows(trips.TRIPS, "route") == [([1],), ([3],)]
    stored.run(
        trips.start_trips,
        make_passage(
            3,
            card=2,
            time_s=MONDAY_EPOCH_SECONDS + 1800,
            arrived_at=at(MONDAY_EPOCH_SECONDS + 9 * DAY),
        ),
    )
    assert stored.rows(trips.TRIPS, "route") == [([1, 2, 3],)]


@pytest.mark.parametrize("replaced", ["state", "output"])
def test_mismatched_output_and_state_are_rejected(spark, feed, replaced):
    feed.run(intake.start_quarantine, make_message(1))
    with pytest.raises(ValueError, match="not written with the state"):
        intake.start_quarantine(
            spark,
            dataclasses.replace(feed.job, **{replaced: str(feed.folder / "fresh")}),
        )


def test_only_configured_topics_are_read(feed):
    feed.job = dataclasses.replace(
        feed.job, source=dataclasses.replace(feed.job.source, topics=("a", "b"))
    )
    feed.run(
        intake.start_quarantine,
        *(
            make_raw_message(msg_id, MONDAY_EPOCH_SECONDS, "", topic)
            for msg_id, topic in enumerate("abc")
        ),
    )
    assert feed.rows(intake.QUARANTINE, "topic") == [("a",), ("b",)]


def test_kafka_records_convert_to_feed_messages_with_ordered_unique_ids(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 2**40)
        for topic in ("a", "b")
        for partition in (0, 9000)
    ]
    kafka_df = spark.createDataFrame(
        [
            (*position, datetime(2025, 3, 3), '{"car":"汀"}'.encode())
            for position in positions
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = feed_from_kafka(kafka_df, ["a", "b"])
    assert ", ".join(" ".join(column) for column in messages_df.dtypes) == schemas.FEED
    ids = [row.msg_id for row in messages_df.collect()]
    assert ids == sorted(set(ids))
    assert messages_df.first().payload == '{"car":"汀"}'
    options = KafkaSource("broker:9092", ("a", "b")).options(cores=4)
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "earliest")
