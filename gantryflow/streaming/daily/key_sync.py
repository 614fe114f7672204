"""Incrementally sync daily counts and plate sets to a dashboard, deleting keys as they expire.

The changelog is append-only, so a sync is emitted only once it is complete: a later message must have arrived, and
all of the sync's messages that were in the source at job start must have been read. A backlog can therefore be read in
any order and with any batch boundaries. A message received after its sync was emitted counts toward the next one.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.plans.exports.key_changes import (
    COUNTER_KEY,
    MEMBER_KEY,
    SYNC_SECONDS,
    build_counter_timelines,
    next_sync_second,
    build_key_changes,
    find_new_members,
)
from gantryflow.plans.feed import decode
from gantryflow.storage.pruning import time_pruning_predicate
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import cached, stage_as_parquet
from gantryflow.streaming.runner import Job, start_foreach_batch

KEY_CHANGES = Layout(
    "key_changes",
    "sync_at timestamp, result_key string, action string, member string, result_value string",
    followed=True,
)
# Rejected messages have a null day and only advance the arrival-time watermark.
_INBOX = Layout(
    "inbox",
    "sync_s bigint, arrived_at timestamp, day date, card bigint, road_id bigint, car string",
    time="sync_s",
)
_MEMBERS = Layout(
    "members",
    "day date, road_id bigint, car string, sync_s bigint",
    time="day",
    partitioned=True,
)
_COUNTERS = Layout(
    "counters",
    "day date, of_road boolean, place bigint, sync_s bigint, value bigint, gone_s bigint",
    key=COUNTER_KEY,
    time="day",
)
_DELIVERY = Layout(
    "delivery",
    "scope string, after_s bigint, until_s bigint, separator string",
    key=("scope",),
)

_MIN_EPOCH_SECOND = -(10**15)


class _DeliveryRange(NamedTuple):
    """The range of sync times a batch emits: ``(after_s, until_s]``, in epoch seconds."""

    after_s: int
    until_s: int
    separator: str


class _SyncTables:
    """State and output tables of a sync job. Counters are committed last, so the other tables never lag behind them."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.inbox = _INBOX.under(spark, output)
        self.changes = KEY_CHANGES.under(spark, output)
        self._members = _MEMBERS.under(spark, output)
        self._counters = _COUNTERS.under(spark, output)
        self._delivery = _DELIVERY.under(spark, output)

    def last_delivery(self) -> _DeliveryRange | None:
        """Return the delivery range planned for the latest batch, if any."""
        return (
            None
            if self._delivery.is_new()
            else _DeliveryRange(*self._delivery.read().drop("scope").first())
        )

    def plan(
        self, previous: _DeliveryRange, backlog: DataFrame, batch_id: int
    ) -> _DeliveryRange:
        """Persist and return the range of newly completed syncs. A replayed batch gets the same range."""
        if batch_id <= self._delivery.last_batch():
            return previous
        received = self.inbox.read(col("sync_s") > previous.until_s).select(
            next_sync_second(), lit(-1)
        )
        pending = backlog.union(received).filter(col("due_s") > previous.until_s)
        unread = pending.groupBy("due_s").agg(F.sum("count").alias("unread"))
        (first_open_s,) = unread.agg(
            least(F.min(when(col("unread") > 0, col("due_s"))), F.max("due_s"))
        ).first()
        until_s = (
            previous.until_s if first_open_s is None else first_open_s - SYNC_SECONDS
        )
        delivery = _DeliveryRange(previous.until_s, until_s, previous.separator)
        row = {
            name: lit(value)
            for name, value in {"scope": "job", **delivery._asdict()}.items()
        }
        self._delivery.upsert(
            self._spark.range(1, numPartitions=1).withColumns(row), batch_id
        )
        return delivery

    def send(self, delivery: _DeliveryRange, batch_id: int) -> None:
        """Append the changes for a delivery range. Reads state only for unexpired counters and affected days."""
        messages = self._messages(delivery)
        day_filter = time_pruning_predicate(messages, "day")
        existing_members = self._members.read(
            day_filter, matching=messages.select(*MEMBER_KEY)
        )
        self._members.append(find_new_members(messages, existing_members), batch_id)
        counters = self._counters.read(day_filter | (col("gone_s") > delivery.after_s))
        with cached(
            build_counter_timelines(
                messages, self._members.written_by(batch_id), counters
            )
        ) as timelines:
            changes = build_key_changes(
                timelines, self._members.read(day_filter), *delivery
            )
            self.changes.append(changes.orderBy("sync_at"), batch_id)
            is_latest = col("next_s").isNull() & (col("sync_s") > delivery.after_s)
            self._counters.upsert(timelines.filter(is_latest), batch_id)

    def sent_and_waiting(self) -> DataFrame:
        """Return the stored changes up to the counters' latest sync, plus pending changes derived from the inbox."""
        counters = self._counters.read()
        previous = self.last_delivery()
        (after_s,) = counters.agg(
            coalesce(F.max("sync_s"), lit(_MIN_EPOCH_SECOND))
        ).first()
        (until_s,) = (
            self.inbox.read(col("sync_s") > after_s).agg(F.max("sync_s")).first()
        )
        if previous is None or until_s is None:
            return self.changes.read()
        delivery = _DeliveryRange(after_s, until_s, previous.separator)
        messages = self._messages(delivery)
        members = self._members.read(
            time_pruning_predicate(messages, "day") & (col("sync_s") <= after_s)
        )
        new_members = find_new_members(messages, members)
        pending = build_key_changes(
            build_counter_timelines(messages, new_members, counters),
            members.unionByName(new_members),
            *delivery,
        )
        return self.changes.read(unix_seconds("sync_at") <= after_s).union(pending)

    def _messages(self, delivery: _DeliveryRange) -> DataFrame:
        return self.inbox.read(
            col("sync_s").between(delivery.after_s + 1, delivery.until_s)
            & usable.all_not_null("day")
        )


def start_key_sync(
    spark: SparkSession, job: Job, separator: str = ":"
) -> StreamingQuery:
    """Append the feed's completed syncs to ``KEY_CHANGES`` in order, for the store's loader to consume."""
    tables = _SyncTables(spark, job.output)
    quarantine = decode.QUARANTINE.under(spark, job.output)
    empty_delivery = _DeliveryRange(_MIN_EPOCH_SECOND, _MIN_EPOCH_SECOND, separator)
    pending = job.source.stored(spark)
    if saved_delivery := tables.last_delivery():
        if saved_delivery.separator != separator:
            raise ValueError(
                f"the keys in {job.output} were sent with the separator {saved_delivery.separator!r}"
            )
        if saved_delivery != empty_delivery:
            pending = pending.filter(
                col("arrived_at") >= timestamp_seconds(lit(saved_delivery.until_s))
            )
    backlog = stage_as_parquet(
        pending.groupBy(next_sync_second().alias("due_s")).count()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = tables.last_delivery() or empty_delivery
        sync_s = greatest(next_sync_second(), lit(previous.until_s + SYNC_SECONDS))
        day = when(col("_reject").isNull(), clock.to_local_date("time", job.time_zone))
        tables.inbox.append(
            batch_df.withColumns({"sync_s": sync_s, "day": day}), batch_id
        )
        delivery = tables.plan(previous, backlog, batch_id)
        if delivery.after_s < delivery.until_s:
            tables.send(delivery, batch_id)
        _, rejects = decode.split_rejects(batch_df)
        if not rejects.isEmpty():
            quarantine.append(rejects, batch_id)

    messages = decode.decode_with_rejects(
        job.source.stream(spark), ["arrived_at", "time", "card", "road_id", "car"]
    )
    return start_foreach_batch(messages, job, "key_sync", write_batch)


def read_key_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the changelog written by :func:`start_key_sync`, plus the changes so far for pending syncs."""
    return _SyncTables(spark, output).sent_and_waiting()


def dashboard_key_sync_job(
    spark: SparkSession, data_dir: str, separator: str = ":"
) -> DataFrame:
    """Build a changelog, including expirations, that keeps a dashboard's daily counts and plate sets up to date.

    Streams the stored feed through :func:`start_key_sync`. Returns one row per change at each ``sync_at``; syncs occur
    every five seconds until just after the last arrival. ``action`` is ``set`` for a count's new ``result_value``,
    ``add`` for a set's new ``member``, and ``delete`` for a key with no messages in 24 hours. A deleted key is
    restored in full on its next message.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    start_key_sync(spark, job, separator).awaitTermination()
    return read_key_changes(spark, job.output)
