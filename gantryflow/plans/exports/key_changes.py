"""Compute the changelog between syncs of a key-value store of daily counts and plate sets.

A sync runs every five seconds and covers the messages that arrived before it. The store is never materialized.
Messages are aggregated per counter and sync, and each counter's value, expiry and recreation are derived from that
timeline. A timeline has at most one row per sync, regardless of message volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
)

from gantryflow.functions import clock, usable
from gantryflow.plans.exports.key_values import (
    card_count_key,
    road_count_key,
    road_set_key,
)

SYNC_SECONDS = 5

# A counter tracks a road's distinct plates if ``of_road`` is true, and a checkpoint's messages otherwise.
COUNTER_KEY = ("day", "of_road", "place")
MEMBER_KEY = ["day", "road_id", "car"]


def next_sync_second() -> Column:
    """Return the epoch second of the first sync after ``arrived_at``."""
    return clock.slot_start(clock.arrival_second(), SYNC_SECONDS) + SYNC_SECONDS


def find_new_members(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Return the plates not yet in ``members`` for their road and day, each with its earliest ``sync_s``."""
    first_visits = (
        messages.filter(usable.all_not_null("car"))
        .groupBy(*MEMBER_KEY)
        .agg(F.min("sync_s").alias("sync_s"))
    )
    return first_visits.join(members, MEMBER_KEY, "left_anti")


def build_counter_timelines(
    messages: DataFrame, new_members: DataFrame, counters: DataFrame
) -> DataFrame:
    """Return the previous state of ``counters``, plus one row per counter and sync in which ``messages`` update it.

    Each row has the counter's ``value``, the sync at which it is due to expire (``gone_s``) and the next sync
    that updates it (``next_s``). ``returns`` flags a counter recreated after expiry. ``new_members`` is the
    output of :func:`find_new_members`.
    """
    expiry_us = unix_micros(clock.expiration_time("arrived_at"))
    rounded_expiry_s = (
        -clock.slot(-expiry_us, SYNC_SECONDS * clock.MICROS_PER_SECOND) * SYNC_SECONDS
    )
    expiry_s = greatest(rounded_expiry_s, col("sync_s") + SYNC_SECONDS)
    updates = (
        counters.select(*COUNTER_KEY, "sync_s", col("value").alias("gain"), "gone_s")
        .union(messages.select("day", lit(False), "card", "sync_s", lit(1), expiry_s))
        .union(
            messages.filter(usable.all_not_null("car")).select(
                "day", lit(True), "road_id", "sync_s", lit(0), expiry_s
            )
        )
        .union(
            new_members.select("day", lit(True), "road_id", "sync_s", lit(1), lit(None))
        )
        .groupBy(*COUNTER_KEY, "sync_s")
        .agg(F.sum("gain").alias("gain"), F.max("gone_s").alias("gone_s"))
    )
    counter_window = Window.partitionBy(*COUNTER_KEY).orderBy("sync_s")
    running_window, preceding_window = (
        counter_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    return updates.withColumns(
        {
            "value": F.sum("gain").over(running_window),
            "gone_s": F.max("gone_s").over(running_window),
            "next_s": lead("sync_s").over(counter_window),
            "returns": F.max("gone_s").over(preceding_window) < col("sync_s"),
        }
    )


def build_key_changes(
    timelines: DataFrame, members: DataFrame, after_s: int, until_s: int, separator: str
) -> DataFrame:
    """Return the changes for syncs in ``(after_s, until_s]``. ``members`` must contain every affected set in full."""
    sync_s = col("sync_s")
    expiry_s = col("gone_s")
    is_road = col("of_road")
    counters = timelines.withColumns({"card": col("place"), "road_id": col("place")})
    count_key = when(is_road, road_count_key(separator)).otherwise(
        card_count_key(separator)
    )
    set_key = road_set_key(separator)
    null_string = lit(None).cast("string")

    changed = counters.filter((sync_s > after_s) & ((col("gain") > 0) | col("returns")))
    expired = counters.filter(
        (expiry_s > after_s) & (expiry_s < coalesce("next_s", lit(until_s + 1)))
    )
    keys_to_delete = array_compact(array(count_key, when(is_road, set_key)))
    recreated_sets = counters.filter(is_road & col("returns")).select(
        "day", "road_id", sync_s.alias("back_s")
    )
    restored_members = members.join(recreated_sets, ["day", "road_id"]).filter(
        sync_s < col("back_s")
    )
    return (
        changed.select(
            sync_s, count_key, lit("set"), null_string, col("value").cast("string")
        )
        .union(
            members.filter(sync_s > after_s).select(
                sync_s, set_key, lit("add"), "car", null_string
            )
        )
        .union(
            restored_members.select("back_s", set_key, lit("add"), "car", null_string)
        )
        .union(
            expired.select(
                expiry_s,
                explode(keys_to_delete),
                lit("delete"),
                null_string,
                null_string,
            )
        )
        .toDF("sync_at", "result_key", "action", "member", "result_value")
        .withColumn("sync_at", timestamp_seconds("sync_at"))
    )
