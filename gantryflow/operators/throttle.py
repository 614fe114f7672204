"""Throttles events: an event is emitted only if a cooldown has elapsed since the last emitted one.

Each decision depends on the previous one, which a window function cannot express. Instead, each event points to the
event that would be emitted after it, and the chains are resolved by pointer doubling. Every long idle gap starts a new
chain, so the number of iterations is logarithmic in the longest burst, and no task holds more than three cooldown
periods of a key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lead, lit, struct, when

from gantryflow.functions import clock
from gantryflow.storage.workspace import stage_as_parquet


def throttle(events: DataFrame, key: str, cooldown: int) -> DataFrame:
    """Keep each key's first event, then each earliest event at least ``cooldown`` after the last one kept.

    The input must have distinct (``key``, ``at``) rows. Every iteration doubles both the pointer distance and the
    resolved part of each chain. Events with no incoming pointer cannot be on the rest of a chain and are pruned.
    """
    pointers = stage_as_parquet(_build_successor_pointers(events, key, cooldown))
    on_chain = col("on_chain")
    while not pointers.filter(on_chain & col("to").isNotNull()).isEmpty():
        targets = pointers.groupBy(key, col("to").alias("at")).agg(
            F.max(on_chain).alias("reached")
        )
        next_hops = pointers.select(
            key, col("at").alias("to"), col("to").alias("beyond")
        )
        pointers = stage_as_parquet(
            pointers.join(targets, [key, "at"], "left")
            .filter(on_chain | col("reached").isNotNull())
            .join(next_hops, [key, "to"], "left")
            .select(
                key,
                "at",
                col("beyond").alias("to"),
                (on_chain | col("reached")).alias("on_chain"),
            )
        )
    return pointers.filter(on_chain).select(key, "at")


def _build_successor_pointers(events: DataFrame, key: str, cooldown: int) -> DataFrame:
    """Return each event with its successor (``to``), flagging the first event after an empty slot as ``on_chain``.

    Time slots are one cooldown wide. An event's cooldown ends in the next slot, which also gets copies of the events in
    the slot after it. If neither contains a successor, the next event follows an empty slot and needs no pointer.
    """

    def build_marker(slot_offset: int, role: str) -> Column:
        sort_time = col("at") + (cooldown if role == "end_of_pause" else 0)
        slot = clock.slot("at", cooldown) + slot_offset
        return struct(
            slot.alias("slot"), sort_time.alias("place"), lit(role).alias("role")
        )

    markers = events.select(
        key,
        "at",
        inline(
            array(
                build_marker(0, "event"),
                build_marker(-1, "lent"),
                build_marker(1, "end_of_pause"),
            )
        ),
    )
    is_cooldown_end = col("role") == "end_of_pause"
    desc_window = Window.partitionBy(key, "slot").orderBy(
        desc("place"), is_cooldown_end
    )
    running_window, full_window = (
        desc_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    successor = when(
        is_cooldown_end, F.min(when(~is_cooldown_end, col("at"))).over(running_window)
    )
    is_chain_start = (
        (col("role") == "event")
        & lead("at").over(desc_window).isNull()
        & ~F.max(is_cooldown_end).over(full_window)
    )
    annotated = markers.withColumns({"to": successor, "on_chain": is_chain_start})
    return annotated.groupBy(key, "at").agg(
        F.min("to").alias("to"), F.max("on_chain").alias("on_chain")
    )
