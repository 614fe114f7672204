"""Temporal operators: version history (SCD Type 2) and as-of joins.

The operators take *states*: rows with the keys, ``valid_from`` and a non-null ``state``, at most one per
key and timestamp. A null ``valid_from`` means no lower bound. Each key's history is partitioned by minute so that
it can be sorted in parallel, and only one summary row per minute goes through the per-key window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from gantryflow.functions import clock
from gantryflow.storage.workspace import stage_as_parquet

_MIN_MINUTE_SENTINEL = -(2**62)
_MAX_TIME_SENTINEL = 2**62


def _minute_bucket(timestamp: Column | str) -> Column:
    return coalesce(
        clock.slot(unix_seconds(timestamp), clock.MINUTE), lit(_MIN_MINUTE_SENTINEL)
    )


def build_version_history(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate states for each key, and add ``version_no`` and ``valid_to``."""
    partition_cols = [*keys, "_minute"]
    minute_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    local_versions = (
        states.withColumn("_minute", _minute_bucket("valid_from"))
        .withColumn("_same", col("state").eqNullSafe(lag("state").over(minute_window)))
        .filter(~col("_same"))
        .withColumns(
            {
                "_no": row_number().over(minute_window),
                "_next": lead("valid_from").over(minute_window),
            }
        )
    )
    minute_summaries = local_versions.groupBy(*partition_cols).agg(
        min_by(struct("state", "valid_from", "_next"), "_no").alias("first"),
        max_by("state", "_no").alias("last"),
        count("*").alias("size"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_minute")
    later_minutes = (
        Window.partitionBy(*keys)
        .orderBy(desc("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_change = when(col("_repeats") == 1, col("first._next")).otherwise(
        col("first.valid_from")
    )
    minute_offsets = minute_summaries.withColumn(
        "_repeats",
        col("first.state").eqNullSafe(lag("last").over(key_window)).cast("int"),
    ).select(
        *partition_cols,
        "_repeats",
        (F.sum(col("size") - col("_repeats")).over(key_window) - col("size")).alias(
            "_earlier"
        ),
        F.min(first_change).over(later_minutes).alias("_later_change"),
    )
    return (
        local_versions.join(minute_offsets, partition_cols)
        .filter(col("_no") > col("_repeats"))
        .select(
            *keys,
            (col("_earlier") + col("_no")).alias("version_no"),
            "state",
            "valid_from",
            coalesce("_next", "_later_change").alias("valid_to"),
        )
    )


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], timestamp: Column
) -> DataFrame:
    """Add the key's latest ``state`` with ``valid_from`` at or before the row's ``timestamp``, or null if none exists.

    Uses a union, sort and forward fill instead of a join, so the cost stays roughly linear in the combined
    input size, even for a key with many rows and many states.
    """
    partition_cols = [*keys, "_minute"]
    probe_rows = df.withColumns(
        {"_at": timestamp, "_minute": _minute_bucket(timestamp), "_turn": lit(2)}
    )
    changes = states.select(*keys, "state", col("valid_from").alias("_at"))
    changes = changes.withColumns({"_minute": _minute_bucket("_at"), "_turn": lit(1)})
    closing_states = (
        changes.unionByName(
            probe_rows.select(*partition_cols).distinct(), allowMissingColumns=True
        )
        .groupBy(*partition_cols)
        .agg(max_by("state", struct("_turn", "_at")).alias("state"))
    )
    earlier_minutes = (
        Window.partitionBy(*keys)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_states = closing_states.select(
        *partition_cols,
        last("state", ignorenulls=True).over(earlier_minutes).alias("state"),
        lit(0).alias("_turn"),
    )
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_at", "_turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        probe_rows.unionByName(changes, allowMissingColumns=True)
        .unionByName(opening_states, allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(fill_window))
        .filter(col("_turn") == 2)
        .select(*df.columns, "state")
    )


def as_of_join_by_period(
    df: DataFrame, states: DataFrame, keys: Sequence[str], timestamp: Column
) -> DataFrame:
    """Compute :func:`as_of_join` as a range join, for relatively few states that change at regular intervals.

    ``df`` is scanned once and never sorted. It is joined to the validity periods, which Spark broadcasts if their size
    on disk allows. There are about as many time slots as states per key, so a row is compared with one or two periods.
    """
    start_micros = unix_micros("valid_from")
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    periods = states.select(
        *keys,
        "state",
        start_micros.alias("_since"),
        lead(start_micros).over(key_window).alias("_until"),
    )
    periods = stage_as_parquet(periods.fillna({"_until": _MAX_TIME_SENTINEL}))
    avg_periods_per_key = try_divide(
        count("*"), count_if(col("_until") == _MAX_TIME_SENTINEL)
    )
    stats = periods.agg(
        F.min("_since"), F.max("_since"), ceil(avg_periods_per_key)
    ).first()
    min_start, max_start, num_slots = (value or 1 for value in stats)

    def to_slot(micros: Column | str) -> Column:
        return clock.slot(
            least(greatest(micros, lit(min_start)), lit(max_start)) - min_start,
            (max_start - min_start) // num_slots + 1,
        )

    event_micros = unix_micros(timestamp)
    slotted_periods = periods.withColumn(
        "_slot", explode(sequence(to_slot("_since"), to_slot("_until")))
    )
    equi_conditions = [
        *(col(key) == col(f"_{key}") for key in keys),
        col("_slot") == to_slot(event_micros),
    ]
    range_conditions = [
        coalesce(col("_since") <= event_micros, lit(True)),
        event_micros < col("_until"),
    ]
    joined = df.join(
        slotted_periods.withColumnsRenamed({key: f"_{key}" for key in keys}),
        equi_conditions + range_conditions,
        "left",
    )
    return joined.select(*df.columns, "state")
