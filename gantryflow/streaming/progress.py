"""Tracks a job's progress in arrival time and finds the window ranges it has not yet covered."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, unix_micros

from gantryflow.storage.tables import Layout, Table

ARRIVALS = Layout(
    "arrivals",
    "scope string, first_us bigint, last_us bigint, before_us bigint",
    key=("scope",),
)


class ArrivalRange(NamedTuple):
    """The earliest and the latest arrival so far, and the latest before this batch, in epoch microseconds."""

    first_us: int
    last_us: int
    before_us: int | None


def update_arrival_range(
    table: Table, batch: DataFrame, batch_id: int
) -> ArrivalRange | None:
    """Extend the stored arrival range with a batch and return it, or None if nothing has arrived yet.

    Jobs use the latest arrival as the current time. Unlike wall-clock time, this makes a backfill match a live run.
    """
    stored_range = table.read().select(*ArrivalRange._fields)
    if batch_id <= table.last_batch():
        return ArrivalRange(*stored_range.first())
    arrival_us = unix_micros("arrived_at")
    combined = stored_range.withColumn("before_us", col("last_us")).union(
        batch.select(arrival_us, arrival_us, lit(None))
    )
    arrival_range = ArrivalRange(
        *combined.agg(F.min("first_us"), F.max("last_us"), F.max("before_us")).first()
    )
    if arrival_range.last_us is None:
        return None
    columns = {
        name: lit(value)
        for name, value in {"scope": "job", **arrival_range._asdict()}.items()
    }
    table.upsert(table.spark.range(1, numPartitions=1).withColumns(columns), batch_id)
    return arrival_range


def get_uncovered_ranges(
    target_ranges: DataFrame, covered_ranges: DataFrame, join_key: str, step: int
) -> DataFrame:
    """Return the parts of each key's ``first_s`` to ``last_s`` range that are not already covered."""
    leading_range = struct(
        "first_s", least(col("old_first") - step, "last_s").alias("last_s")
    )
    trailing_range = struct((col("old_last") + step).alias("first_s"), "last_s")
    old_bounds = covered_ranges.select(
        join_key, col("first_s").alias("old_first"), col("last_s").alias("old_last")
    )
    return target_ranges.join(old_bounds, join_key, "left").select(
        join_key, inline(array(leading_range, trailing_range))
    )
