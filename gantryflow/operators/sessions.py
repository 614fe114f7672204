"""Sessionizes rows by key. A session ends after more than ``gap`` seconds of inactivity.

Spark's ``session_window`` sorts all rows of a key in one task. This module instead uses time buckets too short to
contain such a gap, so each bucket is a *partial session* (``piece``) that can be aggregated map-side. Only the partial
sessions are then sorted, and their number is bounded by the time range even for a hot key.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from gantryflow.functions import clock


class Measure(NamedTuple):
    """A session aggregate: an expression over rows, and a function that merges it across partial sessions."""

    of_rows: Column
    of_pieces: Callable[[str], Column]


def aggregate_partial_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int, *aggregates: Column
) -> DataFrame:
    """Return one row per key and time bucket (``piece``), with ``first_s``, ``last_s`` and the aggregates."""
    grouped = df.groupBy(*keys, _session_bucket(time_col, gap))
    return grouped.agg(
        F.min(time_col).alias("first_s"), F.max(time_col).alias("last_s"), *aggregates
    )


def link_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add the session start time, ``start_s``, to the output of :func:`aggregate_partial_sessions`."""
    key_window = Window.partitionBy(*keys).orderBy("piece")
    continues_session = col("first_s") - lag("last_s").over(key_window) <= gap
    with_starts = partial_sessions.withColumn(
        "start_s", when(continues_session, None).otherwise(col("first_s"))
    )
    return with_starts.withColumn("start_s", F.max("start_s").over(key_window))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per session, with ``keys``, ``start_s``, ``end_s`` and the measures."""
    partial_aggs = (measure.of_rows.alias(name) for name, measure in measures.items())
    merge_aggs = (
        measure.of_pieces(name).alias(name) for name, measure in measures.items()
    )
    partial_sessions = link_partial_sessions(
        aggregate_partial_sessions(df, keys, time_col, gap, *partial_aggs), keys, gap
    )
    return partial_sessions.groupBy(*keys, "start_s").agg(
        F.max("last_s").alias("end_s"), *merge_aggs
    )


def with_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Add ``start_s``, the start time of each row's session. ``df`` is scanned twice."""
    session_starts = link_partial_sessions(
        aggregate_partial_sessions(df, keys, time_col, gap), keys, gap
    )
    return (
        df.select("*", _session_bucket(time_col, gap))
        .join(session_starts, [*keys, "piece"])
        .select(*df.columns, "start_s")
    )


def _session_bucket(time_col: str, gap: int) -> Column:
    return clock.slot(time_col, gap + 1).alias("piece")
