"""Sliding-window sums that shuffle pre-aggregated panes instead of one copy of every row per window."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from gantryflow.functions import clock

# Time span, in window lengths, that one task aggregates for a key.
_WINDOW_LENGTHS_PER_BLOCK = 24


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows ``[start, end)`` of ``length`` seconds that end on every multiple of ``step``."""

    length: int
    step: int

    def __post_init__(self) -> None:
        if self.step <= 0 or self.length <= 0 or self.length % self.step:
            raise ValueError(
                "a window's length must be a positive multiple of its step"
            )

    @property
    def panes(self) -> int:
        """The number of panes per window, which is also the number of windows containing any timestamp."""
        return self.length // self.step


def window_end() -> Column:
    """Convert ``window_end_s`` to the timestamp column ``window_end``."""
    return timestamp_seconds("window_end_s").alias("window_end")


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    window: SlidingWindow,
    aggregates: Mapping[str, Column],
    zero_fill_ranges: DataFrame | None = None,
) -> DataFrame:
    """Return ``window_end_s``, ``keys`` and the aggregates for every window that contains a row of the key.

    Rows are pre-aggregated into panes of one step before any shuffle. Window totals change only when a pane
    enters or leaves, so they are computed at those change points and repeated for the windows in between.
    Nothing is ever subtracted, so a very large value cannot cause precision loss in later windows.

    Args:
        df: the rows to aggregate.
        keys: the grouping columns.
        event_time: the event time in epoch seconds.
        window: the window length and step.
        aggregates: sum or count expressions, keyed by output column name.
        zero_fill_ranges: ``keys`` with ranges of window ends, ``first_s`` to ``last_s``, in which empty windows
            produce a row of zeros.
    """
    panes_per_window = window.panes
    panes_per_block = _WINDOW_LENGTHS_PER_BLOCK * window.panes
    span_start = col("_enters")
    span_end = col("_leaves")
    spans = (
        df.groupBy(*keys, (clock.slot(event_time, window.step) + 1).alias("_enters"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("_leaves", span_start + panes_per_window)
    )
    if zero_fill_ranges is not None:
        first_slot, last_slot = (
            clock.slot(bound, window.step) for bound in ("first_s", "last_s")
        )
        zero_fill_spans = zero_fill_ranges.select(
            *keys, first_slot.alias("_enters"), (last_slot + 1).alias("_leaves")
        )
        spans = spans.unionByName(
            zero_fill_spans.filter(span_start < span_end), allowMissingColumns=True
        )
    blocks = sequence(
        clock.slot(span_start, panes_per_block),
        clock.slot(span_end - 1, panes_per_block),
    )
    change_points = spans.withColumn("_block", explode(blocks)).withColumn(
        "_at", explode(array(span_start, span_end))
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    is_span_start = col("_at") == span_start

    def sum_over_window(name: str) -> Column:
        total = F.sum(when(is_span_start, col(name))).over(
            block_window.rangeBetween(1 - panes_per_window, 0)
        )
        return coalesce(total, lit(0)).alias(name)

    window_ranges = change_points.select(
        *keys,
        greatest("_at", col("_block") * panes_per_block).alias("_from"),
        (
            least(lead("_at").over(block_window), (col("_block") + 1) * panes_per_block)
            - 1
        ).alias("_to"),
        F.sum(when(is_span_start, 1).otherwise(-1))
        .over(block_window)
        .alias("_open_spans"),
        *map(sum_over_window, aggregates),
    ).filter((col("_open_spans") > 0) & (col("_from") <= col("_to")))
    window_ends = sequence(
        col("_from") * window.step, col("_to") * window.step, lit(window.step)
    )
    return window_ranges.select(
        explode(window_ends).alias("window_end_s"), *keys, *aggregates
    )
