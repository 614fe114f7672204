"""Prune scans of a growing table to the time ranges a batch affects.

Late rows and clock skew make a batch's overall time range too wide for pruning, so ranges are built from
15-minute buckets. At most one row per calendar day is collected to the driver, regardless of batch size.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.types import LongType

from gantryflow.functions import clock

# Above this limit, ranges are merged across the smallest gaps, which can only widen the scan.
_MAX_RANGES = 32
_SPAN_SECONDS = 15 * clock.MINUTE


@dataclass(frozen=True)
class Stretches:
    """Inclusive ranges of epoch seconds, used to build predicates that are pushed down to Parquet scans."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, start: Column, end: Column) -> "Stretches":
        """Build ranges that cover every row's interval from ``start`` to ``end``."""
        low = clock.slot_start(start, _SPAN_SECONDS)
        high_excl = clock.slot_start(end, _SPAN_SECONDS) + _SPAN_SECONDS
        spans = collect_set(struct(low, high_excl - 1)).alias("spans")
        spans_per_day = df.groupBy(clock.slot(start, clock.DAY)).agg(spans)
        return cls.covering(
            [span for row in spans_per_day.collect() for span in row.spans]
        )

    @classmethod
    def covering(cls, spans: list[tuple[int, int]]) -> "Stretches":
        """Merge ``spans`` into at most ``_MAX_RANGES`` disjoint ranges that cover them all."""
        lows = sorted(low for low, _ in spans)
        highs = sorted(high for _, high in spans)
        gaps = [(high, low) for high, low in zip(highs, lows[1:]) if low > high + 1]
        top_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        return cls(
            tuple(
                zip(
                    lows[:1] + [low for _, low in top_gaps],
                    [high for high, _ in top_gaps] + highs[-1:],
                )
            )
        )

    def meet(self, start_col: str, end_col: str) -> Column:
        """Return a predicate testing whether the interval between two epoch-second columns overlaps any range."""
        return _any_of(
            [
                (col(start_col) <= high) & (col(end_col) >= low)
                for low, high in self.ranges
            ]
        )

    def hold(self, time_col: str) -> Column:
        """Return a predicate testing whether an epoch-second column falls within any range."""
        return self.meet(time_col, time_col)

    def touch_day(self, day: str) -> Column:
        """Return a predicate testing whether the UTC date in column ``day`` overlaps any range."""
        return _any_of(
            [
                col(day).between(_format_day(low), _format_day(high))
                for low, high in self.ranges
            ]
        )


def time_pruning_predicate(df: DataFrame, time_col: str) -> Column:
    """Return a predicate matching every value of an epoch-second or date column, with few false positives."""
    if df.schema[time_col].dataType == LongType():
        return Stretches.of(df, col(time_col), col(time_col)).hold(time_col)
    day_start = clock.day_start(col(time_col).cast("date"))
    return Stretches.of(df, day_start, day_start + clock.DAY - 1).touch_day(time_col)


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _format_day(epoch_seconds: int) -> str:
    return (date(1970, 1, 1) + timedelta(days=epoch_seconds // clock.DAY)).isoformat()
