"""Estimate chance co-occurrences of vehicles per checkpoint and day, for planning proximity joins."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct, when

from gantryflow.functions import clock, usable

# Cap the number of ranked checkpoints or days so that any subset fits in a bitmask stored as a long.
MAX_RANKED = 62


class CrowdingStats(NamedTuple):
    """Traffic density statistics, estimated in a single pass over hourly counts.

    Attributes:
        meetings: estimated chance co-occurrences for the busiest ``card`` and ``day`` values, in descending order.
        all_meetings: estimated chance co-occurrences across all reads, in the same unit.
        fullest_hour: the maximum hourly read count of any checkpoint.
    """

    meetings: dict[str, dict[int, float]]
    all_meetings: float
    fullest_hour: int

    def salting(self, skew_threshold: int) -> int | None:
        """Return the threshold for a join on short time buckets, or None to skip counting if none can exceed it."""
        return skew_threshold if self.fullest_hour > skew_threshold else None


def estimate_crowding(reads: DataFrame) -> CrowdingStats:
    """Estimate traffic density from ``card`` and ``time_s``. Bursts within an hour (e.g. a stuck clock) weigh more."""
    day = clock.slot("time_s", clock.DAY).alias("day")
    read_count = count("*")
    reads_per_second = read_count / (F.max("time_s") - F.min("time_s") + clock.MINUTE)
    hourly_stats = reads.groupBy("card", day, clock.slot("time_s", clock.HOUR)).agg(
        read_count.alias("reads"),
        (reads_per_second * (read_count - 1)).alias("meetings"),
    )
    subtotals = hourly_stats.groupingSets([["card"], ["day"]], "card", "day").agg(
        F.sum("meetings").alias("meetings"), F.max("reads").alias("reads")
    )
    # Safe to collect: these lists are bounded by the number of checkpoints and days.
    entry_lists = (
        collect_list(
            when(usable.all_not_null(dimension), struct("meetings", dimension))
        )
        for dimension in ("card", "day")
    )
    top_cards, top_days, double_counted_total, max_hourly_reads = subtotals.agg(
        *(
            F.slice(sort_array(entries, asc=False), 1, MAX_RANKED)
            for entries in entry_lists
        ),
        F.sum("meetings"),
        F.max("reads")
    ).first()
    estimates = {
        "card": {row.card: row.meetings for row in top_cards},
        "day": {row.day: row.meetings for row in top_days},
    }
    return CrowdingStats(
        estimates, (double_counted_total or 0) / 2, max_hourly_reads or 0
    )
