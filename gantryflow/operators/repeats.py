"""Separates the few duplicate candidates from the many rows that are known to be unique."""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, least, lit, pmod, xxhash64

from gantryflow.functions import clock

# Time slot width in gaps, chosen so that only one row in 500 is within a gap of a slot boundary.
_GAPS_PER_SLOT = 1000
# Slots are hashed into buckets to detect skew. Buckets exceeding the median by the threshold skip the single-task sort.
_NUM_BUCKETS = 4096
_SKEW_THRESHOLD_ROWS = 100_000


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split into unique rows, which have no other row of their key within ``gap`` seconds, and duplicate candidates.

    Each row is compared with its neighbours in the same key and time slot. Rows near a slot boundary are always
    candidates. Rows are shuffled once regardless of the number of duplicates, and a plan using both outputs reuses
    that shuffle. An upfront count detects skewed slots, such as those of a heavily duplicated row. Their rows become
    candidates without a shuffle.
    """
    slot_width = _GAPS_PER_SLOT * gap + 1
    event_time = col(time_col)
    bucket = pmod(xxhash64(*keys, clock.slot(time_col, slot_width)), lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)
    )
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > median_size + _SKEW_THRESHOLD_ROWS
        ]
    )

    # Sort by every column so that Spark prunes both outputs identically. Otherwise each would need its own shuffle.
    other_cols = (name for name in df.columns if name not in (*keys, time_col))
    slot_window = Window.partitionBy(*keys, clock.slot(time_col, slot_width)).orderBy(
        time_col, *other_cols
    )
    nearest_gap = least(
        event_time - lag(event_time).over(slot_window),
        lead(event_time).over(slot_window) - event_time,
    )
    is_near_boundary = clock.slot(event_time - gap, slot_width) != clock.slot(
        event_time + gap, slot_width
    )
    flagged = df.filter(~is_skewed).withColumn(
        "_repeats", coalesce(is_near_boundary | (nearest_gap <= gap), lit(False))
    )
    unique_rows, candidates = (
        flagged.filter(col("_repeats") == is_candidate).drop("_repeats")
        for is_candidate in (False, True)
    )
    return unique_rows, candidates.union(df.filter(is_skewed))
