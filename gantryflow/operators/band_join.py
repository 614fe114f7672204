"""Time range joins implemented as equi-joins on short time slots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gantryflow.functions import clock
from gantryflow.storage.workspace import stage_as_parquet

# Recommended rows per salt bucket for a slot in which every row is paired with every other.
SKEW_THRESHOLD_ROWS = 1000


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    interval: tuple[Column, Column],
    time_col: str,
    slot_width: int,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Join on ``keys`` where the right row's ``time_col`` falls within the left row's closed interval.

    A row is compared only with rows in the ``slot_width``-second slots that its interval overlaps, so a hot key
    is spread over one join key per slot. The slot width should be close to the interval length.

    With ``skew_threshold``, the right rows are counted first, and larger slots are salted into buckets of that size.
    Spark's own skew handling would miss these slots, because they are small until the join produces their pairs.
    """
    low, high = interval
    join_keys = [*keys, "_slot"]
    left_slots = left.withColumn(
        "_slot",
        explode(sequence(clock.slot(low, slot_width), clock.slot(high, slot_width))),
    )
    right_slots = right.withColumn("_slot", clock.slot(time_col, slot_width))
    if skew_threshold is not None:
        salt_counts = right_slots.groupBy(*join_keys).agg(
            ceil(count("*") / skew_threshold).alias("_parts")
        )
        skewed_slots = stage_as_parquet(salt_counts.filter(col("_parts") > 1))
        num_salts = coalesce("_parts", lit(1))
        left_slots = left_slots.join(skewed_slots, join_keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        right_slots = right_slots.join(skewed_slots, join_keys, "left").withColumn(
            "_salt", pmod(xxhash64(*right.columns), num_salts)
        )
        left_slots = left_slots.drop("_parts")
        right_slots = right_slots.drop("_parts")
        join_keys = [*join_keys, "_salt"]
    return (
        left_slots.join(right_slots, join_keys)
        .filter(col(time_col).between(low, high))
        .drop("_slot", "_salt")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    before: int,
    after: int,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Join on ``keys`` where the right row is from ``before`` seconds earlier to ``after`` seconds later than the left.

    ``time_cols`` names the left and right time columns. See :func:`interval_join` for ``skew_threshold``.
    """
    left_time_col, right_time_col = time_cols
    band = col(left_time_col) - before, col(left_time_col) + after
    return interval_join(
        left,
        right,
        keys,
        band,
        right_time_col,
        2 * (before + after + 1),
        skew_threshold,
    )
