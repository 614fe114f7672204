"""Rank, row number and lag operators that avoid sending all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from gantryflow.functions import clock
from gantryflow.storage.workspace import materialize

# Each key's rows are split into time buckets of this length, so that different tasks can sort them.
TIME_BUCKET_SECONDS = 6 * clock.HOUR

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with ``rank_no``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``previous``: the non-key columns of the key's preceding row, if it is at most ``max_gap`` seconds older.

    ``order_by`` must start with a column of epoch seconds. Rows near the end of a time bucket are replicated
    into the next bucket, so a single shuffle is enough.
    """
    bucket_width = max(TIME_BUCKET_SECONDS, max_gap)
    event_time = col(order_by[0])
    row_bucket = clock.slot(event_time, bucket_width)
    last_bucket = clock.slot(event_time + max_gap, bucket_width)
    replicated_df = df.withColumn(
        "_stretch", explode(sequence(row_bucket, last_bucket))
    )
    previous_row = lag(struct(*(name for name in df.columns if name not in keys)))
    return (
        replicated_df.withColumn(
            "previous",
            previous_row.over(Window.partitionBy(*keys, "_stretch").orderBy(*order_by)),
        )
        .filter(col("_stretch") == row_bucket)
        .withColumn(
            "previous",
            when(col("previous")[order_by[0]] >= event_time - max_gap, col("previous")),
        )
        .drop("_stretch")
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key. ``bucket`` splits a key's rows and must not decrease along ``order_by``."""
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    ) - col("count")
    offsets = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("_earlier"))
    )
    return (
        bucketed_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by)),
        )
        .join(offsets, bucket_keys)
        .select(*df.columns, (col("_earlier") + col(output_col)).alias(output_col))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number using a distributed sort.

    The sorted rows are checkpointed because range partition boundaries are sampled and must not change
    between counting each partition's rows and numbering them.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("_place", _POSITION_BITS))
    preceding_count = F.sum("count").over(Window.orderBy("_part")) - col("count")
    # One row per partition, so the unpartitioned window and the broadcast are both bounded.
    offsets = (
        sorted_df.groupBy("_part")
        .count()
        .select("_part", preceding_count.alias("_earlier"))
    )
    row_number = col("_earlier") + col("_place") % 2**_POSITION_BITS + 1
    return sorted_df.join(broadcast(offsets), "_part").select(
        *df.columns, row_number.alias(output_col)
    )


def explode_range(
    df: DataFrame, low: Column, high: Column, output_col: str, chunk: int = 4096
) -> DataFrame:
    """Repeat each row for every integer from ``low`` to ``high`` inclusive, dropping rows with an empty range.

    Long ranges are generated in chunks across tasks, never as a single array.
    """
    chunk_starts = df.filter(low <= high).select(
        "*",
        high.alias("_high"),
        explode(sequence(low, high, lit(chunk))).alias("_from"),
    )
    values = sequence("_from", least(col("_from") + (chunk - 1), "_high"))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return chunk_starts.repartition(num_partitions).select(
        *df.columns, explode(values).alias(output_col)
    )
