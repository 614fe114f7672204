"""Exact percentiles from histograms, without collecting all values of a key in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def histogram(df: DataFrame, keys: Sequence[Column | str], value: Column) -> DataFrame:
    """Count rows per key and value, returning ``keys``, ``value`` and ``count``."""
    return df.groupBy(*keys, value.alias("value")).count()


def roll_up_histogram(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a :func:`histogram` to fewer keys without rescanning the source rows."""
    return histogram_df.groupBy(*keys, "value").agg(F.sum("count").alias("count"))


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    band: Column | None = None,
) -> DataFrame:
    """Compute ``total`` and the named percentiles for each key of a :func:`histogram`. Keys must not be null.

    Uses the nearest-rank method: percentile p of n values is the ``ceil(p * n / 100)``-th smallest. If a key's
    value cardinality is unbounded, ``band`` must map ``value`` to a few ordered bands. Band totals then locate
    each percentile, and only the bands that contain one are sorted.
    """
    partition_cols = list(keys)
    if band is None:
        with_totals = histogram_df.withColumns(
            {"_below": lit(0), "total": F.sum("count").over(Window.partitionBy(*keys))}
        )
    else:
        partition_cols.append("_band")
        banded = histogram_df.withColumn("_band", band)
        with_totals = banded.join(
            _find_percentile_bands(banded, keys, list(percents.values())),
            partition_cols,
        )
    cumulative_count = col("_below") + F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy("value")
    )
    value = col("value")
    percentile_aggs = (
        F.min(when(_reaches_percentile("_upto", percent), value)).alias(name)
        for name, percent in percents.items()
    )
    return (
        with_totals.withColumn("_upto", cumulative_count)
        .groupBy(*keys, "total")
        .agg(*percentile_aggs)
    )


def _reaches_percentile(count: str, percent: int) -> Column:
    return col(count) * 100 >= col("total") * percent


def _find_percentile_bands(
    banded: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("size").over(key_window.orderBy("_band"))
    bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "_upto": cumulative_count,
                "_below": cumulative_count - col("size"),
                "total": F.sum("size").over(key_window),
            }
        )
    )
    contains_percentile = reduce(
        or_,
        (
            _reaches_percentile("_upto", percent)
            & ~_reaches_percentile("_below", percent)
            for percent in percents
        ),
    )
    return bands.filter(contains_percentile).select(*keys, "_band", "_below", "total")
