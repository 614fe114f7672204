"""Approximate distinct plate counts in bounded memory, using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

# 2 ** 13 registers: at most 8 KB per sketch, with a standard error of 1.2%.
REGISTER_BITS = 13


def plate_sketch() -> Column:
    """Aggregate ``car`` into a HyperLogLog sketch. Plates are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("car"), REGISTER_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct plates in a sketch.

    An unmerged sketch's estimate depends on input order. Merging the sketch with itself makes the estimate
    depend only on the set of values, so duplicates, batch boundaries and partitioning cannot affect it.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
