"""Estimate each checkpoint's missed reads from sightings at upstream and downstream checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sqrt

from gantryflow.plans.movement.gap_filling import with_inferred_sightings
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

# A checkpoint is flagged if its miss rate exceeds the network's by both this factor and this many standard errors.
SUSPECT_FACTOR, SUSPECT_SCORE = 2.0, 4.0


def estimate_read_rates(passages: DataFrame) -> DataFrame:
    """Estimate each checkpoint's read rate from its observed sightings and inferred missed reads."""
    missed = col("missed")
    total = col("sightings") + col("missed")
    counts = materialize(
        with_inferred_sightings(passages)
        .groupBy("card")
        .agg(
            count_if(~col("inferred")).alias("sightings"),
            count_if("inferred").alias("missed"),
        )
    )
    expected = total * counts.agg(F.sum(missed) / F.sum(total)).scalar()
    is_suspect = (missed > SUSPECT_FACTOR * expected) & (
        missed - expected > SUSPECT_SCORE * sqrt(expected)
    )
    return counts.withColumns(
        {"read_rate": col("sightings") / total, "suspect": is_suspect}
    )


def checkpoint_read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of passing plates that each checkpoint reads, to find dirty or misaligned cameras.

    Returns one row per ``card``. ``missed`` counts vehicles seen upstream and downstream but not at the checkpoint,
    although their most likely route passes it. Misses at either end of a trip are undetectable, so ``read_rate`` is
    an upper estimate. A checkpoint is ``suspect`` if its miss rate is more than twice the network's and the excess
    over the network rate is statistically significant.
    """
    return estimate_read_rates(read_passages(spark, data_dir))
