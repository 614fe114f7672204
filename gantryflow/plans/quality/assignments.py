"""Detect passages whose road or district differs from the one their checkpoint usually reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from gantryflow.functions import usable
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

# Checkpoint location fields that cameras include in every passage.
PLACE_FIELDS = ("road_id", "county_code", "city_code")


def find_assignment_conflicts(passages: DataFrame) -> DataFrame:
    """Return values that differ from the mode for each checkpoint and location field, ignoring blanks."""
    min_arrival = F.min("first_arrival").alias("first_arrival")
    max_arrival = F.max("last_arrival").alias("last_arrival")
    value_counts = materialize(
        passages.filter(usable.all_not_null("card"))
        .withColumns(
            {"first_arrival": col("arrived_at"), "last_arrival": col("arrived_at")}
        )
        .groupBy("card", *PLACE_FIELDS)
        .agg(count("*").alias("passages"), min_arrival, max_arrival)
        .withColumn("road_id", col("road_id").cast("string"))
        .unpivot(
            ["card", "passages", "first_arrival", "last_arrival"],
            list(PLACE_FIELDS),
            "field",
            "stray_value",
        )
        .filter(col("stray_value") != "")
        .groupBy("card", "field", "stray_value")
        .agg(F.sum("passages").alias("passages"), min_arrival, max_arrival)
    )
    mode = min_by("stray_value", struct(-col("passages"), "stray_value"))
    modes = value_counts.groupBy("card", "field").agg(
        mode.alias("usual_value"), F.sum("passages").alias("total")
    )
    return (
        value_counts.join(modes, ["card", "field"])
        .filter(col("stray_value") != col("usual_value"))
        .withColumn("share", col("passages") / col("total"))
        .select(
            "card",
            "field",
            "usual_value",
            "stray_value",
            "passages",
            "share",
            "first_arrival",
            "last_arrival",
        )
    )


def checkpoint_assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoints that sometimes report the wrong road, county or city, skewing both locations' metrics.

    Returns one row per ``card``, ``field`` and ``stray_value`` that differs from ``usual_value``, the checkpoint's
    most frequent value (lexicographically smallest on ties). ``share`` is the conflicting value's fraction of the
    checkpoint's rows with that field populated. The first and last arrival show whether the fault is ongoing.
    """
    return find_assignment_conflicts(read_passages(spark, data_dir))
