"""Detect likely misreads by fuzzy matching rare plates to frequent plates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from gantryflow.functions import usable
from gantryflow.operators.edit_distance import join_within_one_edit
from gantryflow.sources.dataset import deduplicate_passages, read_passages
from gantryflow.storage.workspace import materialize

RARE_MAX_COUNT = 2
FREQUENT_MIN_COUNT = 10


def find_misreads(
    passages: DataFrame,
    rare_max_count: int = RARE_MAX_COUNT,
    frequent_min_count: int = FREQUENT_MIN_COUNT,
) -> DataFrame:
    """Match each rare plate to the highest-count frequent plate that is one edit away and shares a checkpoint."""
    deduplicated = deduplicate_passages(passages.filter(usable.plate()), "car", "card")
    visit_counts = materialize(deduplicated.groupBy("car", "card").count())
    plate_counts = visit_counts.groupBy("car").agg(F.sum("count").alias("seen"))
    rare_plates = plate_counts.filter(col("seen") <= rare_max_count).select("car")
    frequent_plates = plate_counts.filter(col("seen") >= frequent_min_count).toDF(
        "likely_car", "likely_passages"
    )
    candidates = (
        join_within_one_edit(rare_plates, "car", frequent_plates, "likely_car")
        .join(visit_counts, "car")
        .join(
            visit_counts.withColumnRenamed("car", "likely_car"),
            ["likely_car", "card"],
            "left_semi",
        )
        .select("car", "likely_car", "likely_passages")
        .distinct()
    )
    return candidates.groupBy("car").agg(
        min_by("likely_car", struct(-col("likely_passages"), "likely_car")).alias(
            "likely_car"
        ),
        F.max("likely_passages").alias("likely_passages"),
        count("*").alias("candidates"),
    )


def plate_misread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rare plates to their most likely correct plate, since misreads inflate vehicle counts.

    Returns one row per plate with one or two passages that has ``candidates``: plates with at least ten passages,
    an edit distance of one and a checkpoint in common. ``likely_car`` is the most frequent candidate.
    """
    return find_misreads(read_passages(spark, data_dir))
