"""Deduplicate second-camera reads and resent records, and detect document ID collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from gantryflow.functions import clock, usable
from gantryflow.functions.plates import document_id
from gantryflow.operators.repeats import split_duplicate_candidates
from gantryflow.operators.sessions import Measure, sessionize
from gantryflow.sources import schemas
from gantryflow.sources.dataset import deduplicate_passages, read_passages
from gantryflow.storage.tables import Layout, Table
from gantryflow.storage.workspace import new_folder

# Maximum gap between consecutive reads of a plate at a checkpoint for them to count as one crossing.
SAME_CROSSING_SECONDS = 5

CROSSINGS = Layout(
    "crossings",
    "passage_id bigint, car string, card bigint, camera_id string, time_s bigint, speed double, "
    "read_count bigint, last_time_s bigint, day date",
    time="day",
    partitioned=True,
)
UNUSABLE = Layout("unusable_passages", f"{schemas.PASSAGES}, reason string")

_NON_ID_FIELDS = (
    "city_code",
    "county_code",
    "card",
    "camera_id",
    "orientation",
    "road_id",
    "speed",
)


def deduplicate_crossings(
    passages: DataFrame, max_gap_s: int = SAME_CROSSING_SECONDS
) -> DataFrame:
    """Return the first read and the read count for each checkpoint crossing.

    Most crossings have a single read and pass through directly, so only duplicate candidates are sorted.
    """
    key_cols = ["car", "card"]
    read_cols = ["time_s", "arrived_at", "passage_id", "camera_id", "speed"]
    unique_reads, candidates = split_duplicate_candidates(
        passages.filter(usable.is_valid_sighting()).select(*key_cols, *read_cols),
        key_cols,
        "time_s",
        max_gap_s,
    )
    measures = {
        "first": Measure(F.min(struct(*read_cols)), F.min),
        "read_count": Measure(count("*"), F.sum),
    }
    sessions = sessionize(
        candidates.distinct(), key_cols, "time_s", max_gap_s, measures
    )
    return (
        unique_reads.withColumns({"read_count": lit(1), "last_time_s": col("time_s")})
        .unionByName(
            sessions.select(
                *key_cols, "first.*", "read_count", col("end_s").alias("last_time_s")
            )
        )
        .select(
            "passage_id",
            "car",
            "card",
            "camera_id",
            "time_s",
            "speed",
            "read_count",
            "last_time_s",
        )
    )


def write_crossings(passages: DataFrame, output_dir: str) -> Table:
    """Write the output of :func:`deduplicate_crossings` partitioned by event day, and quarantine invalid passages.

    The write is idempotent: rerunning with the same directory completes an interrupted run or is a no-op.
    """
    crossings_table, quarantine_table = (
        layout.under(passages.sparkSession, output_dir)
        for layout in (CROSSINGS, UNUSABLE)
    )
    reason = (
        when(usable.is_null_or_empty("car"), "no_plate")
        .when(col("card").isNull(), "no_card")
        .otherwise("bad_time")
    )
    quarantine_table.append(
        passages.filter(~usable.is_valid_sighting().eqNullSafe(True)).withColumn(
            "reason", reason
        ),
        batch=0,
    )
    crossings_table.append(
        deduplicate_crossings(passages).withColumn(
            "day", clock.to_local_date("time_s")
        ),
        batch=0,
    )
    return crossings_table


def find_id_collisions(passages: DataFrame) -> DataFrame:
    """Find document IDs (plate and second) shared by different records that would overwrite each other."""
    key_cols = ["car", "time_s"]
    _, candidates = split_duplicate_candidates(
        passages.filter(usable.all_not_null(*key_cols)), ["car"], "time_s"
    )
    variants = (
        deduplicate_passages(candidates, "arrived_at", *key_cols, *_NON_ID_FIELDS)
        .groupBy(*key_cols, *_NON_ID_FIELDS)
        .agg(
            count("*").alias("passages"),
            F.max(struct("arrived_at", "passage_id")).alias("last"),
        )
    )
    return (
        variants.groupBy(document_id(col("car"), col("time_s")).alias("id"))
        .agg(
            F.sum("passages").alias("passages"),
            count("*").alias("variants"),
            count_distinct("card").alias("cards"),
            F.max("last")["passage_id"].alias("kept_passage_id"),
        )
        .filter(col("variants") > 1)
    )


def double_read_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent records and second-camera reads to one row per crossing, for accurate traffic counts.

    Writes and returns the first read of each crossing, with its ``read_count`` and ``last_time_s``. Consecutive
    reads of a plate at a checkpoint belong to the same crossing if they are at most five seconds apart.
    """
    return (
        write_crossings(read_passages(spark, data_dir), new_folder(spark, "crossings"))
        .read()
        .drop("day")
    )


def document_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs in the passage index, keyed by plate and second, where one record overwrites a different one.

    Returns one row per colliding ``id``, with counts of ``passages``, distinct ``variants`` and distinct ``cards``.
    ``kept_passage_id`` identifies the last passage to arrive. Resent records do not count as collisions.
    """
    return find_id_collisions(read_passages(spark, data_dir))
