"""Checkpoint version history (SCD Type 2) and point-in-time lookups for passages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from gantryflow.functions import usable
from gantryflow.operators.ordering import first_per_key
from gantryflow.operators.temporal import as_of_join_by_period, build_version_history
from gantryflow.plans.checkpoints.load import union_entries
from gantryflow.plans.checkpoints.locations import (
    parse_card_number,
    lookup_status,
    stored_position,
)
from gantryflow.sources.dataset import deduplicate_passages, read_passages, read_table
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import new_folder

HISTORY = Layout(
    "checkpoint_history",
    "card string, version_no bigint, lon string, lat string, valid_from timestamp, valid_to timestamp",
)


def _effective_entries(checkpoints: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each card's stored row and its last line in each delivery."""
    entries = union_entries(checkpoints, lines).withColumnRenamed(
        "delivered_at", "valid_from"
    )
    return first_per_key(entries, ["card", "valid_from"], [desc("source_line_id")])


def build_coordinate_versions(checkpoints: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per card and version of its coordinate strings, with the validity period."""
    states = _effective_entries(checkpoints, lines).select(
        "card", "valid_from", struct("lon", "lat").alias("state")
    )
    return build_version_history(states, ["card"]).select(
        "card", "version_no", "state.lon", "state.lat", "valid_from", "valid_to"
    )


def coordinates_at_arrival(
    passages: DataFrame, checkpoints: DataFrame, lines: DataFrame
) -> DataFrame:
    """Look up each passage's coordinates as of its arrival. An invalid entry supersedes earlier valid ones."""
    state = struct(stored_position(), "source_line_id").alias("state")
    states = _effective_entries(checkpoints, lines).select(
        parse_card_number(col("card")).alias("card"), "valid_from", state
    )
    unique_passages = deduplicate_passages(passages, "card", "arrived_at")
    return as_of_join_by_period(
        unique_passages,
        states.filter(usable.all_not_null("card")),
        ["card"],
        col("arrived_at"),
    ).select(
        "passage_id",
        "card",
        lookup_status(col("state"), col("state.position")).alias("status"),
        "state.position.lon",
        "state.position.lat",
        "state.source_line_id",
    )


def checkpoint_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every version of each checkpoint's coordinates, to audit the locations assigned to past passages.

    Writes and returns one row per ``card`` and ``version_no``. A delivery creates a version only if it changes
    the coordinate strings. ``valid_from`` is null for the row that predates all deliveries, and ``valid_to`` is
    null for the current version.
    """
    checkpoints, lines = (
        read_table(spark, data_dir, name)
        for name in ("checkpoints", "checkpoint_lines")
    )
    history = HISTORY.under(spark, new_folder(spark, "checkpoints"))
    history.append(build_coordinate_versions(checkpoints, lines))
    return history.read()


def enrich_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored passages with the coordinates in effect at their arrival, reproducing a live lookup.

    Returns one row per ``passage_id``. ``status`` is ``located``, ``missing`` or ``bad_coordinates``; only
    ``located`` rows have ``lon`` and ``lat``. ``source_line_id`` identifies the delivered line in effect, if any.
    """
    checkpoints, lines = (
        read_table(spark, data_dir, name)
        for name in ("checkpoints", "checkpoint_lines")
    )
    return coordinates_at_arrival(read_passages(spark, data_dir), checkpoints, lines)
