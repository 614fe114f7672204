"""Indexes passages as documents with coordinates, keyed by plate and event second, for search and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.functions.plates import document_id
from gantryflow.operators.ordering import first_per_key
from gantryflow.plans.checkpoints.load import (
    checkpoint_load_job,
    read_current_checkpoints,
)
from gantryflow.plans.checkpoints.locations import listed_cards, lookup_status
from gantryflow.sources import schemas
from gantryflow.sources.dataset import table_path
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import materialize
from gantryflow.streaming.runner import Job, start_feed_batches

DOCUMENTS = Layout(
    "documents",
    "car string, camera_id string, time bigint, speed double, road_id bigint, card bigint, orientation string, "
    "county_code string, city_code string, lon double, lat double, id string, location array<double>, "
    "_timestamp bigint, arrived_at timestamp, msg_id bigint, day date",
    key=("id",),
    newest_by=("arrived_at", "msg_id"),
    time="day",
    partitioned=True,
)
HELD_MESSAGES = Layout(
    "held_messages", f"{schemas.MESSAGES}, reason string", key=("msg_id",), time="time"
)


class UnindexablePassageError(RuntimeError):
    """Raised in strict mode when a passage has no plate or no coordinates."""


def _enrich_with_position(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add ``position``, and a ``reason`` (``no_plate``, ``missing``, ``bad_coordinates``) for unindexable messages."""
    lookup_error = nullif(lookup_status(col("listed"), col("position")), lit("located"))
    reason = when(col("car").isNull(), "no_plate").otherwise(lookup_error)
    return messages.join(listed_cards(checkpoints), "card", "left").withColumn(
        "reason", reason
    )


def _build_latest_documents(enriched_messages: DataFrame) -> DataFrame:
    """Build documents from the indexable messages, keeping the latest arrival per id."""
    documents = enriched_messages.filter(col("reason").isNull()).withColumns(
        {
            "lon": col("position.lon"),
            "lat": col("position.lat"),
            "id": document_id(col("car"), col("time")),
            "location": array("position.lon", "position.lat"),
            "_timestamp": col("time") * 1000,
            "day": clock.to_local_date("time"),
        }
    )
    return first_per_key(
        documents, DOCUMENTS.key, [desc(name) for name in DOCUMENTS.newest_by]
    )


def start_passage_index(
    spark: SparkSession,
    job: Job,
    checkpoint_table: str,
    strict: bool = False,
    preview_rows: int = 0,
) -> StreamingQuery:
    """Upsert the feed's passages into ``DOCUMENTS``, keeping the latest arrival per id.

    Args:
        spark: the Spark session.
        job: the job's source and directories.
        checkpoint_table: path to the table of checkpoint coordinates, reloaded for every batch.
        strict: fail on a passage with no plate or no coordinates, instead of writing it to ``HELD_MESSAGES``.
        preview_rows: number of documents to print per batch, for debugging.
    """
    documents_table = DOCUMENTS.under(spark, job.output)
    held_table = HELD_MESSAGES.under(spark, job.output)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        enriched_messages = _enrich_with_position(
            messages, read_current_checkpoints(spark, checkpoint_table)
        )
        unindexable_messages = enriched_messages.filter(usable.all_not_null("reason"))
        if strict and (example := unindexable_messages.first()):
            raise UnindexablePassageError(
                f"message {example.msg_id} at card {example.card}: {example.reason}"
            )
        held_table.upsert(unindexable_messages, batch_id)
        documents_table.upsert(_build_latest_documents(enriched_messages), batch_id)
        if preview_rows:
            documents_table.written_by(batch_id).show(preview_rows)

    return start_feed_batches(spark, job, "passage_index", write_batch)


def retry_held_messages(checkpoints: DataFrame, output: str) -> DataFrame:
    """Index the held messages whose coordinates are now available, and return each retried message's outcome.

    Run this while the index job is stopped. Documents are written before their held messages are deleted, and
    the latest arrival wins regardless of write order, so an interrupted retry is safe to rerun.
    """
    documents_table, held_table = (
        layout.under(checkpoints.sparkSession, output)
        for layout in (DOCUMENTS, HELD_MESSAGES)
    )
    retried = materialize(
        _enrich_with_position(
            held_table.read().filter(usable.all_not_null("car")), checkpoints
        )
    )
    documents_table.upsert(_build_latest_documents(retried))
    held_table.delete(retried.filter(col("reason").isNull()))
    outcome = {
        "id": document_id(col("car"), col("time")),
        "recovered": col("reason").isNull(),
    }
    return retried.withColumns(outcome).select(
        "msg_id", "id", "card", "recovered", "position.lon", "position.lat"
    )


def read_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`start_passage_index`."""
    return DOCUMENTS.read(spark, output).drop("day", *DOCUMENTS.newest_by)


def _index_stored_feed(spark: SparkSession, data_dir: str) -> str:
    job = Job.over(spark, data_dir, "passage_feed")
    start_passage_index(
        spark, job, table_path(data_dir, "checkpoints")
    ).awaitTermination()
    return job.output


def passage_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every passage as a document with its checkpoint's coordinates, for search and maps.

    Streams the stored feed through :func:`start_passage_index`. One row per ``id``, built from the plate and event
    second; the latest arrival wins. ``location`` is ``[lon, lat]`` and ``_timestamp`` is the event time in
    milliseconds. Messages with no plate or no coordinates go to ``HELD_MESSAGES``.
    """
    return read_documents(spark, _index_stored_feed(spark, data_dir))


def quarantine_retry_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the messages held for missing coordinates, after a checkpoint load has supplied them.

    Indexes the stored feed, loads the checkpoint deliveries and calls :func:`retry_held_messages`. One row per held
    message with a plate. ``recovered`` indicates whether it was indexed; if not, ``lon`` and ``lat`` are null and
    it stays in ``HELD_MESSAGES``.
    """
    output = _index_stored_feed(spark, data_dir)
    return retry_held_messages(checkpoint_load_job(spark, data_dir), output)
