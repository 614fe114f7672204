"""Merge feed messages into the record archive, deduplicating records that the producer resent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from gantryflow.functions import clock, usable
from gantryflow.plans.feed import decode
from gantryflow.sources.dataset import read_feed, read_passages
from gantryflow.sources.schemas import RECORD, RECORD_FIELDS, RECORD_TYPES
from gantryflow.storage.pruning import time_pruning_predicate
from gantryflow.storage.tables import Layout, Table
from gantryflow.storage.workspace import cached, materialize, new_folder

RECORDS = Layout("records", f"{RECORD}, day date", time="day", partitioned=True)


def _day() -> Column:
    return clock.to_local_date("time").alias("day")


def passages_to_records(passages: DataFrame) -> DataFrame:
    """Convert stored passages to distinct records, filling null numeric fields with 0 to match the feed."""
    zero_filled = {
        name: coalesce(name, lit(0))
        for name, data_type in RECORD_TYPES.items()
        if data_type != "string"
    }
    records = (
        passages.withColumnRenamed("time_s", "time")
        .withColumns(zero_filled)
        .select(*RECORD_FIELDS)
    )
    return (
        records.filter(col("time").between(0, usable.MAX_EPOCH_SECOND))
        .distinct()
        .select("*", _day())
    )


def insert_new_records(messages: DataFrame, archive: Table) -> None:
    """Atomically append records not yet in the archive, reading only the day partitions of the incoming messages.

    A single aggregation both deduplicates the messages and identifies records that are already stored.
    """
    incoming = messages.select(*RECORD_FIELDS, _day(), lit(False).alias("stored"))
    existing = archive.read(time_pruning_predicate(incoming, "day")).withColumn(
        "stored", lit(True)
    )
    records = (
        incoming.unionByName(existing)
        .groupBy(*RECORD_FIELDS)
        .agg(bool_or("stored").alias("stored"))
    )
    archive.append(records.filter(~col("stored")).select("*", _day()))


def merge_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Merge raw messages into the archive in ``output_dir`` and return merge statistics per day."""
    spark = feed.sparkSession
    archive = RECORDS.under(spark, output_dir)
    quarantine = decode.QUARANTINE.under(spark, output_dir)
    pre_merge_records = archive.read()
    with cached(decode.decode_with_rejects(feed, RECORD_FIELDS)) as decoded:
        messages, rejects = decode.split_rejects(decoded)
        quarantine.append(rejects.join(quarantine.read(), "msg_id", "left_anti"))
        insert_new_records(messages, archive)
        incoming_counts = materialize(
            messages.groupBy(_day()).agg(count("*").alias("offered"))
        )
    inserted = col("merged") - col("stored")
    return (
        archive.read()
        .groupBy("day")
        .agg(count("*").alias("merged"))
        .join(
            pre_merge_records.groupBy("day").agg(count("*").alias("stored")),
            "day",
            "left",
        )
        .join(incoming_counts, "day", "left")
        .fillna(0)
        .select(
            "day",
            "stored",
            inserted.alias("inserted"),
            (col("offered") - inserted).alias("skipped"),
            "merged",
        )
    )


def archive_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the archive of stored passages, deduplicating resent records.

    Returns one row per event ``day``, counting the distinct records ``stored`` before the merge, those ``inserted``,
    the valid messages ``skipped`` as duplicates, and the ``merged`` total. Records are duplicates if all nine
    fields match.
    """
    output_dir = new_folder(spark, "archive")
    RECORDS.under(spark, output_dir).append(
        passages_to_records(read_passages(spark, data_dir))
    )
    return merge_feed(read_feed(spark, data_dir), output_dir)
