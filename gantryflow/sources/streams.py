"""Sources for streaming jobs: an append-only directory of Parquet files, or Kafka topics."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, raise_error, when

from gantryflow.sources import schemas
from gantryflow.sources.dataset import BYTES_PER_CORE, repartition_small_feed
from gantryflow.storage.files import Location

# A Kafka message ID packs the offset into the high bits, followed by topic and partition fields of these widths.
_TOPIC_BITS = 4
_PARTITION_BITS = 14


class Source(Protocol):
    """A data source that can be streamed from the beginning."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the currently available rows as a batch DataFrame."""


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a Parquet file or an append-only directory of Parquet files.

    Attributes:
        path: the file or directory to read.
        schema: the DDL schema; defaults to the raw feed schema.
        topics: the feed topics to keep; if empty, all are kept.
        files_per_batch: the maximum files per micro-batch. By default, batches are sized in bytes to fit the cluster.
    """

    path: str
    schema: str = schemas.FEED
    topics: tuple[str, ...] = ()
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return self._spread(self._of_topics(self._followed(spark)))

    def file_names(self, spark: SparkSession) -> DataFrame:
        """Stream only each row's source ``file`` path, with the same micro-batches and offsets as :meth:`stream`."""
        return self._followed(spark).select(col("_metadata.file_path").alias("file"))

    def rows_in(self, spark: SparkSession, file_paths: tuple[str, ...]) -> DataFrame:
        """Read the given paths from :meth:`file_names` as a batch DataFrame."""
        patterns = (_escape_glob(unquote(file_path)) for file_path in file_paths)
        return self._spread(
            self._of_topics(spark.read.schema(self.schema).parquet(*patterns))
        )

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the currently available rows as a batch DataFrame."""
        return self._of_topics(
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def _followed(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        return reader.parquet(
            _glob_for_file(self.path)
            if Location(spark, self.path).is_file()
            else self.path
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        return (
            repartition_small_feed(df, self.path) if self.schema == schemas.FEED else df
        )

    def _of_topics(self, df: DataFrame) -> DataFrame:
        return df.filter(col("topic").isin(*self.topics)) if self.topics else df


@dataclass(frozen=True)
class KafkaSource:
    """A source that reads Kafka topics from their earliest offsets. Requires Spark's Kafka connector on the classpath.

    Append new topics to the end of ``topics``, because a topic's index is encoded in its message IDs.
    """

    servers: str
    topics: tuple[str, ...]
    messages_per_batch: int = 50_000_000

    def options(self, cores: int) -> dict[str, str]:
        """Return the connector options. Offsets are stored in the job's state directory, not committed to Kafka."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "minPartitions": str(cores),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        reader = spark.readStream.format("kafka").options(
            **self.options(spark.sparkContext.defaultParallelism)
        )
        return feed_from_kafka(reader.load(), self.topics)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the currently available rows as a batch DataFrame."""
        reader = spark.read.format("kafka").options(
            **self.options(spark.sparkContext.defaultParallelism)
        )
        return feed_from_kafka(reader.load(), self.topics)


def feed_from_kafka(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to the feed schema. Message IDs are unique, deterministic and increase with the offset."""
    if not 1 <= len(topics) <= 2**_TOPIC_BITS:
        raise ValueError(f"name 1 to {2**_TOPIC_BITS} topics")
    topic_index = array_position(lit(list(topics)), col("topic")) - 1
    partition_limit_error = raise_error(
        f"a topic may have up to {2**_PARTITION_BITS} partitions"
    )
    partition = when(
        col("partition") < 2**_PARTITION_BITS, col("partition")
    ).otherwise(partition_limit_error)
    return records.select(
        (
            (col("offset") * 2**_TOPIC_BITS + topic_index) * 2**_PARTITION_BITS
            + partition
        ).alias("msg_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def _glob_for_file(file_path: str) -> str:
    """Build a glob that matches only this file, since the file stream source accepts only directories and globs."""
    directory, separator, file_name = _escape_glob(file_path).rpartition("/")
    return f"{directory}{separator}{{{file_name}}}"


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\,])", r"\\\1", path)
