"""Readers for a data directory, which holds one Parquet file or directory per input table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.sources import schemas
from gantryflow.storage.files import Location

# The typical size of a Parquet row group, which is the smallest split a task can read.
BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files from any path using an input table's declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_path(spark, table_path(data_dir, table_name), table_name)


def read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored passages, including duplicates."""
    return read_table(spark, data_dir, "passages")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored raw messages, repartitioning them for decoding if needed."""
    return repartition_small_feed(
        read_table(spark, data_dir, "passage_feed"),
        table_path(data_dir, "passage_feed"),
    )


def repartition_small_feed(feed: DataFrame, path: str) -> DataFrame:
    """Repartition a feed whose files are too small to use every core, since decoding is the expensive step.

    A large feed is returned unchanged to avoid shuffling its payloads.
    """
    cores = feed.sparkSession.sparkContext.defaultParallelism
    location = Location(feed.sparkSession, path)
    is_small = location.exists() and location.size() < cores * BYTES_PER_CORE // 4
    return feed.repartition(cores, "msg_id") if is_small else feed


def deduplicate_passages(passages: DataFrame, *columns: str) -> DataFrame:
    """Select ``passage_id`` and the given columns, and drop duplicates.

    Rows with the same ID are identical, so ``distinct`` is sufficient. It runs as a hash aggregation
    with a map-side combine, which prevents skew from a heavily duplicated passage.
    """
    return passages.select("passage_id", *columns).distinct()
