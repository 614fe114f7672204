"""Readers for the tables in a corpus directory, and helpers for joining results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from gantryflow.sources.dataset import table_path
from gantryflow.storage.files import Location

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_order", "text_hash"]

# Below this many bytes per core, a table has too few row groups to use the whole cluster.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, repartitioning small tables across all cores."""
    path = table_path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    documents = spark.read.parquet(path)
    return (
        documents.repartition(num_cores)
        if Location(spark, path).size() < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else documents
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` (0 or 1) for the labeled documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` from the embeddings table."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. Null ids sort last; rows with the same id and text share a key."""
    return [
        coalesce(doc_id(), lit(2**63 - 1)).alias("doc_order"),
        xxhash64("text", col("doc_id").isNull()).alias("text_hash"),
    ]


def nest_rows(documents: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``columns`` to avoid column name collisions."""
    return documents.select(struct("*").alias("row"), *columns)


def unnest_rows_with_text(nested_rows: DataFrame, text: Column) -> DataFrame:
    """Flatten rows from :func:`nest_rows`, replacing ``text`` and recomputing ``n_chars`` if present."""
    field_names = nested_rows.schema["row"].dataType.names
    replacements = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        replacements.get(name, col("row")[name]).alias(name) for name in field_names
    )
    return nested_rows.select("row", text.alias("text")).select(*columns)
