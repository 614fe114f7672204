"""Readers and writers for order-sensitive text files: checkpoint deliveries and stored JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    replace,
    struct,
)

from gantryflow.operators.ordering import with_row_number_per_key
from gantryflow.sources import schemas

# Line logs quote every field and escape line breaks, so arbitrary text round-trips and the files stay splittable.
_LINE_LOG_OPTIONS = {
    "header": "false",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}
_LINE_LOG_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00")]


def _file_time() -> Column:
    """Return UTC midnight of the ``yyyy-MM-dd`` date in the file name, falling back to the modification time."""
    file_date = regexp_substr("_metadata.file_name", lit(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    return coalesce(
        concat(file_date, lit("T00:00:00Z")).try_cast("timestamp"),
        "_metadata.file_modification_time",
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, sequence_key: Column
) -> DataFrame:
    """Read lines as ``text``, ``file_time``, ``file_name`` and ``line_no``.

    Lines are numbered per ``sequence_key``, ordered by file path and position within the file.
    """
    lines = spark.read.schema("text string").text(path, recursiveFileLookup=True)
    lines_with_position = lines.select(
        "text",
        _file_time().alias("file_time"),
        "_metadata.file_name",
        sequence_key.alias("_sequence"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_position"),
    )
    return with_row_number_per_key(
        lines_with_position, ["_sequence"], col("_split"), [col("_position")], "line_no"
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of headerless ``card,lon,lat`` files, numbered within their ``file_name``.

    Lines are read whole and split later. They have no quoting and any number of fields, and rejected
    ones, blank ones included, must reach the quarantine as they came.
    """
    lines = _read_numbered_lines(
        spark, folder, struct(_file_time(), "_metadata.file_name")
    )
    return lines.selectExpr(
        "line_no AS line_id",
        "file_time AS delivered_at",
        "text AS line_text",
        "file_name",
    )


def write_line_log(lines: DataFrame, folder: str) -> None:
    """Write delivery lines as headerless CSV: line ID (which records the order), delivery time and quoted text."""
    text = col("line_text")
    for raw, escaped in _LINE_LOG_ESCAPES:
        text = replace(text, lit(raw), lit(escaped))
    lines.select("line_id", "delivered_at", text).write.options(
        **_LINE_LOG_OPTIONS
    ).csv(folder)


def read_line_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read and unescape the lines written by :func:`write_line_log`."""
    text = coalesce("line_text", lit(""))
    for raw, escaped in reversed(_LINE_LOG_ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    lines = (
        spark.read.schema(schemas.CHECKPOINT_LINES)
        .options(**_LINE_LOG_OPTIONS)
        .csv(folder)
    )
    return lines.withColumn("line_text", text)


def read_json_lines(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read JSON Lines files as one sequence of feed messages, using the line number as offset and message ID."""
    return _read_numbered_lines(spark, path, lit(topic)).select(
        col("line_no").alias("msg_id"),
        lit(topic).alias("topic"),
        lit(0).alias("partition_no"),
        col("line_no").alias("offset_no"),
        col("file_time").alias("arrived_at"),
        col("text").alias("payload"),
    )
