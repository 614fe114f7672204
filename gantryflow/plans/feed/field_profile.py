"""Profile the feed for schema drift: new fields, and known fields whose JSON type changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    inline,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
)

from gantryflow.functions import json_values
from gantryflow.sources.dataset import read_feed
from gantryflow.sources.schemas import RECORD_FIELDS, RECORD_TYPES

# Fast path: a payload with exactly the nine expected fields and types is matched by regex, without JSON parsing.
_FULL_SHAPE = {
    name: "string" if data_type == "string" else "number"
    for name, data_type in RECORD_TYPES.items()
}
_PLAIN_VALUE = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "number": r"(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+",
}
_FULL_RECORD_PATTERN = (
    r"\A\{"
    + ",".join(
        f'"{name}":{_PLAIN_VALUE[json_type]}' for name, json_type in _FULL_SHAPE.items()
    )
    + r"\}\z"
)


def _field_struct(name: Column, json_type: Column) -> Column:
    return struct(name.alias("field_name"), json_type.alias("json_type"))


def _infer_shape(payload: Column) -> Column:
    """Infer a JSON object's schema as an ordered array of field names and types."""
    expected_fields = array(
        *(
            _field_struct(lit(name), lit(json_type))
            for name, json_type in _FULL_SHAPE.items()
        )
    )
    inferred_fields = transform(
        json_values.parse_all_tokens(payload),
        lambda entry: _field_struct(
            json_values.as_text(entry["key"]), json_values.json_type(entry["value"])
        ),
    )
    return when(payload.rlike(_FULL_RECORD_PATTERN), expected_fields).otherwise(
        inferred_fields
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Return the message count and first arrival time per topic, top-level field and JSON type.

    Includes every payload that is a single JSON object, even if it fails validation. Messages are aggregated
    by schema first, so only the few distinct schemas are exploded.
    """
    schema_counts = feed.groupBy(
        "topic", _infer_shape(col("payload")).alias("shape")
    ).agg(count("*").alias("messages"), F.min("arrived_at").alias("first_arrival"))
    deduplicated_fields = F.filter(
        "shape",
        lambda field, index: array_position("backwards", field["field_name"])
        == size("shape") - index,
    )
    return (
        schema_counts.withColumn("backwards", reverse("shape.field_name"))
        .select("topic", inline(deduplicated_fields), "messages", "first_arrival")
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_arrival").alias("first_arrival"),
        )
        .withColumn("known", col("field_name").isin(*RECORD_FIELDS))
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types on each topic, to detect when a producer changes its schema.

    Returns one row per ``topic``, top-level ``field_name`` and ``json_type``, with its number of ``messages`` and
    its ``first_arrival``. ``known`` flags the nine passage fields.
    """
    return profile_fields(read_feed(spark, data_dir))
