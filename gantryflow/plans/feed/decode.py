"""Decode raw feed messages into typed passages. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    inline_outer,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from gantryflow.functions import json_values, usable
from gantryflow.sources.dataset import read_feed
from gantryflow.sources.schemas import RECORD_FIELDS, RECORD_TYPES
from gantryflow.storage.tables import Layout

MESSAGE_COLUMNS = ("msg_id", "arrived_at", *RECORD_FIELDS)
REJECT_COLUMNS = ("msg_id", "topic", "partition_no", "offset_no", "reason", "payload")
QUARANTINE = Layout(
    "quarantine",
    "msg_id bigint, topic string, partition_no int, offset_no bigint, reason string, payload string",
)

# Fast path: nearly all payloads list their fields in schema order, with simple values and any unknown fields
# last. A single regex validates these payloads and extracts their values, several times faster than the
# fallback parser used for the rest.
_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_PLAIN_INTEGER = r"(?:0|[1-9][0-9]{0,17}+)"
_PLAIN_DECIMAL = rf"-?+{_PLAIN_INTEGER}(?:\.[0-9]++)?+"
_PLAIN_TIME = r"(?:0|[1-3][0-9]{0,9}+)"
_FIELD_END = r'(?:, ?+(?=")|(?=\}))'


def _fast_path_field_pattern(name: str) -> str:
    """Build the regex for an optional field, with two capture groups that concatenate to its value.

    Strings keep their opening quote to distinguish an empty string from a missing one. Numbers may be quoted.
    """
    if RECORD_TYPES[name] == "string":
        value_pattern = rf'(")({_PLAIN_TEXT})"'
    else:
        integer_pattern = (
            rf"({_PLAIN_TIME if name == 'time' else _PLAIN_INTEGER})(?:\.0)?+"
        )
        number_pattern = (
            integer_pattern if RECORD_TYPES[name] == "bigint" else f"({_PLAIN_DECIMAL})"
        )
        value_pattern = f'{number_pattern}|"{number_pattern}"'
    return f'(?:"{name}": ?+(?:{value_pattern}|null){_FIELD_END})?+'


_UNKNOWN_NAME = f'"(?!(?:{"|".join(RECORD_FIELDS)})"){_PLAIN_TEXT}"'
_UNKNOWN_FIELD = f'{_UNKNOWN_NAME}: ?+(?:"{_PLAIN_TEXT}"|{_PLAIN_DECIMAL}|true|false|null){_FIELD_END}'
_FAST_PATH_PATTERN = rf"\A *+\{{{''.join(map(_fast_path_field_pattern, RECORD_FIELDS))}(?:{_UNKNOWN_FIELD})*+(\}})[ \r\n]*+\z"

_NUMBER_PARSERS = {
    "bigint": json_values.whole_number,
    "double": json_values.finite_number,
}


def _extract_values(payload: Column) -> Column:
    """Extract the nine values as strings, followed by the closing brace only if the payload matches the fast path."""
    brace_group = 2 * len(RECORD_FIELDS) + 1
    replacement = (
        "".join(f"${group}${group + 1}\n" for group in range(1, brace_group, 2))
        + f"${brace_group}"
    )
    return split(
        regexp_replace(payload, rf"{_FAST_PATH_PATTERN}|\A(?s:.*)", replacement), "\n"
    )


def _parse_fast_path_record(values: Column) -> Column:
    fields = []
    for index, (name, data_type) in enumerate(RECORD_TYPES.items()):
        raw_value = values[index]
        if data_type == "string":
            fields.append(when(raw_value != "", substr(raw_value, lit(2))).alias(name))
        else:
            fields.append(
                when(raw_value != "", raw_value.cast(data_type))
                .otherwise(0)
                .alias(name)
            )
    return struct(*fields, lit(None).cast("string").alias("reason"))


def _parse_fallback_record(tokens: Column) -> Column:
    """Parse the record fields from any JSON object. Numeric values invalid for their field's type become null."""
    field_tokens = {name: json_values.get_token(tokens, name) for name in RECORD_FIELDS}
    string_fields = {
        name: json_values.as_text(field_tokens[name])
        for name in _fields_of_type("string")
    }
    has_nested_value = reduce(
        or_, (json_values.is_nested(field_tokens[name]) for name in string_fields)
    )
    reason = when(tokens.isNull(), "malformed").when(has_nested_value, "bad_field")

    def parse_numbers(kind: str) -> Column:
        raw_tokens = array(*(field_tokens[name] for name in _fields_of_type(kind)))
        zero_filled = transform(
            raw_tokens, lambda token: coalesce(json_values.as_text(token), lit("0"))
        )
        return transform(zero_filled, _NUMBER_PARSERS[kind]).alias(kind)

    def build_record(numbers: Column) -> Column:
        numeric_fields = {
            name: numbers[kind][index]
            for kind in _NUMBER_PARSERS
            for index, name in enumerate(_fields_of_type(kind))
        }
        return struct(
            *(
                (string_fields | numeric_fields)[name].alias(name)
                for name in RECORD_FIELDS
            ),
            reason.alias("reason"),
        )

    return json_values.evaluate_once(
        struct(*map(parse_numbers, _NUMBER_PARSERS)), build_record
    )


def _fields_of_type(kind: str) -> list[str]:
    return [name for name in RECORD_FIELDS if RECORD_TYPES[name] == kind]


@cache
def _record() -> Column:
    """Return the parsed ``payload`` in a single-element array, using the fast-path ``_values`` where possible."""
    fast_path = array(_parse_fast_path_record(col("_values")))
    fallback = transform(
        array(json_values.parse_named_tokens(col("payload"), RECORD_FIELDS)),
        _parse_fallback_record,
    )
    return when(element_at("_values", -1) == "}", fast_path).otherwise(fallback)


def check_messages(feed: DataFrame) -> DataFrame:
    """Decode and validate each message, adding its nine fields and a rejection ``reason`` (null if valid).

    A valid payload is exactly one strict JSON object. String fields accept strings, numbers and booleans.
    Numeric fields accept quoted or unquoted numbers and default to 0 when absent or null. Unknown fields are
    ignored, and duplicate keys use the last value. The rejection reasons are ``empty``, ``malformed`` and
    ``bad_field``; the fields of a rejected message are undefined. No payload can make the job fail.
    An escaped unpaired surrogate, which UTF-8 cannot encode, is replaced with a question mark.

    Spark's JSON parser limits nesting to about 1,000 levels and field names to about 50,000 characters. Payloads
    beyond these limits are rejected as ``malformed`` and quarantined in full.
    """
    payload = col("payload")
    records = feed.withColumn("_values", _extract_values(payload)).withColumn(
        "_record", _record()
    )
    # inline() blocks predicate pushdown, so downstream filters never repeat the decoding.
    decoded = records.select(*feed.columns, inline_outer("_record"))
    has_valid_numbers = usable.all_not_null("card", "road_id", "time", "speed") & col(
        "time"
    ).between(0, usable.MAX_EPOCH_SECOND)
    reason = (
        when(col("reason").isNull(), when(~has_valid_numbers, "bad_field"))
        .when(payload.rlike(r"[^ \t\r\n]"), col("reason"))
        .otherwise("empty")
    )
    return decoded.withColumn("reason", reason)


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the ID, arrival time and record fields of the messages that passed :func:`check_messages`."""
    return decoded.filter(col("reason").isNull()).select(*MESSAGE_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the feed position, reason and raw payload of the messages that failed :func:`check_messages`."""
    return decoded.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def find_rejects(feed: DataFrame) -> DataFrame:
    """Return the same rows as :func:`rejected_messages`, without decoding fast-path payloads, which are always valid."""
    return rejected_messages(
        check_messages(
            feed.filter(
                col("payload").isNull() | ~col("payload").rlike(_FAST_PATH_PATTERN)
            )
        )
    )


def decode_with_rejects(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return decoded ``columns``, plus ``_reject`` for invalid messages. Small enough to cache for :func:`split_rejects`."""
    reject = when(col("reason").isNotNull(), struct(*REJECT_COLUMNS))
    return check_messages(feed).select(*columns, reject.alias("_reject"))


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on ``_reject`` into valid rows and rejects. The rejects use the quarantine table's schema."""
    is_rejected = col("_reject").isNotNull()
    return decoded.filter(~is_rejected).drop("_reject"), decoded.filter(
        is_rejected
    ).select("_reject.*")


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw JSON messages into typed passages, tolerating minor format variations and skipping invalid messages.

    Returns one row per valid message, with its ID, arrival time and the nine fields. Missing strings are null and
    missing numbers are 0. See :func:`check_messages` for the validation rules.
    """
    return valid_messages(check_messages(read_feed(spark, data_dir)))
