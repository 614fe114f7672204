"""Strict parsing of JSON objects using Spark's built-in JSON parser.

By default, ``from_json`` ignores text after the first object, reformats numbers and cannot distinguish
the string ``"[1]"`` from the array ``[1]``. Two regex replacements before parsing work around this:
every string is prefixed with a marker, and every bare number, boolean and null is quoted. Each
top-level value is then returned as a *token* whose first character identifies its JSON type. The object
is parsed as the first element of an array whose second element is a sentinel. The sentinel key has no
marker, so no payload can forge it, and it is reached only if the payload is exactly one object.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

_STRING_MARKER = "s"
_SENTINEL_KEY = "end"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\(?s:.)?)*+'
_BARE_VALUE_PATTERN = (
    rf"(?<![0-9])({_NUMBER_PATTERN}|true|false|null)(?=[ \t\r\n]*+[,}}\]])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def _parse_object(payload: Column, element_type: str) -> Column:
    marked = regexp_replace(
        payload, f'"({_STRING_BODY_PATTERN}"?)', f'"{_STRING_MARKER}$1'
    )
    quoted = regexp_replace(
        marked, f'"({_STRING_BODY_PATTERN})"?|{_BARE_VALUE_PATTERN}', '"$1$2"'
    )
    wrapped = concat(lit('{"list":['), quoted, lit(f',{{"{_SENTINEL_KEY}":""}}]}}'))
    parsed = from_json(
        wrapped, f"list array<{element_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def extract_single_object(record: Column) -> Column:
        has_sentinel = (size(record["list"]) == 2) & get(record["list"], 1)[
            _SENTINEL_KEY
        ].isNotNull()
        return when(record["broken"].isNull() & has_sentinel, get(record["list"], 0))

    return evaluate_once(parsed, extract_single_object)


def parse_named_tokens(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named fields for :func:`get_token`. Return null unless the payload is exactly one JSON object."""
    fields = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in names)
    return _parse_object(payload, f"struct<{fields}, `{_SENTINEL_KEY}`: string>")


def get_token(tokens: Column, name: str) -> Column:
    """Return a token from :func:`parse_named_tokens`, or null if absent. Duplicate keys yield the last value."""
    return tokens[_STRING_MARKER + name]


def parse_all_tokens(payload: Column) -> Column:
    """Parse all fields, in order, into ``key`` and ``value`` tokens.

    Returns null unless the payload is exactly one JSON object.
    """
    return map_entries(_parse_object(payload, "map<string, string>"))


def json_type(token: Column) -> Column:
    """Return a token's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    types = create_map(
        *(lit(part) for entry in _TYPE_BY_FIRST_CHAR.items() for part in entry)
    )
    return coalesce(try_element_at(types, substring(token, 1, 1)), lit("number"))


def is_nested(token: Column) -> Column:
    """Check whether a token is a JSON array or object."""
    return token.isNotNull() & (token.startswith("[") | token.startswith("{"))


def as_text(token: Column) -> Column:
    """Convert a token to text: strings unescaped, other values as written, and null for missing or null values."""
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2))).when(
        token != "null", token
    )


def whole_number(text: Column) -> Column:
    """Parse a JSON number as a long if it exactly equals a 64-bit integer (``7.0``, ``7e2``), else return null."""
    digits = replace(regexp_extract(text, r"[0-9.]++", 0), lit("."))
    significant_digits = length(regexp_extract(digits, r"\A[0-9]*[1-9]", 0))
    integer_digits = length(regexp_extract(text, r"[0-9]++", 0))
    exponent = coalesce(
        regexp_extract(text, r"[eE](.++)", 1).try_cast("double"), lit(0.0)
    )
    return (
        when(text.try_cast("long").cast("string") == text, text.try_cast("long"))
        .when(~text.rlike(rf"\A{_NUMBER_PATTERN}\z"), None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= integer_digits + exponent,
            text.try_cast("decimal(20,0)").try_cast("long"),
        )
    )


def finite_number(text: Column) -> Column:
    """Parse a JSON number as a double. Return null for invalid input or on overflow."""
    value = text.try_cast("double")
    return when(
        text.rlike(rf"\A{_NUMBER_PATTERN}\z") & (F.abs(value) < float("inf")), value
    )
