"""Test the decoder against Python's JSON parser using handwritten and fuzzed payloads."""

import json
import math
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from gantryflow.plans.feed.decode import check_messages, find_rejects
from gantryflow.plans.feed.field_profile import profile_fields
from gantryflow.sources.dataset import read_table
from gantryflow.sources.schemas import RECORD_FIELDS, RECORD_TYPES
from tests import made_up

_JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
# Synthetic field values and corruption tokens for fuzzing.
_FIELD_VALUES = [
    *"0 -0 7 7.0 7.5 70e-1 0.7E+1 1e18 1e19 0e999 1e-999 0.000000000000000000000000007e27 1e400 1.50".split(),
    *"7.000000000000000000000000000001 9223372036854775807 9223372036854775807.0 -9223372036854775809".split(),
    *"3999999999 4102444799 4102444800 true false null [] {} [1,[2,{}]]".split(),
    "1" + "0" * 1200,
    "7." + "0" * 1200,
    *(
        '"' + text + '"'
        for text in ["", "7", "7.0", "07", "+7", "7 ", "7\\n", "1e2", "null", "s"]
    ),
    *('"' + text + '"' for text in ["Infinity", "0x1p3", "7d"]),
    *(
        '"' + text + '"'
        for text in [
            "汀A1",
            "😀",
            "\\ud83d\\ude00",
            "\\u0037",
            '\\"',
            "\\\\",
            "\\u0000",
            ":1,",
            "$1",
            " ",
        ]
    ),
    '{"car":"inner","end":""}',
]
_FIELD_NAMES = [*RECORD_FIELDS, "Car", "c\\u0061r", "end", "scar", "", "a.b"]
_CORRUPTION_TOKENS = list('"\\{}[],: \n\t\x0b﻿\x00-+.e0') + ["null", "//", "/**/"]


class _RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def _reject_json_constant(word):
    raise ValueError(word)


def _read(payload):
    try:
        value = json.loads(
            payload,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _parse_field(value, data_type):
    if value is None:
        return None if data_type == "string" else 0
    if data_type == "string" and isinstance(value, (str, bool)):
        return (
            json.dumps(value)
            if isinstance(value, bool)
            else value.encode(errors="replace").decode()
        )
    if (
        data_type == "string"
        or not isinstance(value, str)
        or not _JSON_NUMBER_PATTERN.fullmatch(value)
    ):
        raise ValueError(value)
    if data_type == "double" and math.isfinite(float(value)):
        return float(value)
    if (
        data_type == "bigint"
        and -(2**63) <= Decimal(value) < 2**63
        and Decimal(value) == int(Decimal(value))
    ):
        return int(Decimal(value))
    raise ValueError(value)


def _reference_decode(payload):
    if not (payload or "").strip(" \t\r\n"):
        return "empty"
    if (fields := _read(payload)) is None:
        return "malformed"
    try:
        record = {
            name: _parse_field(fields.get(name), data_type)
            for name, data_type in RECORD_TYPES.items()
        }
    except ValueError:
        return "bad_field"
    return (
        tuple(record.values()) if 0 <= record["time"] <= 4_102_444_799 else "bad_field"
    )


def _generate_payloads():
    rng = random.Random(3)
    defaults = {
        name: '"x"' if data_type == "string" else "12"
        for name, data_type in RECORD_TYPES.items()
    }
    objects = [
        list({**defaults, name: value}.items())
        for name in RECORD_FIELDS
        for value in _FIELD_VALUES
    ]
    objects += [
        [entry for entry in defaults.items() if rng.random() < 0.7] for _ in range(300)
    ]
    objects += [
        [*defaults.items(), ("lane", "1"), (name, value)]
        for name in _FIELD_NAMES
        for value in _FIELD_VALUES
    ]
    for _ in range(1500):
        objects.append(
            [
                (rng.choice(_FIELD_NAMES), rng.choice(_FIELD_VALUES))
                for _ in range(rng.randrange(4))
            ]
        )
    well_formed = []
    for fields in objects:
        whitespace = rng.choice(["", "", " ", "\r\n\t"])
        well_formed.append(
            "{"
            + f",{whitespace}".join(
                f'"{name}":{whitespace}{value}' for name, value in fields
            )
            + "}"
        )
    corrupted = []
    for text in rng.choices(well_formed, k=8000):
        offset = rng.randrange(len(text) + 1)
        corrupted.append(
            text[:offset]
            + rng.choice(["", *_CORRUPTION_TOKENS])
            + text[offset + rng.choice([0, 1, 1, 999]) :]
        )
    large_payloads = [
        '{"note":"' + '\\"' * 50_000 + suffix for suffix in ('"}', "")
    ] + ['{"deep":' + "[" * 200 + "]" * 200 + "}"]
    return [
        *made_up.MALFORMED_PAYLOADS,
        *made_up.EDGE_CASE_PAYLOADS,
        *well_formed,
        *corrupted,
        *large_payloads,
    ]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    messages = [
        made_up.make_raw_message(msg_id, made_up.MONDAY_EPOCH_SECONDS, payload)
        for msg_id, payload in enumerate(_generate_payloads())
    ]
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("feed"), passage_feed=messages
    )
    return read_table(spark, data_dir, "passage_feed")


def test_decoded_records_and_reject_reasons_match_reference(feed):
    rows = check_messages(feed).collect()
    for row in rows:
        assert (
            row.reason or tuple(row[name] for name in RECORD_FIELDS)
        ) == _reference_decode(row.payload), row.payload
    assert {row.reason for row in rows} == {None, "empty", "malformed", "bad_field"}


def test_find_rejects_matches_reference(feed):
    decode_results = {
        msg_id: _reference_decode(payload)
        for msg_id, payload in enumerate(_generate_payloads())
    }
    expected = {
        msg_id: result
        for msg_id, result in decode_results.items()
        if isinstance(result, str)
    }
    assert dict(find_rejects(feed).select("msg_id", "reason").collect()) == expected


def test_profile_fields_distinguishes_all_json_types(feed):
    json_types = {
        str: "string",
        _RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    objects = (_read(payload) or {} for payload in _generate_payloads())
    expected = Counter(
        (name, json_types[type(value)])
        for fields in objects
        for name, value in fields.items()
    )
    assert {
        (row.field_name, row.json_type): row.messages
        for row in profile_fields(feed).collect()
    } == expected
