"""Test data builders. All plates, locations and malformed messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gantryflow.sources.schemas import RECORD_FIELDS, TABLES

HOUR, DAY = 3600, 86400
# Monday, 3 March 2025, 00:00 UTC. Daylight saving time starts in New York six days later.
MONDAY_EPOCH_SECONDS = 1_740_960_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    "heartbeat",
    '[{"car":"A"}]',
    '{"car":"A",',
    '{"car":"A"}{"car":"B"}',
    '{"car":"A"},{"end":""}]',
    '{"car":"A",}',
    "{'car':'A'}",
    '{"speed":NaN}',
    '{"card":01}',
    '{"car":"tab\there"}',
    '{"car":["A"]}',
    '{"card":7.5}',
    '{"card":9223372036854775808}',
    '{"card":" 7"}',
    '{"road_id":true}',
    '{"time":4102444800}',
    '{"time":-1}',
    '{"speed":"NaN"}',
    '{"speed":1e999}',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    ' {\n"card" : "2" ,\t"car":"\\u0041\\"\\\\" } ',
    '{"car":1.50,"city_code":true,"camera_id":-0,"card":2e0,"speed":"1E2"}',
    '{"card":"x","card":3,"car":"A","car":null,"Speed":[1,{"speed":"no"}]}',
    '{"extra":{"car":[[],{}],"s":"}"},"card":-9223372036854775808,"time":4102444799}',
    '{"car":"[1]","orientation":"null","speed":-0.0}',
    '{"car":"[1]","orientation":"null","speed":0}',
    '{"car":"","road_id":1,"speed":1e300}',
]


def at(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a UTC timestamp."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def make_passage(
    passage_id: int,
    car: str | None = "A",
    card: int | None = 1,
    time_s: int | None = MONDAY_EPOCH_SECONDS,
    **overrides,
) -> dict:
    """Build a passage row that by default arrives one second after its event time."""
    location = {
        "city_code": "01",
        "county_code": "0101",
        "camera_id": "north",
        "orientation": "N",
        "road_id": 1,
    }
    arrival = {} if "arrived_at" in overrides else {"arrived_at": at(time_s + 1)}
    event = {
        "passage_id": passage_id,
        "car": car,
        "card": card,
        "time_s": time_s,
        "speed": 50.0,
    }
    return {**event, **location, **arrival, **overrides}


def make_raw_message(
    msg_id: int,
    arrived_s: float,
    payload: str | None,
    topic: str = "main",
    partition_no: int = 0,
) -> dict:
    """Build a feed message from a raw payload, using the message ID as its offset."""
    position = {"topic": topic, "partition_no": partition_no, "offset_no": msg_id}
    return {
        "msg_id": msg_id,
        **position,
        "arrived_at": at(arrived_s),
        "payload": payload,
    }


def make_message(
    msg_id: int, arrived_s: float = MONDAY_EPOCH_SECONDS, **overrides
) -> dict:
    """Build a feed message with a valid JSON payload."""
    record = {
        "car": "A",
        "card": 1,
        "road_id": 1,
        "time": int(arrived_s),
        "speed": 50.0,
        **overrides,
    }
    return make_raw_message(msg_id, arrived_s, json.dumps(record))


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically write rows to a single Parquet file."""
    columns = (column.split() for column in TABLES[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.replace(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


_PLATES = [
    "AB123",
    "AB124",
    "ab-123",
    "ＡＢ·１２３",
    "汀A1",
    "😀A1",
    "Ｚ",
    "😀",
    "TAXI",
    "TAXI",
    "TAXI",
    " ",
    "",
    None,
]
_CONVOY_PLATES = ["LEAD", "MIDDLE", "REAR"]
_MISREAD_PLATES = [
    "AB12",
    "AB1233",
    "XAB123",
    "AB125",
    "BA123",
    "岚A1",
    "A1",
    "TAX1",
    "T" * 300,
]
_GAPS_SECONDS = [0, 0, 1, 2, 5, 6, 30, 31, 40, 90, 150, 300, 599, 600, 1799, 1800, 1801]
_SPEEDS = [
    0.0,
    5.5,
    12.0,
    19.9,
    19.9,
    20.0,
    48.25,
    60.0,
    120.0,
    120.5,
    300.0,
    300.5,
    -1.0,
    float("nan"),
    None,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six tables, with events clustered around day and hour boundaries and job thresholds."""
    rng = random.Random(seed)
    passages = _make_edge_case_passages(rng)
    feed = _make_edge_case_feed(rng, passages)
    sampled_rows = rng.sample(passages, 30) + rng.sample(feed, 30)
    arrival_times = [row["arrived_at"].replace(microsecond=0) for row in sampled_rows]
    changes = [
        {
            "change_id": change_id,
            "car": rng.choice(["AB123", "TAXI", "汀A1", "", "NEVER"]),
            "change_kind": rng.choice(["add", "add", "remove", "remove", "note"]),
            "changed_at": rng.choice(arrival_times)
            + timedelta(seconds=rng.choice([0, 0, 0, 4, 5])),
        }
        for change_id in rng.sample(range(1000), 200)
    ]
    checkpoints = [
        (str(card), f"{123.26 + card * 0.02:.2f}", "34.17") for card in range(1, 6)
    ]
    checkpoints += [
        ("6", " 123.3984375", "34.189453125 "),
        ("7", "120.1", None),
        ("08", "120", "30"),
        ("9", "NaN", "30"),
    ]
    return {
        "passages": passages,
        "passage_feed": feed,
        "checkpoints": [
            dict(zip(["card", "lon", "lat"], checkpoint))
            for checkpoint in [*checkpoints, ("-1", "180", "90")]
        ],
        "checkpoint_lines": _make_edge_case_lines(rng),
        "watchlist": [
            {"car": car}
            for car in ["AB123", "TAXI", "😀A1", "LEAD", "", "- ", "T" * 299, "NEVER"]
        ],
        "watchlist_changes": changes,
    }


def _make_edge_case_passages(rng: random.Random) -> list[dict]:
    events = []
    for _ in range(130):
        car = rng.choice(_PLATES)
        event_time_s = (
            MONDAY_EPOCH_SECONDS
            + rng.choice([0, 1, 2, 6, 7, 8, 9]) * DAY
            + rng.choice([0, 2, 6, 12, 16]) * HOUR
        )
        event_time_s -= rng.choice(_GAPS_SECONDS)
        for _ in range(rng.randint(1, 12)):
            events.append(
                (
                    car,
                    rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, -1, None]),
                    event_time_s,
                    None,
                )
            )
            event_time_s += rng.choice(_GAPS_SECONDS)
    for day, card in [(1, 1), (2, 2), (2, 3), (7, 4)]:
        lead_time_s = MONDAY_EPOCH_SECONDS + day * DAY + 100 * (card - 2) - 3
        events += [
            (car, card, lead_time_s + 5 * position, "north")
            for position, car in enumerate(_CONVOY_PLATES)
        ]
    events += [
        (
            "ENDLESS",
            1 if 20 < step < 60 else step * step % 5,
            MONDAY_EPOCH_SECONDS + 1500 * step,
            None,
        )
        for step in range(90)
    ]
    events += [(car, 1, MONDAY_EPOCH_SECONDS + 77, None) for car in _MISREAD_PLATES]

    rows = []
    for passage_id, (car, card, event_time_s, camera) in zip(
        rng.sample(range(10**6), len(events)), events
    ):
        delay = rng.choice(
            [0, 0, 0, 0.5, 1, 60, 61, -60, -60.5, -8 * HOUR, DAY, DAY + 1, 2 * DAY]
        )
        corrupt_time_s = rng.choice(
            [None, -1, 0, 4_102_444_799, 4_102_444_800, 2**63 - 1, -(2**63)]
        )
        overrides = {
            "arrived_at": at(
                min(event_time_s + delay, MONDAY_EPOCH_SECONDS + 10 * DAY)
            ),
            "city_code": rng.choice(["01", "01", "02", "unknown", "", None]),
            "county_code": rng.choice(["0101", "0101", "0102", "", None]),
            "camera_id": camera or rng.choice(["north", "north", "south", "", None]),
            "orientation": rng.choice(["N", "S", "西", "😀", "Ｎ", "", None]),
            "road_id": rng.choice([1, 1, 1, 2, 0, None]),
            "speed": rng.choice(_SPEEDS),
        }
        time_s = corrupt_time_s if not camera and rng.random() < 0.04 else event_time_s
        rows.append(make_passage(passage_id, car, card, time_s, **overrides))
    resent_rows = [
        {**row, "passage_id": 10**6 + i} for i, row in enumerate(rng.sample(rows, 30))
    ]
    rows += resent_rows + rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _make_edge_case_feed(rng: random.Random, passages: list[dict]) -> list[dict]:
    payloads = [*MALFORMED_PAYLOADS, *EDGE_CASE_PAYLOADS]
    for row in rng.choices(rng.sample(passages, 150), k=450):
        record = {
            name: row["time_s" if name == "time" else name] for name in RECORD_FIELDS
        }
        record["camera_id"] = rng.choice([record["camera_id"]] * 3 + ["spare"])
        json_options = {
            "ensure_ascii": rng.random() < 0.2,
            "separators": rng.choice([(",", ":"), None]),
        }
        payloads.append(json.dumps(record, **json_options))
    rng.shuffle(payloads)
    start_time_s = MONDAY_EPOCH_SECONDS + 5 * DAY + 16 * HOUR
    return [
        make_raw_message(
            26_900 + i,
            start_time_s
            + rng.choice([0, 10 * HOUR, DAY, DAY])
            + rng.choice([*_GAPS_SECONDS, 0.5, 4.75]),
            payload,
            rng.choice(["main", "main", "spare"]),
            rng.randrange(2),
        )
        for i, payload in enumerate(payloads)
    ]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = ["", ",", ",,,", "1,2", "1,2,,", "1,2,,note", ",1,2", "card,lon,lat"]
    lines += ['"1","2","3"', "1;2;3", "+1,2,3", "-0,2,3"]
    lines += [
        "9223372036854775808,1,1",
        "east,179.9997,10",
        "west,-179.9997,10",
        "pole,0,89.9997",
        "other,180,89.9997",
    ]
    lines += [f"near{step},{10 + step * 0.00085:.5f},0" for step in range(12)]
    locations = [
        "120.1,30.1",
        "120.1,30.1",
        "120.10,30.1",
        " 121 , 31 ,x",
        "30,120",
        "1e,5",
        "Infinity,1",
    ]
    for _ in range(90):
        location = rng.choice(locations)
        lines.append(
            f"{rng.choice(['1', '2', '3', '7', '8', '9', '01', ' 1'])},{location}"
        )
    delivery_times = [
        MONDAY_EPOCH_SECONDS + offset
        for offset in (0, 5, 1800, DAY, DAY + 6 * HOUR, 7 * DAY, 9 * DAY)
    ]
    return [
        {
            "line_id": line_id,
            "delivered_at": at(rng.choice(delivery_times)),
            "line_text": line,
        }
        for line_id, line in zip(rng.sample(range(1000), len(lines)), lines)
    ]
