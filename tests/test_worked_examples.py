"""Reports on a few made-up rows each, against results that were worked out by hand."""

import math
from datetime import date, datetime

import pytest

from gantryflow.catalog import REPORTS
from tests import made_up
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import DAY, HOUR, MONDAY_EPOCH_SECONDS

MONDAY_DATE = date(2025, 3, 3)


def make_monday_passage(car, card, second, **fields):
    """A passage so many seconds into Monday."""
    return {"car": car, "card": card, "time_s": MONDAY_EPOCH_SECONDS + second, **fields}


def at(second):
    return made_up.at(MONDAY_EPOCH_SECONDS + second)


def checkpoint_line_audit():
    texts = [
        "1,10,20",
        "1,11,21,note",
        "2,5,,",
        ",5,5",
        "02,5,5",
        "3,181,5",
        "4, 5 ,-90",
        "4,0,0",
    ]
    lines = [
        {"line_id": no, "delivered_at": at(DAY), "line_text": text}
        for no, text in enumerate(texts)
    ]
    lines[-1]["delivered_at"] = at(0)
    statuses = [
        ("1", "superseded"),
        ("1", "loaded"),
        (None, "short"),
        (None, "no_key"),
        ("02", "bad_key"),
    ]
    statuses += [("3", "bad_coordinates"), ("4", "loaded"), ("4", "superseded")]
    return {"checkpoint_lines": lines}, [
        (no, *status) for no, status in enumerate(statuses)
    ]


def checkpoint_outages():
    rows = [
        make_monday_passage("A", 1, 0, arrived_at=at(0)),
        make_monday_passage("A", 1, 7200),
        make_monday_passage("A", 1, 14_401),
        make_monday_passage("A", 2, 9000),
    ]
    rows += [
        make_monday_passage("A", 3, second, arrived_at=at(20_000))
        for second in (100, 7000, 14_000, 99_999)
    ]
    return {"passages": rows}, [
        (1, MONDAY_EPOCH_SECONDS + 7200, MONDAY_EPOCH_SECONDS + 14_401, False),
        (2, MONDAY_EPOCH_SECONDS + 9000, MONDAY_EPOCH_SECONDS + 20_000, True),
    ]


def vehicle_stay_places():
    rows = [
        make_monday_passage("A", 1, 0),
        make_monday_passage("A", 1, 1800),
        make_monday_passage("A", 1, 3601),
        make_monday_passage("A", 1, 3601),
        make_monday_passage("A", 1, DAY - 1100),
    ]
    rows += [
        make_monday_passage("A", 2, DAY - 1000),
        make_monday_passage("A", 2, DAY + 1000),
        make_monday_passage("A", 3, 2 * DAY),
        make_monday_passage("a", 3, 3 * DAY),
    ]
    places = [
        ("A", 2, 1, 2000, 1, MONDAY_EPOCH_SECONDS + DAY + 1000, 1),
        ("A", 1, 2, DAY - 2900, 0, MONDAY_EPOCH_SECONDS + DAY - 1100, 2),
    ]
    return {"passages": rows}, places


def checkpoint_peak_hours():
    rows = [
        make_monday_passage("A", 1, 8 * HOUR, orientation=heading)
        for heading in ("W", "E", "", "")
    ]
    rows += [make_monday_passage("A", 1, 17 * HOUR)] * 4 + [
        make_monday_passage("A", 2, DAY - 1, orientation=None)
    ]
    return {"passages": rows}, [
        (MONDAY_DATE, 1, 8, 8, 4, "E", 1),
        (MONDAY_DATE, 2, 1, 23, 1, None, 0),
    ]


def checkpoint_flow_anomalies():
    rows = [make_monday_passage("A", 1, HOUR)] * 16 + [
        make_monday_passage("A", 2, 7 * DAY + HOUR)
    ] * 9
    rows += [make_monday_passage("A", 3, 0)] + [
        make_monday_passage("A", 3, 7 * DAY)
    ] * 3
    midnight = datetime(2025, 3, 10)
    one = datetime(2025, 3, 10, 1)
    expected = [
        (1, one, 0, 16, -4.0, True),
        (2, one, 9, 0, 3.0, False),
        (3, midnight, 3, 1, 1.0, False),
    ]
    return {"passages": rows}, expected


def watchlist_periods():
    edits = [("A", "add", 5), ("A", "remove", 10), ("A", "add", 20)]
    edits += [("B", "add", 30), ("B", "remove", 30), ("C", "add", 40)]
    changes = [
        {"change_id": no, "car": car, "change_kind": kind, "changed_at": at(second)}
        for no, (car, kind, second) in enumerate(edits)
    ]
    rows = [
        make_monday_passage("A", 1, 0, arrived_at=at(second))
        for second in (9, 10, 20, 99)
    ]
    ten, twenty, forty = (
        datetime(2025, 3, 3, second=second) for second in (10, 20, 40)
    )
    expected = [
        ("A", 1, None, ten, 1),
        ("A", 2, twenty, None, 2),
        ("C", 1, forty, None, 0),
    ]
    return {
        "passages": rows,
        "watchlist": [{"car": "A"}],
        "watchlist_changes": changes,
    }, expected


def speeder_ranking():
    rows = [
        make_monday_passage("A", 1, 0, speed=130.0),
        make_monday_passage("A", 1, 59, speed=300.0),
        make_monday_passage("A", 1, 60, speed=300.1),
    ]
    rows += [
        make_monday_passage("B", 1, 0, speed=121.0),
        make_monday_passage("B", 1, DAY, speed=125.0),
        make_monday_passage("C", 1, 0, speed=120.0),
    ]
    rows += [make_monday_passage("D", 1, 0, speed=300.0)]
    expected = [
        ("B", 2, 2, 125.0, False, 1),
        ("A", 1, 1, 300.0, False, 2),
        ("D", 1, 1, 300.0, True, 3),
    ]
    return {"passages": rows, "watchlist": [{"car": "D"}]}, expected


def region_flow_rollup():
    rows = [
        make_monday_passage("A", 1, 0, speed=10.0),
        make_monday_passage("A", 2, 0, speed=30.0),
        make_monday_passage(None, 2, 0, speed=-1.0),
    ]
    rows += [
        make_monday_passage("A", None, 0, city_code="", county_code=None, speed=None)
    ]
    expected = [
        ("all", None, None, None, 4, 1, 20.0),
        ("city", "01", None, None, 3, 1, 20.0),
        ("city", "unknown", None, None, 1, 1, None),
        ("county", "01", "0101", None, 3, 1, 20.0),
        ("county", "unknown", "unknown", None, 1, 1, None),
        ("checkpoint", "01", "0101", 1, 1, 1, 10.0),
        ("checkpoint", "01", "0101", 2, 2, 1, 30.0),
        ("checkpoint", "unknown", "unknown", None, 1, 1, None),
    ]
    return {"passages": rows}, [(MONDAY_DATE, *row) for row in expected]


def frequent_routes():
    trips = [("A", 0, [1, 2, 2, 3, 10]), ("A", 9000, [1, 2, 3]), ("B", 0, [2, 3, 9])]
    rows = [
        make_monday_passage(car, card, start + 60 * stop)
        for car, start, cards in trips
        for stop, card in enumerate(cards)
    ]
    expected = [
        (3, 1, [1, 2, 3], 2, 1),
        (3, 2, [2, 3, 9], 1, 1),
        (3, 3, [2, 3, 10], 1, 1),
        (4, 1, [1, 2, 3, 10], 1, 1),
    ]
    return {"passages": rows}, expected


def convoy_pairs():
    """B keeps five seconds ahead of A, once across midnight. C is a second too far back, and D has only one day."""
    stops = [(1, DAY - 2), (2, DAY + 100), (3, DAY + 200)]
    delays = {"B": 0, "A": 5, "D": 7, "C": 13}
    rows = [
        make_monday_passage(car, card, second + delay)
        for card, second in stops
        for car, delay in delays.items()
    ]
    return {"passages": rows}, [("A", "B", 3, 2, MONDAY_EPOCH_SECONDS + DAY - 2)]


def watchlist_companions():
    rows = [
        make_monday_passage("W", 1, 100),
        make_monday_passage("W", 1, 110),
        make_monday_passage("W", 1, 120),
        make_monday_passage("W", 2, 500),
    ]
    rows += [
        make_monday_passage("B", 1, 70),
        make_monday_passage("B", 2, 530),
        make_monday_passage("C", 1, 110),
        make_monday_passage("C", 1, 111),
        make_monday_passage("D", 1, 151),
    ]
    return {"passages": rows, "watchlist": [{"car": "W"}]}, [
        ("W", 1, "B", 2, 2),
        ("W", 2, "C", 1, 3),
    ]


def cloned_plate_alerts():
    """A degree of the equator takes 1,601.2 seconds at 250 km/h. Checkpoint 3 is too near to tell, and 4 unknown."""
    cards = [
        {"card": str(card), "lon": lon, "lat": "0"}
        for card, lon in enumerate(["0", "1", "0.04"], 1)
    ]
    rows = [
        make_monday_passage("A", 1, 0),
        make_monday_passage("A", 4, 800),
        make_monday_passage("A", 2, 1601),
        make_monday_passage("A", 1, 3203),
        make_monday_passage("A", 3, 3203),
    ]
    return {"passages": rows, "checkpoints": cards}, [
        (
            "A",
            MONDAY_EPOCH_SECONDS,
            1,
            MONDAY_EPOCH_SECONDS + 1601,
            2,
            6371 * math.pi / 180,
        )
    ]


def checkpoint_assignment_conflicts():
    rows = [
        make_monday_passage("A", 1, 0),
        make_monday_passage("A", 1, 1, county_code=""),
        make_monday_passage("A", 1, 2, road_id=None),
        make_monday_passage("A", 1, 3),
    ]
    rows += [make_monday_passage("A", 1, 9, road_id=7)]
    arrival = datetime(2025, 3, 3, second=10)
    return {"passages": rows}, [(1, "road_id", "1", "7", 1, 0.25, arrival, arrival)]


EXAMPLES = [
    checkpoint_line_audit,
    checkpoint_outages,
    checkpoint_peak_hours,
    checkpoint_flow_anomalies,
    watchlist_periods,
    speeder_ranking,
    region_flow_rollup,
    frequent_routes,
    convoy_pairs,
    watchlist_companions,
    cloned_plate_alerts,
    checkpoint_assignment_conflicts,
    vehicle_stay_places,
]


@pytest.mark.parametrize("example", EXAMPLES)
def test_the_result_is_the_one_worked_out_by_hand(
    spark, tmp_path, side_by_side, request, example
):
    def case(example):
        tables, expected = example()
        tables["passages"] = [
            made_up.make_passage(number, **row)
            for number, row in enumerate(tables.get("passages", []))
        ]
        data_dir = made_up.write_tables(tmp_path / example.__name__, **tables)
        assert_same_rows(
            to_tuples(REPORTS[example.__name__](spark, data_dir).toArrow()), expected
        )

    side_by_side(request, case)
