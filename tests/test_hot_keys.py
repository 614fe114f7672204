"""Test that reports with skew handling for hot plates, cameras and timestamps match their reference SQL."""

import random

import pytest

from gantryflow.catalog import REPORTS
from gantryflow.plans.watch.companions import find_companions
from gantryflow.plans.watch.convoys import PRUNING_STRATEGIES, find_convoy_pairs
from gantryflow.sources.dataset import read_passages, read_table
from tests import made_up
from tests.compare import assert_same_table, run_reference_sql
from tests.made_up import DAY, MONDAY_EPOCH_SECONDS

CASES = {
    "plate": [
        "watchlist_companions",
        "watchlist_alert_throttle",
        "vehicle_trips",
        "frequent_routes",
    ],
    "camera": ["convoy_pairs", "watchlist_companions", "double_read_cleanup"],
    "second": ["convoy_pairs", "document_id_collisions", "origin_destination_matrix"],
    "copies": ["double_read_cleanup", "watchlist_alert_throttle", "archive_merge_feed"],
}


def _make_skewed_passages(kind, size):
    """Generate synthetic passages around midnight that share a plate, camera or timestamp, or are exact duplicates."""
    rng = random.Random(9)
    midnight = MONDAY_EPOCH_SECONDS + 2 * DAY
    hot_key_fields = {
        "plate": {"car": "TAXI"},
        "camera": {"card": 2},
        "second": {"time_s": midnight},
        "copies": {},
    }[kind]
    rows = []
    for i in range(size):
        car = rng.choice(["TAXI", "LEAD", "REAR", f"CAR{i}", f"CAR{i}"])
        event = {
            "car": car,
            "card": rng.randint(1, 5),
            "time_s": midnight + rng.randint(-900, 900),
            **hot_key_fields,
        }
        rows.append(
            made_up.make_passage(2 * 10**6 + i, **event, speed=rng.choice([40.0, 50.0]))
        )
    return [{**rows[0], "car": "TAXI"}] * size if kind == "copies" else rows


@pytest.fixture(scope="module")
def crowded_dirs(tmp_path_factory):
    tables = made_up.make_edge_case_tables()
    base_passages = tables.pop("passages")
    return {
        kind: made_up.write_tables(
            tmp_path_factory.mktemp(kind),
            passages=base_passages + _make_skewed_passages(kind, len(base_passages)),
            **tables,
        )
        for kind in CASES
    }


@pytest.mark.parametrize(
    ("kind", "name"), [(kind, name) for kind, names in CASES.items() for name in names]
)
def test_report_matches_reference_with_half_of_rows_on_one_key(
    spark, crowded_dirs, side_by_side, request, kind, name
):
    def run_case(kind, name):
        assert_same_table(
            REPORTS[name](spark, crowded_dirs[kind]),
            run_reference_sql(crowded_dirs[kind], name),
        )

    side_by_side(request, run_case)


@pytest.fixture(scope="module")
def jammed_dir(tmp_path_factory):
    """Write synthetic traffic with two hot checkpoints, a frozen camera clock and co-occurrences around midnight."""
    rng = random.Random(3)
    plates = [f"CAR{i}" for i in range(40)]
    hot_keys = [
        (card, MONDAY_EPOCH_SECONDS + day * DAY) for card in (1, 2) for day in (1, 3)
    ]
    events = [
        (card, midnight + rng.randint(-40, 40))
        for card, midnight in hot_keys
        for _ in range(60)
    ]
    events += [(3, MONDAY_EPOCH_SECONDS)] * 25 + [
        (rng.randint(4, 9), MONDAY_EPOCH_SECONDS + DAY + rng.randint(-50, 50))
        for _ in range(90)
    ]
    passages = [
        made_up.make_passage(passage_id, rng.choice(plates), *event)
        for passage_id, event in enumerate(events)
    ]
    watchlist = [{"car": car} for car in plates]
    return made_up.write_tables(
        tmp_path_factory.mktemp("jammed"), passages=passages, watchlist=watchlist
    )


@pytest.mark.parametrize("sparing", PRUNING_STRATEGIES)
def test_convoys_match_reference_with_salting_for_each_pruning_strategy(
    spark, jammed_dir, side_by_side, request, sparing
):
    def run_case(sparing):
        expected = run_reference_sql(jammed_dir, "convoy_pairs")
        assert expected.num_rows > 30
        assert_same_table(
            find_convoy_pairs(read_passages(spark, jammed_dir), [sparing], crowd=4),
            expected,
        )

    side_by_side(request, run_case)


def test_companions_match_reference_when_hot_keys_are_salted(spark, jammed_dir):
    companions_df = find_companions(
        read_passages(spark, jammed_dir),
        read_table(spark, jammed_dir, "watchlist"),
        crowd=4,
    )
    assert_same_table(
        companions_df, run_reference_sql(jammed_dir, "watchlist_companions")
    )
