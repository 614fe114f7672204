"""Tests for checkpoint read rate and position estimates against held-out ground truth."""

import statistics

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gantryflow.plans.checkpoints.position_estimates import (
    checkpoint_position_estimates,
)
from gantryflow.plans.quality.read_rates import (
    checkpoint_read_rates,
    estimate_read_rates,
)
from gantryflow.sources.dataset import read_passages
from tests import made_up
from tests.compare import assert_same_rows, query, to_tuples
from tests.made_up import HOUR, MONDAY_EPOCH_SECONDS

SIGHTINGS_PER_CARD_SQL = """
    -- uses: sightings
    SELECT card, count(*) FROM sightings GROUP BY card
"""
MEDIAN_HOP_KM_SQL = """
    -- uses: hops, card_distances
    SELECT median(distance_km) FROM hops JOIN card_distances USING (from_card, to_card)
"""


def _make_road_traffic(num_vehicles, unread):
    """Build passages at checkpoints 1, 2 and 3 after 0, 100 and 400 seconds, omitting `unread` (vehicle, card) pairs."""
    return [
        made_up.make_passage(
            10 * vehicle + card,
            f"CAR{vehicle}",
            card,
            MONDAY_EPOCH_SECONDS + vehicle * HOUR + offset_s,
        )
        for vehicle in range(num_vehicles)
        for card, offset_s in ((1, 0), (2, 100), (3, 400))
        if (vehicle, card) not in unread
    ]


def test_skipped_intermediate_checkpoint_counts_as_missed_read(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path,
        passages=_make_road_traffic(
            100, unread={(vehicle, 2) for vehicle in range(20)}
        ),
    )
    expected = [
        (1, 100, 0, 1.0, False),
        (2, 80, 20, 0.8, True),
        (3, 100, 0, 1.0, False),
    ]
    assert_same_rows(checkpoint_read_rates(spark, input_dir).collect(), expected)


def test_read_rates_count_every_sighting(spark, data_dir):
    rates = checkpoint_read_rates(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rates], to_tuples(query(data_dir, SIGHTINGS_PER_CARD_SQL))
    )
    assert all(0 < row.read_rate <= 1 for row in rates)


def test_flags_busy_checkpoint_missing_a_quarter_of_plates(spark, sample_dir):
    busiest_card, _ = max(
        to_tuples(query(sample_dir, SIGHTINGS_PER_CARD_SQL)), key=lambda row: row[1]
    )
    is_dropped = (col("card") == busiest_card) & (pmod(xxhash64("car"), lit(4)) == 0)
    suspects = (
        estimate_read_rates(read_passages(spark, sample_dir).filter(~is_dropped))
        .filter("suspect")
        .collect()
    )
    assert busiest_card in [row.card for row in suspects]
    assert len(suspects) <= 15


def test_position_is_interpolated_between_neighbours_across_antimeridian(
    spark, tmp_path
):
    endpoints = [
        {"card": "1", "lon": "179.98", "lat": "0"},
        {"card": "3", "lon": "-179.98", "lat": "0"},
    ]
    input_dir = made_up.write_tables(
        tmp_path, passages=_make_road_traffic(3, unread=set()), checkpoints=endpoints
    )
    (estimate,) = checkpoint_position_estimates(spark, input_dir).collect()
    assert (estimate.card, estimate.neighbours, estimate.lon, estimate.off_km) == (
        2,
        2,
        None,
        None,
    )
    assert (estimate.estimated_lon, estimate.estimated_lat) == pytest.approx(
        (179.99, 0.0), abs=1e-6
    )


def test_median_position_error_is_within_half_median_hop_distance(spark, sample_dir):
    estimates = checkpoint_position_estimates(spark, sample_dir).collect()
    ((median_hop_km,),) = to_tuples(query(sample_dir, MEDIAN_HOP_KM_SQL))
    assert (
        statistics.median(row.off_km for row in estimates if row.lon is not None)
        <= median_hop_km / 2
    )
    assert any(row.lon is None for row in estimates)
