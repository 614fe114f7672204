"""Tests for the physical plan properties that determine performance at scale."""

import re
from pathlib import Path

import pytest

from gantryflow.catalog import REPORTS
from gantryflow.plans.feed.decode import feed_decode

# Reports that run as a single query plan, mapped to (passage columns scanned, maximum number of shuffles).
PLAN_BUDGETS = {
    "origin_destination_matrix": ({"car", "card", "time_s"}, 4),
    "section_speed_violations": ({"car", "card", "time_s"}, 2),
    "vehicle_stay_places": ({"car", "card", "time_s"}, 2),
    "road_event_window_speed": ({"road_id", "time_s", "speed"}, 2),
    "checkpoint_speed_quantiles_approx": ({"card", "time_s", "speed"}, 1),
    "geo_grid_heatmap": ({"card", "time_s", "speed"}, 2),
    "region_flow_rollup": (
        {"car", "city_code", "county_code", "card", "time_s", "speed"},
        4,
    ),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_are_pruned_and_shuffles_stay_within_budget(
    spark, sample_dir, plan_of, name
):
    expected_columns, max_shuffles = PLAN_BUDGETS[name]
    plan = plan_of(REPORTS[name](spark, sample_dir))
    scans = re.findall(
        r"passages\.parquet\]\nPushedFilters: (.*)\nReadSchema: struct<(.*)>", plan
    )
    assert scans
    for pushed_filters, schema in scans:
        assert "GreaterThanOrEqual(time_s,0)" in pushed_filters
        assert set(re.findall(r"(\w+):", schema)) == expected_columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= max_shuffles
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_filtering_decoded_messages_parses_json_once(spark, sample_dir, plan_of):
    plan = plan_of(feed_decode(spark, sample_dir).filter("card > 0 AND car <> ''"))
    assert plan.count("from_json(") == 1
    assert "EvalPython" not in plan


def test_enrich_as_of_arrival_scans_and_shuffles_passages_once_without_sorting(
    spark, sample_dir, plan_of
):
    plan = plan_of(REPORTS["enrich_as_of_arrival"](spark, sample_dir))
    assert (
        plan.count("passages.parquet")
        == len(re.findall(r"\(\d+\) Exchange", plan))
        == 1
    )
    assert "Sort" not in plan


def test_region_rollup_preaggregates_by_checkpoint(spark, sample_dir, plan_of):
    operators = re.findall(
        r"^\(\d+\) (Expand|Exchange)",
        plan_of(REPORTS["region_flow_rollup"](spark, sample_dir)),
        re.M,
    )
    assert operators == ["Exchange", "Exchange", "Exchange", "Expand", "Exchange"]


@pytest.mark.parametrize("name", ["road_speed_profile", "camera_speed_bias"])
def test_both_percentile_levels_share_one_materialized_histogram(
    spark, sample_dir, name
):
    input_dirs = {
        Path(file).parent for file in REPORTS[name](spark, sample_dir).inputFiles()
    }
    assert len(input_dirs) == 1 and input_dirs.pop().name != Path(sample_dir).name


def test_companions_are_preaggregated_before_every_shuffle_and_scans_are_pruned(
    spark, sample_dir, plan_of
):
    plan = plan_of(REPORTS["watchlist_companions"](spark, sample_dir))
    scans = re.findall(
        r"passages\.parquet\]\nPushedFilters: (.*)\nReadSchema: struct<(.*)>", plan
    )
    expected_predicates = (
        "Not(EqualTo(car,))",
        "IsNotNull(card)",
        "GreaterThanOrEqual(time_s,0)",
        "LessThanOrEqual(time_s,",
    )
    assert scans and all(
        predicate in pushed_filters and schema.count(":") == 3
        for pushed_filters, schema in scans
        for predicate in expected_predicates
    )
    assert not re.search(
        "REPARTITION|CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )
