"""Test sketch-based estimates against exact results."""

import math

import pytest
from pyspark.sql.functions import col, explode, length, sequence

from gantryflow.functions import sketches
from gantryflow.plans.traffic import speeds, vehicle_estimates
from gantryflow.sources.dataset import read_passages
from gantryflow.streaming.daily.road_vehicles import road_day_vehicles_approx
from gantryflow.streaming.windows.county_vehicles import county_window_vehicles_approx
from tests.compare import assert_same_rows, query, to_tuples

EXACT_COUNT_QUERIES = {
    road_day_vehicles_approx: """
        -- uses: dated_messages
        SELECT day, road_id, count(*), count(DISTINCT car) FROM dated_messages WHERE car IS NOT NULL GROUP BY ALL
    """,
    county_window_vehicles_approx: """
        SELECT make_timestamp((epoch_us(arrived_at) // 300000000 + i) * 300000000), county_code,
               count(*), count(DISTINCT car)
        FROM passages, range(1, 13) AS steps(i)
        WHERE car IS NOT NULL AND county_code <> ''
        GROUP BY ALL
    """,
    vehicle_estimates.vehicle_sketch_rollup: """
        -- uses: dated_passages
        SELECT date_trunc('week', day)::DATE, area, count(DISTINCT (card, day)), count(DISTINCT car)
        FROM dated_passages, unnest([card::VARCHAR, 'all']) AS areas(area)
        WHERE car IS NOT NULL AND card IS NOT NULL
        GROUP BY ALL
    """,
}


def _assert_within_error_bounds(errors):
    """Check (error, p95_bound, max_bound) tuples: 95% must be within p95_bound and all within max_bound."""
    assert errors
    assert sum(error <= p95_bound for error, p95_bound, _ in errors) >= int(
        0.95 * len(errors)
    )
    assert all(error <= max_bound for error, _, max_bound in errors)


@pytest.mark.parametrize("report", EXACT_COUNT_QUERIES)
def test_vehicle_estimates(spark, data_dir, report):
    exact = {
        row[:3]: row[3]
        for row in to_tuples(query(data_dir, EXACT_COUNT_QUERIES[report]))
    }
    estimated = to_tuples(report(spark, data_dir).toArrow())
    assert_same_rows([row[:3] for row in estimated], exact)
    pairs = [(row[3], exact[row[:3]]) for row in estimated]
    _assert_within_error_bounds(
        [
            (
                abs(estimate - exact_count),
                max(0.05 * exact_count, 2),
                max(0.2 * exact_count, 5),
            )
            for estimate, exact_count in pairs
        ]
    )


def test_high_cardinality_sketch_is_compact_accurate_and_ignores_order_and_duplicates(
    spark,
):
    plates_df = spark.range(200_000, numPartitions=1).select(
        col("id").cast("string").alias("car")
    )
    agg_exprs = sketches.estimate_distinct_count(sketches.plate_sketch()), length(
        sketches.plate_sketch()
    )
    estimate, size_bytes = plates_df.agg(*agg_exprs).first()
    assert estimate == pytest.approx(200_000, rel=0.04)
    assert size_bytes < 8300
    assert (
        plates_df.union(plates_df).repartition(300).agg(*agg_exprs).first()[0]
        == estimate
    )


def test_merge_day_sketches_is_idempotent(spark, awkward_dir, tmp_path):
    table = vehicle_estimates.DAY_SKETCHES.under(spark, str(tmp_path))
    passages_df = read_passages(spark, awkward_dir)
    for batch_df in (passages_df.filter("card = 1"), passages_df):
        vehicle_estimates.merge_day_sketches(batch_df, table)
    expected_df = vehicle_estimates.vehicle_sketch_rollup(spark, awkward_dir)
    assert_same_rows(
        vehicle_estimates.estimate_weekly_vehicles(table.read()).collect(),
        expected_df.collect(),
    )


def _assert_overlaps(rows, plates_by_road):
    assert_same_rows(
        [row[:2] for row in rows],
        [(a, b) for a in plates_by_road for b in plates_by_road if a < b],
    )
    errors = []
    for a, b, estimated_overlap, jaccard in rows:
        intersection_size = len(plates_by_road[a] & plates_by_road[b])
        union_size = len(plates_by_road[a] | plates_by_road[b])
        assert estimated_overlap >= 0 and 0 <= jaccard <= 1
        tolerance = max(0.05 * union_size, 2)
        errors.append(
            (
                max(
                    abs(estimated_overlap - intersection_size),
                    abs(jaccard * union_size - intersection_size),
                ),
                tolerance,
                3 * tolerance,
            )
        )
    _assert_within_error_bounds(errors)


def test_road_overlaps(spark, data_dir):
    plates_sql = "SELECT road_id, list(car) FROM passages WHERE car IS NOT NULL AND road_id IS NOT NULL GROUP BY ALL"
    plates_by_road = {
        road: set(cars) for road, cars in to_tuples(query(data_dir, plates_sql))
    }
    _assert_overlaps(
        vehicle_estimates.road_vehicle_overlap_approx(spark, data_dir).collect(),
        plates_by_road,
    )


def test_road_overlaps_with_cardinality_far_above_sketch_size(spark):
    plates_by_road = {
        1: range(100_000),
        2: range(60_000, 200_000),
        3: range(100_000),
        4: range(500_000, 500_010),
    }
    bounds = [(road, ids[0], ids[-1]) for road, ids in plates_by_road.items()]
    ranges_df = spark.createDataFrame(bounds, "road_id long, a long, b long")
    passages_df = ranges_df.select(
        "road_id", explode(sequence("a", "b").cast("array<string>")).alias("car")
    )
    rows = vehicle_estimates.estimate_road_overlaps(passages_df).collect()
    _assert_overlaps(rows, {road: set(ids) for road, ids in plates_by_road.items()})
    assert_same_rows(
        vehicle_estimates.estimate_road_overlaps(
            passages_df.union(passages_df).repartition(7)
        ).collect(),
        rows,
    )


def _assert_quantiles(estimates, sorted_values):
    for quantile, estimate in zip((0.5, 0.85, 0.99), estimates, strict=True):
        min_rank = math.floor((quantile - 0.005) * len(sorted_values))
        max_rank = math.ceil((quantile + 0.005) * len(sorted_values))
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, len(sorted_values)) - 1]
        )


def test_speed_quantiles(spark, data_dir):
    speeds_sql = """
        -- uses: dated_passages
        SELECT day, card, count(*), list(speed ORDER BY speed) FROM dated_passages
        WHERE card IS NOT NULL AND speed BETWEEN 0 AND 300 GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in to_tuples(query(data_dir, speeds_sql))}
    rows = speeds.checkpoint_speed_quantiles_approx(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], exact)
    for row in rows:
        _assert_quantiles(row[3:], exact[row[:3]])


def test_speed_quantiles_for_high_volume_checkpoint(spark):
    passages_df = spark.range(300_000, numPartitions=20).selectExpr(
        "1L AS card", "0L AS time_s", "id / 1000 AS speed"
    )
    _assert_quantiles(
        speeds.speed_quantiles(passages_df).first()[3:],
        [i / 1000 for i in range(300_000)],
    )
