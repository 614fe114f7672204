"""Tests for the models on held-out data: prediction coverage, accuracy, and absence of temporal leakage."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, unix_seconds, xxhash64

from gantryflow.plans.models import (
    forecasts,
    next_checkpoint,
    trip_duration,
    usage_clusters,
)
from gantryflow.plans.models.backtest import backtest_cutoff
from gantryflow.plans.movement.gap_filling import (
    trip_gap_filling,
    with_inferred_sightings,
)
from gantryflow.plans.movement.sightings import TRIP_GAP
from gantryflow.sources.dataset import read_passages, read_table
from gantryflow.streaming.windows.incidents import road_incident_detection
from tests import made_up
from tests.compare import assert_same_rows, query, to_tuples
from tests.made_up import DAY, HOUR, MONDAY_EPOCH_SECONDS

TRAIN_CUTOFF_SQL = (
    "(SELECT (epoch_us(max(arrived_at)) // 86400000000 - 2) * 86400 FROM passages)"
)

FLOW_ROWS_SQL = f"""
    -- uses: dated_passages
    SELECT card, make_timestamp(({TRAIN_CUTOFF_SQL} + h * 3600) * 1000000), count(*) FILTER (time_s // 3600 = {TRAIN_CUTOFF_SQL} // 3600 + h),
           count(*) FILTER (time_s BETWEEN {TRAIN_CUTOFF_SQL} - 168 * 3600 AND {TRAIN_CUTOFF_SQL} - 1) / 168 AS baseline
    FROM dated_passages, range(72) AS hours(h)
    WHERE card IS NOT NULL
    GROUP BY card, h
    HAVING baseline > 0
"""
SPEED_ROWS_SQL = f"""
    -- uses: dated_passages
    SELECT road_id, make_timestamp(time_s // 3600 * 3600000000), count(*), avg(speed), any_value(baseline)
    FROM (SELECT *, avg(speed) FILTER (time_s < {TRAIN_CUTOFF_SQL}) OVER (PARTITION BY road_id) AS baseline
          FROM dated_passages WHERE road_id IS NOT NULL AND speed BETWEEN 0 AND 300)
    WHERE baseline IS NOT NULL AND time_s - {TRAIN_CUTOFF_SQL} BETWEEN 0 AND 72 * 3600 - 1
    GROUP BY ALL
"""
HOP_ROWS_SQL = f"""
    -- uses: hops
    SELECT car, from_time_s, from_card, to_card FROM hops WHERE from_time_s >= {TRAIN_CUTOFF_SQL}
"""
TRIP_ROWS_SQL = f"""
    -- uses: vehicle_trips
    SELECT car, start_time_s, origin_card, destination_card, end_time_s - start_time_s
    FROM vehicle_trips WHERE origin_card <> destination_card AND start_time_s >= {TRAIN_CUTOFF_SQL}
"""
MEDIAN_TRIP_DURATION_SQL = f"""
    -- uses: vehicle_trips
    SELECT median(end_time_s - start_time_s) FROM vehicle_trips
    WHERE origin_card <> destination_card AND end_time_s < {TRAIN_CUTOFF_SQL}
"""
PROFILE_ROWS_SQL = """
    -- uses: sightings
    SELECT car, len(parts), [len([p FOR p IN parts IF p = part]) / len(parts) FOR part IN range(6)]
    FROM (SELECT car, list(time_s // 14400 % 6) AS parts FROM sightings GROUP BY car HAVING count(*) >= 20)
"""
SIGHTING_ROWS_SQL = """
    -- uses: sightings, located_cards
    SELECT car, min(time_s) OVER (PARTITION BY car, trip), time_s, card, lon, lat
    FROM sightings LEFT JOIN located_cards USING (card)
"""


def _check_and_collect_predictions(result_df, data_dir, sql):
    """Check every column except the last (the prediction) against the reference SQL and return a pandas DataFrame."""
    table = result_df.toArrow()
    assert_same_rows(
        [row[:-1] for row in to_tuples(table)], to_tuples(query(data_dir, sql))
    )
    predictions = table.to_pandas()
    assert len(predictions) > 0 and np.isfinite(predictions.iloc[:, -1]).all()
    return predictions


def test_flow_forecast(spark, data_dir, sample_dir):
    predictions = _check_and_collect_predictions(
        forecasts.checkpoint_flow_forecast(spark, data_dir), data_dir, FLOW_ROWS_SQL
    )
    assert (predictions.predicted_flux >= 0).all()
    if data_dir == sample_dir:
        errors = (
            predictions[column] - predictions.actual_flux
            for column in ("predicted_flux", "baseline_flux")
        )
        model_loss, baseline_loss = (error @ error for error in errors)
        assert model_loss <= 0.5 * baseline_loss


def test_flow_forecast_uses_full_history(spark):
    recent_rows = [
        (1, MONDAY_EPOCH_SECONDS - day * DAY + hour * HOUR)
        for day in range(1, 8)
        for hour in (8, 17)
    ]
    six_week_old_rows = [(1, MONDAY_EPOCH_SECONDS - 42 * DAY + 8 * HOUR)] * 20

    def forecast_morning_flow(rows):
        forecast_df = forecasts.forecast_flow(
            spark.createDataFrame(rows, "card long, time_s long"), MONDAY_EPOCH_SECONDS
        )
        return (
            forecast_df.where(
                unix_seconds("hour_start") == MONDAY_EPOCH_SECONDS + 8 * HOUR
            )
            .first()
            .predicted_flux
        )

    assert forecast_morning_flow(recent_rows) == pytest.approx(1)
    assert forecast_morning_flow(recent_rows + six_week_old_rows) == pytest.approx(
        2 * 25 / 30
    )


def test_speed_forecast(spark, data_dir, sample_dir):
    predictions = _check_and_collect_predictions(
        forecasts.road_speed_forecast(spark, data_dir), data_dir, SPEED_ROWS_SQL
    )
    assert predictions.predicted_speed.between(0, 300).all()
    if data_dir == sample_dir:
        errors = (
            abs(predictions[column] - predictions.actual_speed)
            for column in ("predicted_speed", "baseline_speed")
        )
        model_loss, baseline_loss = (error @ predictions.passages for error in errors)
        assert model_loss <= 0.65 * baseline_loss


def test_next_checkpoint(spark, data_dir, sample_dir):
    predictions = _check_and_collect_predictions(
        next_checkpoint.next_checkpoint_prediction(spark, data_dir),
        data_dir,
        HOP_ROWS_SQL,
    )
    if data_dir == sample_dir:
        assert (predictions.predicted_card == predictions.actual_card).mean() >= 0.55


def test_trip_duration(spark, data_dir, sample_dir):
    predictions = _check_and_collect_predictions(
        trip_duration.trip_duration_model(spark, data_dir), data_dir, TRIP_ROWS_SQL
    )
    assert (predictions.predicted_s >= 0).all()
    if data_dir == sample_dir:
        ((median,),) = to_tuples(query(data_dir, MEDIAN_TRIP_DURATION_SQL))
        assert (
            abs(predictions.predicted_s - predictions.actual_s).mean()
            <= 0.7 * abs(median - predictions.actual_s).mean()
        )


@pytest.mark.parametrize("model", ["flow", "speed", "next", "duration"])
def test_post_cutoff_data_from_other_vehicles_does_not_leak_into_predictions(
    spark, awkward_dir, model
):
    passages_df = read_passages(spark, awkward_dir)
    checkpoints_df = read_table(spark, awkward_dir, "checkpoints")
    cutoff = backtest_cutoff(passages_df)
    predict = {
        "flow": forecasts.forecast_flow,
        "speed": forecasts.forecast_speed,
        "next": next_checkpoint.predict_next,
        "duration": lambda df, cutoff: trip_duration.predict_durations(
            df, checkpoints_df, cutoff
        ),
    }[model]
    # A trip is only known to have ended before the cutoff once its plate has been inactive for the trip gap.
    future_start_s = cutoff + (TRIP_GAP if model == "duration" else 0)
    filtered_df = passages_df.where(
        (col("time_s") < future_start_s) | (col("car") != "TAXI")
    )
    full_predictions, filtered_predictions = (
        {row[:2]: row[-1] for row in predict(df, cutoff).collect()}
        for df in (passages_df, filtered_df)
    )
    assert filtered_predictions and filtered_predictions == pytest.approx(
        {key: full_predictions[key] for key in filtered_predictions}
    )


def test_usage_clusters(spark, data_dir):
    predictions = _check_and_collect_predictions(
        usage_clusters.vehicle_usage_clusters(spark, data_dir),
        data_dir,
        PROFILE_ROWS_SQL,
    )
    points = np.stack(predictions.profile)
    labels = predictions.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    profiles_df = usage_clusters.build_usage_profiles(read_passages(spark, data_dir))
    reclustered_df = usage_clusters.cluster_profiles(profiles_df.repartition(5))
    assert dict(reclustered_df.select("car", "cluster_no").collect()) == dict(
        zip(predictions.car, labels)
    )


def test_fewer_profiles_than_clusters(spark):
    profiles_df = spark.createDataFrame(
        [("A", [1.0, 0.0]), ("B", [0.0, 1.0]), ("C", [1.0, 0.0])], ["car", "profile"]
    )
    clustered_df = usage_clusters.cluster_profiles(profiles_df)
    assert dict(clustered_df.select("car", "cluster_no").collect()) == {
        "A": 1,
        "B": 0,
        "C": 1,
    }


def test_gap_filling_keeps_every_sighting_in_its_trip(spark, data_dir):
    observed_df = trip_gap_filling(spark, data_dir).where("NOT inferred")
    columns = "car", "trip_start_s", "time_s", "card", "lon", "lat"
    assert_same_rows(
        observed_df.select(*columns).collect(),
        to_tuples(query(data_dir, SIGHTING_ROWS_SQL)),
    )


def test_gap_filling_recall_and_precision_on_masked_sightings(spark, sample_dir):
    passages_df = read_passages(spark, sample_dir)
    is_masked = pmod(xxhash64("car", "card", floor(col("time_s") / HOUR)), lit(25)) == 0
    masked_df = (
        passages_df.where(is_masked)
        .select("car", "card", col("time_s").alias("true_s"))
        .dropna()
        .distinct()
    )
    with ThreadPoolExecutor() as pool:
        filled_dfs = pool.map(
            with_inferred_sightings, [passages_df.where(~is_masked), passages_df]
        )
    inferred_df, baseline_inferred_df = (df.where("inferred") for df in filled_dfs)
    recovered_df = masked_df.join(inferred_df, ["car", "card"]).where(
        "abs(time_s - true_s) <= 60"
    )
    assert (
        recovered_df.select(masked_df.columns).distinct().count()
        >= 0.4 * masked_df.count()
    )
    # The cameras miss some vehicles even without masking, so only inferences caused by masking can be evaluated.
    newly_inferred_df = inferred_df.join(
        baseline_inferred_df, ["car", "card"], "left_anti"
    )
    assert (
        newly_inferred_df.join(masked_df, ["car", "card"], "left_semi").count()
        >= 0.75 * newly_inferred_df.count()
    )


def test_flags_incidents_but_not_rush_hour(spark, tmp_path):
    def generate_speed_readings(day):
        for time_s in range(
            MONDAY_EPOCH_SECONDS + day * DAY + 7 * HOUR,
            MONDAY_EPOCH_SECONDS + day * DAY + 12 * HOUR,
            15,
        ):
            yield time_s, (25.0 if time_s % DAY // HOUR == 8 else 80.0) + time_s % 7

    past_readings = [
        reading for day in range(3) for reading in generate_speed_readings(day)
    ]
    history = [
        made_up.make_passage(time_s, time_s=time_s, speed=speed)
        for time_s, speed in past_readings
    ]
    jam_start_s = MONDAY_EPOCH_SECONDS + 3 * DAY + 10 * HOUR
    closure_start_s = MONDAY_EPOCH_SECONDS + 3 * DAY + 11 * HOUR
    live_messages = [
        made_up.make_message(
            time_s,
            time_s,
            speed=25.0 if jam_start_s <= time_s < jam_start_s + 600 else speed,
        )
        for time_s, speed in generate_speed_readings(3)
        if not closure_start_s <= time_s < closure_start_s + 600
    ]
    result_df = road_incident_detection(
        spark,
        made_up.write_tables(tmp_path, passages=history, passage_feed=live_messages),
    )
    flagged_df = result_df.where("flagged").select(
        unix_seconds("window_start"), "incident"
    )
    assert_same_rows(
        flagged_df.collect(), [(jam_start_s, "slowdown"), (closure_start_s, "blockage")]
    )
