"""Predicts trip duration from origin, destination and start time.

Log duration is modelled as a sum of effects: intercept, distance, hour and origin-destination pair.
Each effect is the median residual of the preceding ones, shrunk towards zero for groups with few trips.
Medians minimize absolute error and are robust to outliers such as taxis that cruise for hours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
)

from gantryflow.operators.percentiles import exact_percentiles, histogram
from gantryflow.plans.checkpoints.locations import located_cards, with_distance
from gantryflow.plans.models.backtest import (
    CALENDAR_COLUMNS,
    backtest_cutoff,
    calendar_features,
)
from gantryflow.plans.movement.sightings import reads, sessionize_trips
from gantryflow.sources.dataset import read_passages, read_table
from gantryflow.storage.workspace import materialize

_ENDPOINT_COLUMNS = ["origin_card", "destination_card"]
# Each effect's grouping columns, and the trip count at which it is shrunk by half.
_EFFECTS = [
    (["any_trip"], 0.0),
    (["distance_band"], 2.0),
    (CALENDAR_COLUMNS, 10.0),
    (_ENDPOINT_COLUMNS, 1.0),
]
# Log residuals are quantized to this many steps per unit to bound the size of the histograms used for the medians.
_STEPS = 100


def _build_trip_features(passages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    trips = sessionize_trips(reads(passages)).filter(
        col("origin_card") != col("destination_card")
    )
    return with_distance(
        trips, located_cards(checkpoints), *_ENDPOINT_COLUMNS, how="left"
    ).withColumns(
        {
            "actual_s": col("end_time_s") - col("start_time_s"),
            "any_trip": lit(True),
            "distance_band": coalesce(floor(sqrt("distance_km") * 4), lit(-1)),
            "explained": lit(0.0),
            **calendar_features("start_time_s"),
        }
    )


def _with_effect(df: DataFrame, effect: DataFrame, join_keys: list[str]) -> DataFrame:
    explained = col("explained") + coalesce("effect", lit(0.0))
    return (
        df.join(effect, join_keys, "left")
        .withColumn("explained", explained)
        .drop("effect")
    )


def predict_durations(
    passages: DataFrame, checkpoints: DataFrame, cut: int
) -> DataFrame:
    """Train on trips ending before ``cut`` and return predicted and actual seconds for trips from ``cut`` onward."""
    features = materialize(_build_trip_features(passages, checkpoints))
    train_df = features.filter(col("end_time_s") < cut)
    test_df = features.filter(col("start_time_s") >= cut)
    residual = F.round((log1p("actual_s") - col("explained")) * _STEPS).cast("long")
    for keys, prior_weight in _EFFECTS:
        medians = exact_percentiles(
            histogram(train_df, keys, residual), keys, {"median": 50}
        )
        shrunk_median = (
            col("median") / _STEPS * col("total") / (col("total") + prior_weight)
        )
        effect = materialize(medians.select(*keys, shrunk_median.alias("effect")))
        train_df = _with_effect(train_df, effect, keys)
        test_df = _with_effect(test_df, effect, keys)
    predicted = greatest(expm1("explained"), lit(0.0))
    return test_df.select(
        "car",
        "start_time_s",
        *_ENDPOINT_COLUMNS,
        "actual_s",
        predicted.alias("predicted_s")
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip duration from origin, destination and start time, to estimate arrival times.

    Trains on all but the last three days of stored passages. Returns one row per trip that starts in those days
    and ends at a different checkpoint, with its ``actual_s`` and ``predicted_s`` durations in seconds.
    """
    passages = read_passages(spark, data_dir)
    return predict_durations(
        passages, read_table(spark, data_dir, "checkpoints"), backtest_cutoff(passages)
    )
