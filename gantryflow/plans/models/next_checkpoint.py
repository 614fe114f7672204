"""Predicts a moving vehicle's next checkpoint so that it can be intercepted there.

Three Markov models each vote for their most frequent transition, conditioned on the vehicle and its approach
direction, on the approach direction for any vehicle, or on the checkpoint alone. The most confident vote is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from gantryflow.functions import usable
from gantryflow.operators.ordering import with_previous_row
from gantryflow.plans.models.backtest import backtest_cutoff
from gantryflow.plans.movement.sightings import TRIP_GAP, hops
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

_CONTEXTS = {
    "own_habit": ["car", "came_from", "from_card"],
    "common_turn": ["came_from", "from_card"],
    "common_exit": ["from_card"],
}
# Pseudocount added to the denominator to lower the confidence of contexts with few hops.
_CONFIDENCE_DISCOUNT = 0.75


def _hops_with_direction(passages: DataFrame) -> DataFrame:
    """Return hops with ``came_from``: the preceding hop's origin, or the hop's own origin if no hop connects to it."""
    lagged_hops = with_previous_row(
        hops(passages), ["car"], ["from_time_s", "from_card"], TRIP_GAP
    )
    is_connected = col("previous.to_card") == col("from_card")
    came_from = when(is_connected, col("previous.from_card")).otherwise(
        col("from_card")
    )
    return lagged_hops.withColumn("came_from", came_from).drop("previous")


def _aggregate_votes(
    train_df: DataFrame, context: list[str], model_name: str
) -> DataFrame:
    best = F.max(struct("count", "to_card"))
    vote = struct(
        (best["count"] / (F.sum("count") + _CONFIDENCE_DISCOUNT)).alias("confidence"),
        best["to_card"].alias("card"),
    )
    return (
        train_df.groupBy(*context, "to_card")
        .count()
        .groupBy(*context)
        .agg(vote.alias(model_name))
    )


def predict_next(passages: DataFrame, cut: int) -> DataFrame:
    """Return the predicted and actual next checkpoint for each hop starting at or after ``cut``."""
    hops_df = materialize(_hops_with_direction(passages))
    train_df = hops_df.filter(col("to_time_s") < cut)
    test_df = hops_df.filter(col("from_time_s") >= cut)
    for model_name, context in _CONTEXTS.items():
        test_df = test_df.join(
            _aggregate_votes(train_df, context, model_name), context, "left"
        )
    traffic = (
        passages.filter(usable.is_valid_sighting() & (col("time_s") < cut))
        .groupBy("card")
        .count()
    )
    busiest_card = traffic.agg(F.max(struct("count", "card"))["card"]).scalar()
    return test_df.select(
        "car",
        col("from_time_s").alias("time_s"),
        col("from_card").alias("card"),
        col("to_card").alias("actual_card"),
        coalesce(greatest(*_CONTEXTS)["card"], busiest_card).alias("predicted_card"),
    )


def next_checkpoint_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each moving vehicle's next checkpoint so that a watchlisted vehicle can be intercepted there.

    Trains on all but the last three days of stored passages. Returns one row per hop starting in those days,
    with its ``actual_card`` and ``predicted_card``.
    """
    passages = read_passages(spark, data_dir)
    return predict_next(passages, backtest_cutoff(passages))
