"""Fills gaps in trips by inferring the checkpoints a vehicle most likely passed without being read.

The likelihood of a path between two checkpoints is the product of its turn shares and the probability of
a missed read at each checkpoint on it. If the most likely path has intermediate checkpoints, they are
inserted, with times interpolated in proportion to the links' median travel times.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)

from gantryflow.operators.graphs.shortest_paths import shortest_paths
from gantryflow.operators.sessions import with_session_start
from gantryflow.plans.checkpoints.locations import located_cards
from gantryflow.plans.movement.network import LINK, neighbour_links
from gantryflow.plans.movement.sightings import (
    TRIP_GAP,
    step_duration,
    filter_hops,
    distinct_sightings,
    with_previous_sighting,
)
from gantryflow.sources.dataset import read_passages, read_table
from gantryflow.storage.workspace import materialize, stage_as_parquet

# Deliberately high: missed reads at several consecutive checkpoints still leave some spurious links.
MISS_PROBABILITY = 0.25
# Reject a path if the hop took less than this fraction of the path's typical duration.
FASTEST_PACE = 0.4

_COST_UNITS = 1000


def infer_likely_paths(
    links: DataFrame, hops: DataFrame, miss_chance: float = MISS_PROBABILITY
) -> DataFrame:
    """Return ``usual_s`` and ``stops``, with their typical time offsets, for hops whose likeliest path is indirect."""
    cost = ceil((-log("turn_share") - math.log(miss_chance)) * _COST_UNITS)
    paths = shortest_paths(links.withColumn("cost", cost)).filter(col("links") > 1)
    observed_pairs = hops.select(
        col("from_card").alias("source"), col("to_card").alias("target")
    ).distinct()
    legs = (
        paths.join(observed_pairs, ["source", "target"], "left_semi")
        .select(
            col("source").alias("from_card"),
            col("target").alias("to_card"),
            concat(array("source"), "path").alias("cards"),
            posexplode("path").alias("leg_no", "target"),
        )
        .withColumn("source", get("cards", col("leg_no")))
    )
    cumulative_time = F.sum("median_s").over(
        Window.partitionBy("from_card", "to_card").orderBy("leg_no")
    )
    stop = when(
        col("target") != col("to_card"), struct("after_s", col("target").alias("card"))
    )
    return (
        legs.join(links.select("source", "target", "median_s"), ["source", "target"])
        .withColumn("after_s", cumulative_time)
        .groupBy("from_card", "to_card")
        .agg(
            F.max("after_s").alias("usual_s"),
            sort_array(collect_list(stop)).alias("stops"),
        )
    )


def with_inferred_sightings(
    passages: DataFrame, miss_chance: float = MISS_PROBABILITY
) -> DataFrame:
    """Return ``car``, ``time_s`` and ``card`` for all observed sightings and the ``inferred`` ones between them."""
    steps = materialize(with_previous_sighting(distinct_sightings(passages)))
    links = neighbour_links(filter_hops(steps))
    paths = stage_as_parquet(infer_likely_paths(links, filter_hops(steps), miss_chance))
    duration_ratio = step_duration() / col("usual_s")
    interpolated_time = col("from_time_s") + F.round(
        col("stop.after_s") * duration_ratio
    ).cast("long")
    inferred = (
        filter_hops(steps)
        .join(paths, LINK)
        .filter(duration_ratio >= FASTEST_PACE)
        .withColumn("stop", explode("stops"))
        .select(
            "car",
            interpolated_time.alias("time_s"),
            "stop.card",
            lit(True).alias("inferred"),
        )
    )
    return steps.select(
        "car", "time_s", "card", lit(False).alias("inferred")
    ).unionByName(inferred)


def reconstruct_trips(
    passages: DataFrame, checkpoints: DataFrame, miss_chance: float = MISS_PROBABILITY
) -> DataFrame:
    """Add trip start times and, where known, coordinates to the result of :func:`with_inferred_sightings`."""
    return (
        with_session_start(
            with_inferred_sightings(passages, miss_chance), ["car"], "time_s", TRIP_GAP
        )
        .join(located_cards(checkpoints), "card", "left")
        .withColumnRenamed("start_s", "trip_start_s")
        .select(
            "car",
            "trip_start_s",
            "time_s",
            "card",
            "inferred",
            "position.lon",
            "position.lat",
        )
    )


def trip_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each trip with the most likely missed checkpoints and their estimated passage times.

    Returns one row per observed or ``inferred`` sighting. ``car`` and ``trip_start_s`` identify the trip. Inferred
    times are interpolated between the surrounding observed sightings.
    """
    return reconstruct_trips(
        read_passages(spark, data_dir), read_table(spark, data_dir, "checkpoints")
    )
