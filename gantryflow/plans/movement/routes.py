"""Trip origins, destinations and frequent routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from gantryflow.functions import clock
from gantryflow.operators.ordering import top_per_key
from gantryflow.operators.sessions import (
    link_partial_sessions,
    aggregate_partial_sessions,
)
from gantryflow.plans.movement.sightings import TRIP_GAP, reads, sessionize_trips
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

ROUTE_LENGTHS = (3, 4, 5)
TOP_ROUTES = 100


def trip_matrix(passages: DataFrame) -> DataFrame:
    """Aggregate trips with at least two sightings by origin and destination checkpoint."""
    duration = col("end_time_s") - col("start_time_s")
    return (
        sessionize_trips(reads(passages))
        .filter((duration > 0) | (col("origin_card") != col("destination_card")))
        .groupBy("origin_card", "destination_card")
        .agg(
            F.count("*").alias("trips"),
            count_distinct("car").alias("vehicles"),
            count_if(clock.hour_of_day("start_time_s") < 12).alias("morning_trips"),
            avg(duration).alias("avg_duration_s"),
        )
    )


def top_routes(
    passages: DataFrame, lengths: Sequence[int] = ROUTE_LENGTHS, count: int = TOP_ROUTES
) -> DataFrame:
    """For each length, return the sequences of consecutive checkpoints that occur in the most trips."""
    length = col("route_length")
    offset = col("at")
    # Use one column per stop, because Spark groups by numeric columns much faster than by arrays.
    stops = {
        f"stop_{index}": when(length > index, get("path", offset + index))
        for index in range(max(lengths))
    }
    route_keys = ["route_length", *stops]
    route_counts = (
        _path_segments(passages, overlap=max(lengths) - 1)
        .withColumn("route_length", explode(lit(list(lengths))))
        .filter(length <= size("path"))
        .withColumn("at", explode(sequence(lit(0), size("path") - length)))
        .withColumns(stops)
        .repartition(*route_keys, "car")
        .groupBy(*route_keys, "car")
        .agg(count_distinct("start_s").alias("trips"))
        .groupBy(*route_keys)
        .agg(F.sum("trips").alias("trips"), F.count("*").alias("vehicles"))
        .withColumn("route", F.slice(array(*stops), 1, length))
    )
    ranked = top_per_key(
        route_counts, ["route_length"], [desc("trips"), col("route")], count
    )
    return ranked.select("route_length", "rank_no", "route", "trips", "vehicles")


def _path_segments(passages: DataFrame, overlap: int) -> DataFrame:
    """Split each trip's cards into one ``path`` per half hour, so that long trips never produce an unbounded array.

    Each segment is prefixed with the preceding ``overlap`` cards to preserve routes that cross its boundary.
    Segments in which the vehicle stays at its previous checkpoint add no routes and are dropped.
    """
    ordered_path = sort_array(collect_set(struct("time_s", "card")))["card"].alias(
        "path"
    )
    segments = aggregate_partial_sessions(
        reads(passages), ["car"], "time_s", TRIP_GAP, ordered_path
    )
    segments = materialize(
        segments.withColumn("path", _drop_consecutive_duplicates("path"))
    )

    tails = link_partial_sessions(
        segments.withColumn("tail", _take_last("path", overlap + 1)).drop("path"),
        ["car"],
        TRIP_GAP,
    )
    trip_window = Window.partitionBy("car", "start_s").orderBy("piece")
    is_stationary = (size("tail") == 1) & col("tail")[0].eqNullSafe(
        lag(element_at("tail", -1)).over(trip_window)
    )
    prefixes = (
        tails.withColumn("still", is_stationary)
        .filter(~col("still"))
        .withColumn(
            "lead_in",
            flatten(collect_list("tail").over(trip_window.rowsBetween(-overlap, -1))),
        )
        .withColumn("lead_in", _drop_consecutive_duplicates("lead_in"))
        .select(
            "car", "piece", "start_s", _take_last("lead_in", overlap).alias("lead_in")
        )
    )
    return (
        segments.join(prefixes, ["car", "piece"])
        .withColumn("path", concat("lead_in", "path"))
        .select("car", "start_s", _drop_consecutive_duplicates("path").alias("path"))
    )


def _drop_consecutive_duplicates(array_col: str) -> Column:
    return F.filter(
        array_col, lambda card, index: ~card.eqNullSafe(get(array_col, index - 1))
    )


def _take_last(array_col: str, count: int) -> Column:
    return F.slice(array_col, greatest(size(array_col) - count, lit(0)) + 1, count)


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination to build the demand matrix used in traffic planning.

    Returns one row per ``origin_card`` and ``destination_card`` for trips with at least two sightings.
    ``morning_trips`` counts those that start before noon UTC.
    """
    return trip_matrix(read_passages(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most travelled sequences of three, four and five checkpoints: the network's main corridors.

    Returns the top 100 routes of each length, ranked by the number of ``trips`` containing them. A trip counts once
    per route, and consecutive sightings at the same checkpoint count as one stop.
    """
    return top_routes(read_passages(spark, data_dir))
